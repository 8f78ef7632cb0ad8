"""Operators that prepare text corpora for language-model training.

Each module holds one operator, the job that applies it to an export folder,
and nothing that the rest of the library needs. Their Python parts run inside
Spark tasks, so the ``normflat`` package must be importable on the executors;
the jobs ship it with :func:`normflat.session.ship_package`.
"""
