"""A normalized store kept as Parquet folders with a commit log.

Layout under the store root (any Hadoop-compatible path shared by the
cluster)::

    <Table>/commit=<id>/part-*.parquet     rows appended by one commit
    _commits/<seq>-<commit>.json           one record per finished commit

A table's rows are the files of its *finished* commits only. Spark writes a
commit's files first and the commit row after that, so a job stopped half
way leaves files that no reader sees, and a rerun writes what is missing
under a new commit id. Nothing is ever rewritten or deleted: appends are the
only writes, as in the normalized tables they hold.

This assumes one writer per store at a time.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from normflat.sources.tables import FLAT, NORMALIZED

COMMIT_LOG = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("commit_id", T.StringType()),
    T.StructField("batch_id", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("parts", T.ArrayType(T.IntegerType())),
    T.StructField("covers", T.ArrayType(T.IntegerType())),
    T.StructField("path", T.StringType()),
    T.StructField("max_id", T.LongType()),
])

FLAT_TABLE = "Flat"

STORE_TABLES = {**NORMALIZED, FLAT_TABLE: FLAT}


@dataclass(frozen=True)
class Commit:
    table_name: str
    commit_id: str
    batch_id: str
    rows: int
    seq: int
    parts: list[int] | None
    covers: list[int] | None
    path: str | None = None
    max_id: int | None = None


class Store:
    """Read, append and seed the tables of one store root."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, T.StructType] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = dict(STORE_TABLES)
        if schemas:
            self.schemas.update(schemas)
        self._log_rows: list[Commit] | None = None

    # Commit log

    def _log_path(self) -> str:
        return f"{self.root}/_commits"

    def refresh(self) -> None:
        """Forget the cached commit log so the next call reads it again."""
        self._log_rows = None

    def _fs(self):
        """The Hadoop file system of the store root (any scheme the cluster reads)."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self._log_path())
        return jvm, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def commits(self, table: str | None = None) -> list[Commit]:
        """Finished commits, oldest first. The log holds one small JSON file per commit.

        The log is read once per ``Store`` object and then kept up to date by
        its own appends (one writer per store).
        """
        if self._log_rows is None:
            jvm, fs = self._fs()
            if fs.exists(jvm.org.apache.hadoop.fs.Path(self._log_path())):
                rows = (self.spark.read.schema(COMMIT_LOG).option("pathGlobFilter", "*.json")
                        .json(self._log_path()).collect())
            else:
                rows = []
            self._log_rows = sorted(
                (Commit(r["table_name"], r["commit_id"], r["batch_id"], r["rows"], r["seq"],
                        list(r["parts"]) if r["parts"] is not None else None,
                        list(r["covers"]) if r["covers"] is not None else None, r["path"], r["max_id"])
                 for r in rows),
                key=lambda c: (c.seq, c.commit_id))
        return [c for c in self._log_rows if table is None or c.table_name == table]

    def _log(self, table: str, commit_id: str, batch_id: str, rows: int,
             parts: list[int] | None = None, covers: list[int] | None = None, path: str | None = None,
             max_id: int | None = None) -> None:
        """Record a finished commit: write its JSON record under a temporary name,
        then rename it into the log, so a reader never sees half a record."""
        seq = max([c.seq for c in self.commits()], default=-1) + 1
        record = {"table_name": table, "commit_id": commit_id, "batch_id": batch_id, "rows": int(rows),
                  "seq": seq, "parts": parts, "covers": covers, "path": path, "max_id": max_id}
        jvm, fs = self._fs()
        Path = jvm.org.apache.hadoop.fs.Path
        final = Path(f"{self._log_path()}/{seq:012d}-{commit_id}.json")
        tmp = Path(f"{self._log_path()}/.{seq:012d}-{commit_id}.tmp")
        out = fs.create(tmp, False)
        out.write(bytearray(json.dumps(record).encode("utf-8")))
        out.close()
        if not fs.rename(tmp, final):
            raise OSError(f"could not record commit {commit_id} of {table}")
        self._log_rows.append(Commit(table, commit_id, batch_id, int(rows), seq, parts, covers, path, max_id))

    def batch_done(self, table: str, batch_id: str) -> bool:
        return any(c.table_name == table and c.batch_id == batch_id for c in self.commits())

    # Tables

    def table_path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def commit_path(self, table: str, c: Commit) -> str:
        """Files of one commit: its own folder, or the files it adopted."""
        return c.path or f"{self.table_path(table)}/commit={c.commit_id}"

    def empty(self, table: str) -> DataFrame:
        return self.spark.createDataFrame([], self.schemas[table])

    def read(self, table: str) -> DataFrame:
        """Rows of the finished commits of ``table``."""
        commits = self.commits(table)
        return self._read_commits(table, commits)

    def _read_commits(self, table: str, commits: list[Commit]) -> DataFrame:
        if table not in self.schemas:
            # A table without a declared schema takes it from its files; an empty
            # commit still holds a file with the schema.
            every = [self.commit_path(table, c) for c in commits]
            return self.spark.read.parquet(*every) if every else None
        paths = [self.commit_path(table, c) for c in commits if c.rows > 0]
        if not paths:
            return self.empty(table)
        return self.spark.read.schema(self.schemas[table]).parquet(*paths)

    def read_batch(self, table: str, batch_id: str) -> DataFrame:
        """Rows that one batch added to ``table``."""
        return self._read_commits(table, [c for c in self.commits(table) if c.batch_id == batch_id])

    def read_batches(self, table: str, batch_ids: set[str]) -> DataFrame:
        """Rows that any of these batches added to ``table``."""
        return self._read_commits(table, [c for c in self.commits(table) if c.batch_id in batch_ids])

    def read_before(self, table: str, batch_id: str) -> DataFrame:
        """Rows of all other batches of ``table``."""
        return self._read_commits(table, [c for c in self.commits(table) if c.batch_id != batch_id])

    def read_last(self, table: str) -> DataFrame:
        """Rows of the newest commit of ``table``."""
        return self._read_commits(table, self.commits(table)[-1:])

    def read_commit(self, commit: Commit) -> DataFrame:
        """Rows of one commit."""
        return self._read_commits(commit.table_name, [commit])

    def refer(self, other: Store, commit: Commit) -> None:
        """Make a commit of another store one of this store, without copying its files."""
        self._log(commit.table_name, commit.commit_id, commit.batch_id, commit.rows, commit.parts, commit.covers,
                  other.commit_path(commit.table_name, commit), commit.max_id)

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.read(name) for name in NORMALIZED}

    def append(self, table: str, df: DataFrame, batch_id: str) -> int:
        """Append ``df`` by column name as one commit; returns the rows written."""
        schema = self.schemas.get(table, df.schema)
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
        commit_id = f"{batch_id}-{uuid.uuid4().hex[:12]}"
        path = f"{self.table_path(table)}/commit={commit_id}"
        seen = Observation(f"rows-{commit_id}")
        metrics = [F.count(F.lit(1)).alias("rows")]
        if "id" in schema.names:
            metrics.append(F.max("id").cast("bigint").alias("max_id"))
        df.select(*cols).observe(seen, *metrics).write.mode("errorifexists").parquet(path)
        got = seen.get
        self._log(table, commit_id, batch_id, int(got["rows"]), max_id=got.get("max_id"))
        return int(got["rows"])

    def adopt(self, table: str, path: str, batch_id: str) -> int:
        """Make existing Parquet files at ``path`` rows of ``table`` without copying them.

        The files are read in place from then on, so they must not change
        while the store uses them. Returns the rows adopted.
        """
        schema = self.schemas[table]
        df = self.spark.read.schema(schema).parquet(path)
        metrics = [F.count(F.lit(1)).alias("rows")]
        if "id" in schema.names:
            metrics.append(F.max("id").cast("bigint").alias("max_id"))
        got = df.agg(*metrics).first().asDict()
        self._log(table, f"{batch_id}-{uuid.uuid4().hex[:12]}", batch_id, int(got["rows"]), path=path,
                  max_id=got.get("max_id"))
        return int(got["rows"])

    def next_id(self, table: str) -> int:
        """The first free ``id`` of ``table``: its largest id + 1, or 0 when it has none.

        Every commit records its largest id as it is written, so this reads
        the log instead of scanning the table.
        """
        ids = [c.max_id for c in self.commits(table) if c.rows > 0]
        if any(i is None for i in ids):
            row = self.read(table).agg(F.max("id").alias("m")).first()
            return 0 if row["m"] is None else int(row["m"]) + 1
        return max(ids) + 1 if ids else 0

    def row_counts(self) -> dict[str, int]:
        """Rows per table from the commit log, without scanning data."""
        counts = {name: 0 for name in self.schemas}
        for c in self.commits():
            if c.table_name in counts:
                counts[c.table_name] += c.rows
        return counts

    # Creation and seeding

    def ensure_tables(self) -> None:
        """Create every table that has no commit yet, as an empty commit; keep existing rows."""
        present = {c.table_name for c in self.commits()}
        for name, schema in self.schemas.items():
            if name not in present:
                self.append(name, self.spark.createDataFrame([], schema), "create")

    def seed_if_empty(self, table: str, rows: DataFrame) -> bool:
        """Append ``rows`` only when ``table`` has no rows; a partly filled table is left alone."""
        if self.row_counts().get(table, 0) > 0:
            return False
        self.append(table, rows, "seed")
        return True

    # Replaceable parts (for tables kept current by merging)

    def append_parts(self, table: str, df: DataFrame, part_col: str, covers: list[int], batch_id: str) -> int:
        """Write the rows of the parts in ``covers`` as one commit that replaces those parts.

        ``df`` must hold rows of the covered parts only; a covered part with no
        rows becomes empty.
        """
        schema = self.schemas[table]
        commit_id = f"{batch_id}-{uuid.uuid4().hex[:12]}"
        path = f"{self.table_path(table)}/commit={commit_id}"
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
        df.select(*cols, F.col(part_col).cast("int").alias("part")).write.mode("errorifexists") \
            .partitionBy("part").parquet(path)
        with_part = T.StructType([*schema.fields, T.StructField("part", T.IntegerType())])
        written = self.spark.read.schema(with_part).parquet(path).groupBy("part").count().collect()
        parts = sorted(int(r["part"]) for r in written)
        rows = sum(int(r["count"]) for r in written)
        self._log(table, commit_id, batch_id, rows, parts=parts, covers=sorted(set(covers)))
        return rows

    def read_parts(self, table: str) -> DataFrame:
        """Current rows of a part-replaced table: each part from the latest commit covering it."""
        latest: dict[int, Commit] = {}
        for c in self.commits(table):
            for p in c.covers or []:
                latest[p] = c
        paths = [f"{self.commit_path(table, c)}/part={p}"
                 for p, c in sorted(latest.items()) if c.parts and p in c.parts]
        if not paths:
            return self.empty(table)
        return self.spark.read.schema(self.schemas[table]).parquet(*paths)

    def last_seq(self, exclude: str | None = None) -> int:
        """Sequence number of the newest commit, optionally ignoring one table's commits."""
        return max([c.seq for c in self.commits() if c.table_name != exclude], default=-1)
