"""Personal data in texts: fixed kinds by pattern, further identifiers by bootstrapping.

E-mail addresses, IP addresses, card and phone numbers have patterns of their own.
Other identifiers (customer numbers, keys, local phone numbers) are found by their
context: a label (``mail: ``, ``token = "``) or the one or two words before them. The
known entities are seeds. Contexts are scored by how much of what follows them is
known, and the values behind those that score high become known in turn, until no
further context is found. The passes run over this context-value graph, which is far
smaller than the corpus.

Everything is built from SQL functions, and no text leaves the task that scans it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from normflat.llm.batches import read_documents
from normflat.session import materialize

#: Kinds in the order in which spans at one place are listed.
KINDS = ("email", "ip", "card", "phone", "id")

# A run is tried from its start only (or from the end of the last match), which finds
# the same matches in time linear in the run's length.
_LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
_IP = rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"

#: What may be an identifier: groups of digits, or a run of five characters or more with a digit.
_GROUP = "[0-9][0-9.-]*+"
CANDIDATE = (rf"(?<![A-Za-z0-9+/_.@-])(?:(?:\([0-9]{{1,5}}\)[ -]?)?{_GROUP}(?: {_GROUP}){{0,7}}+(?![A-Za-z0-9+/_@])"
             r"|(?=[A-Za-z+/_.@-]*+[0-9])[A-Za-z0-9][A-Za-z0-9+/_.@-]{4,}+)")
#: Contexts at the end of the text before a value: a label with the sign that ends it, two words, one word.
_WORD, _OPEN = r"\p{L}[\p{L}'-]*+,?", r"[\"'(<\[]?$"
_LABEL = r"(?<![A-Za-z0-9_-])([A-Za-z][A-Za-z0-9_-]{0,30}+ ?[=:#] ?[\"']?)$"
CONTEXTS = (_LABEL, rf"\s({_WORD}\s+{_WORD})\s+{_OPEN}", rf"\s({_WORD})\s+{_OPEN}")
_SIGN = "[=:#]"
#: So many characters before a value are searched for its contexts.
REACH = 80
#: A key is a seed by its shape: long, with letters and digits.
_KEY = r"^(?=[^0-9]*+[0-9])(?=[^A-Za-z]*+[A-Za-z])[A-Za-z0-9+/_-]{24,}$"

#: A context counts as a pattern if this share of what follows it is known, and at least so many values.
LEAST_SHARE, LEAST_KNOWN = 0.5, 2


def _starts(gaps: Column, matches: Column) -> Column:
    """Where each match starts, from the texts between and the matches, in code points.

    Sums up in groups of 256, so thousands of matches stay cheap.
    """
    zero = F.lit(0).cast("long")

    def running(values: Column, first: Column) -> Column:
        """Sums before each value."""
        start = F.struct(first.alias("at"), F.array().cast("array<bigint>").alias("out"))
        return F.aggregate(values, start, lambda a, v: F.struct((a["at"] + v).alias("at"), F.array_append(a["out"], a["at"]).alias("out")), lambda a: a["out"])

    steps = F.zip_with(F.slice(gaps, 2, F.size(matches)), matches, lambda g, m: (F.length(g) + F.length(m)).cast("long"))
    groups = F.transform(F.sequence(F.lit(0), F.greatest(F.size(matches) - 1, F.lit(0)), F.lit(256)), lambda k: F.slice(steps, k + 1, 256))
    bases = running(F.transform(groups, lambda g: F.aggregate(g, zero, lambda a, v: a + v)), F.length(gaps[0]).cast("long"))
    return F.flatten(F.zip_with(groups, bases, running))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits pass the Luhn check."""
    digits = F.reverse(F.split(_digits(value), "(?!^)(?!$)"))

    def add(total: Column, digit: Column, place: Column) -> Column:
        twice = digit.cast("int") * 2
        return total + F.when(place % 2 == 1, twice - F.when(twice > 9, 9).otherwise(0)).otherwise(digit.cast("int"))

    pairs = F.transform(digits, lambda d, k: F.struct(d.alias("d"), k.alias("k")))
    return F.aggregate(pairs, F.lit(0), lambda a, p: add(a, p["d"], p["k"])) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    count = F.length(_digits(value))
    if kind == "ip":
        return value.rlike(_IP)
    if kind == "card":
        return F.when(count.between(12, 19), _luhn(value)).otherwise(False)
    return count.between(9, 15) if kind == "phone" else F.lit(True)


def _span(start: Column, value: Column, kind: str) -> Column:
    return F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), (start + F.length(value)).alias("end"), value.alias("value"))


_SPANS = "array<struct<start:bigint,rank:int,end:bigint,value:string>>"
_SEEN = "array<struct<start:bigint,value:string,contexts:array<string>,base:boolean>>"


def _contexts(before: Column) -> Column:
    """The contexts that the text before a value ends with, in lower case with single blanks."""
    found = F.array(*[F.regexp_extract(before, p, 1) for p in CONTEXTS])
    return F.filter(F.transform(found, lambda c: F.lower(F.regexp_replace(c, r"\s+", " "))), lambda c: c != "")


def scan(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, base spans and, as ``seen``, possible identifiers of each whole text.

    ``seen`` holds the base spans and all candidates apart from them, with their contexts.
    """
    found = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    patterns = PATTERNS | {"candidate": CANDIDATE}
    found = found.select("*", *[F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias(f"m_{k}") for k, p in patterns.items()])
    # The texts between the matches are needed only where there is a match.
    found = found.select("*", *[F.when(F.size(f"m_{k}") > 0, F.split("text", p, -1)).alias(f"g_{k}") for k, p in patterns.items()])

    def placed(kind: str) -> Column:
        """Each match with its start and the text before it, which may reach into the last match."""
        gaps, matches = F.col(f"g_{kind}"), F.col(f"m_{kind}")
        last = F.concat(F.array(F.lit(" ")), F.slice(matches, 1, F.size(matches) - 1))
        before = F.zip_with(last, F.slice(gaps, 1, F.size(matches)), lambda m, g: F.substring(F.concat(m, g), -REACH, REACH))
        return F.when(F.size(matches) > 0, F.arrays_zip(_starts(gaps, matches).alias("start"), matches.alias("value"), before.alias("before")))

    def seen(s: Column, value: Column, base: bool) -> Column:
        return F.struct(s["start"].alias("start"), value.alias("value"), _contexts(s["before"]).alias("contexts"), F.lit(base).alias("base"))

    found = found.select("doc_id", "text", *[placed(k).alias(k) for k in patterns])

    def valid(kind: str) -> Column:
        return F.filter(kind, lambda s: _valid(kind, s["value"]))

    def spans(kind: str) -> Column:
        return F.coalesce(F.transform(kind, lambda s: _span(s["start"], s["value"], kind)), F.array().cast(_SPANS))

    found = found.select("doc_id", "text", "candidate", *[valid(k).alias(k) for k in PATTERNS])
    found = found.select("*", F.array_sort(F.concat(*map(spans, PATTERNS))).alias("base"))
    apart = F.filter("candidate", lambda s: ~F.exists("base", lambda b: (b["start"] < s["start"] + F.length(s["value"])) & (s["start"] < b["end"])))
    more = F.transform(apart, lambda s: seen(s, F.regexp_replace(s["value"], "[^A-Za-z0-9]+$", ""), False))
    more = F.filter(more, lambda s: F.length(s["value"]) >= 5)
    known = [F.transform(k, lambda s: seen(s, s["value"], True)) for k in PATTERNS]
    return found.select(
        "doc_id", F.xxhash64("text").alias("text_key"), "base",
        F.concat(*[F.coalesce(part, F.array().cast(_SEEN)) for part in [*known, more]]).alias("seen"))


def _is_key(context: Column, value: Column) -> Column:
    """Whether a labelled value is a key by its shape."""
    return context.rlike(_SIGN) & value.rlike(_KEY)


def count_contexts(docs: DataFrame, contexts: DataFrame) -> DataFrame:
    """How often each ``context`` of one or two words stands in the texts, as ``context`` and ``total``."""
    words = F.split(F.lower("text"), r"\s+")
    keys = docs.select(words.alias("words")).select(F.explode(F.concat(
        F.transform("words", lambda w: F.xxhash64(w)),
        F.zip_with("words", F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))), lambda a, b: F.xxhash64(F.concat(a, F.lit(" "), b))))).alias("key"))
    # Only the keys are compared with all words of the corpus.
    wanted = materialize(contexts.select(F.xxhash64("context").alias("key")), "context-keys")
    totals = keys.join(wanted, "key", "left_semi").groupBy("key").agg(F.count(F.lit(1)).alias("total"))
    return contexts.select("context", F.xxhash64("context").alias("key")).join(totals, "key").select("context", "total")


def learn_contexts(docs: DataFrame, values: DataFrame) -> DataFrame:
    """Contexts whose values are identifiers, from ``(context, value, base)`` rows, one per place.

    A label is judged by its values. Words also stand before ordinary text, so each
    place where no candidate follows them counts as one more unknown value.
    """
    seed = F.col("base") | _is_key(F.col("context"), F.col("value"))
    graph = materialize(values.groupBy("context", "value").agg(F.max(seed).alias("seed"), F.count(F.lit(1)).alias("places")), "contexts")
    sums = graph.groupBy("context").agg(F.count(F.lit(1)).alias("all"), F.sum("places").alias("places"))
    sums = materialize(sums.where(F.col("all") >= LEAST_KNOWN), "context-sums")
    totals = count_contexts(docs, sums.where(~F.col("context").rlike(_SIGN)))
    plain = F.greatest(F.coalesce("total", "places") - F.col("places"), F.lit(0))
    sums = materialize(sums.join(totals, "context", "left").select("context", (F.col("all") + plain).alias("all")), "context-sums")
    links = graph.join(sums, "context")
    known, count = graph.where("seed").select("value").distinct(), -1
    while True:  # known values only grow, so this ends
        scored = links.join(known, "value", "left_semi").groupBy("context").agg(F.count(F.lit(1)).alias("known"), F.first("all").alias("all"))
        good = materialize(scored.where((F.col("known") >= LEAST_KNOWN) & (F.col("known") >= LEAST_SHARE * F.col("all"))).select("context"), "good")
        now = good.count()
        if now == count:
            return good
        count = now
        known = graph.where("seed").select("value").union(graph.join(good, "context").select("value")).distinct()


def find_personal_data(docs: DataFrame) -> DataFrame:
    """All spans of each row: ``doc_id``, ``text_key``, ``base`` and ``spans``.

    Spans hold ``start`` and ``end`` in code points, the ``rank`` of their kind
    in :data:`KINDS` and the ``value``, in order of place and kind. ``spans``
    adds to the base ones the discovered identifiers that overlap none of them.
    A null text counts as empty. Further columns are ignored.
    """
    scanned = materialize(scan(docs), "scanned")
    values = scanned.select("doc_id", "text_key", F.explode("seen").alias("at")).select("doc_id", "text_key", "at.*")
    values = values.withColumn("context", F.explode("contexts")).drop("contexts")
    good = learn_contexts(docs, values.select("context", "value", "base"))
    hits = values.where(~F.col("base")).join(good.withColumn("good", F.lit(True)), "context", "left").where(F.col("good") | _is_key(F.col("context"), F.col("value")))
    more = hits.groupBy(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key")).agg(
        F.collect_set(_span(F.col("start"), F.col("value"), "id")).alias("more"))  # bounded by one text
    rows = scanned.join(more, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("text_key") == F.col("_key")), "left")
    spans = F.when(F.col("more").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", "more")))
    return rows.select("doc_id", "text_key", "base", spans.alias("spans"))


def _kind(rank: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, KINDS)), rank + 1)


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", _kind(s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(docs: DataFrame) -> DataFrame:
    """Replace all personal data by its kind, as in ``<email>``; all columns and rows stay.

    Where spans overlap, the first one names the whole stretch. A null text stays
    null, and ``n_chars``, where there is such a column, follows the new text.
    """
    spans = find_personal_data(docs).where(F.size("spans") > 0)
    spans = spans.select(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key"), "spans").dropDuplicates(["_doc", "_key"])
    key = F.xxhash64(F.coalesce("text", F.lit("")))
    rows = docs.withColumn("_text_key", key).join(spans, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("_text_key") == F.col("_key")), "left")

    def step(a: Column, s: Column) -> Column:
        gap = F.substr(F.col("text"), (a["at"] + 1).cast("int"), (s["start"] - a["at"]).cast("int"))
        fresh = s["start"] >= a["at"]
        out = F.when(fresh, F.array_append(a["out"], F.concat(gap, F.lit("<"), _kind(s["rank"]), F.lit(">")))).otherwise(a["out"])
        return F.struct(F.greatest(a["at"], s["end"]).alias("at"), out.alias("out"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("out"))
    clean = F.aggregate("spans", start, step, lambda a: F.concat(F.array_join(a["out"], ""), F.substr(F.col("text"), (a["at"] + 1).cast("int"))))
    rows = rows.withColumn("text", F.when(F.col("spans").isNull(), F.col("text")).otherwise(clean))
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.when(F.col("spans").isNull(), F.col("n_chars")).otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return rows.select(docs.columns)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the personal data in each row of ``documents``."""
    found = find_personal_data(read_documents(spark, folder))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["rank"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, PATTERNS), F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
