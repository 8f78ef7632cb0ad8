"""A Merkle manifest of a table, with a proof for every row.

Rows are the leaves of one tree per group. Up to eight neighbours on a level form a
run, and the digest of a run is their parent. The groups' roots are the leaves of one
more tree, whose root stands for the whole table. Anyone who holds that root can check
a single row with its proof: the siblings on the row's way up.

Proofs come from pointer jumping. Each inner node starts with the siblings beside it
and a pointer to its parent. A self-join replaces the pointer by that of the node it
points to and joins the siblings of both, so the distance doubles each time. Once
every node points past the root, each run of leaves takes over what its parent holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from normflat.operators.keys import exclusive_running_sums
from normflat.session import materialize

#: Neighbours that share a parent.
RUN = 8
#: So many nodes are sent to every task at most; with the siblings on twenty levels they take 9 MB.
FEW_NODES = 1000
#: The tree over the groups' roots. Groups are numbered from 0.
TOP = -1
#: A node is known by its tree, its level there (0: leaves) and its place on that level.
_NODE = "struct<tree:long,level:int,place:long>"
_PATH = "array<struct<left:string,right:string>>"


def digest(*parts: Column) -> Column:
    """SHA-256 of the parts one after another, in lower-case hexadecimal digits."""
    return F.sha2(F.concat_ws("", *parts), 256)


def field(value: Column) -> Column:
    """A value so that no two rows read alike: its length in bytes, a colon and its text; null is ``-``."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_digest(*values: Column) -> Column:
    """The leaf of a row with these values."""
    return digest(*map(field, values))


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its way up."""
    return F.aggregate(path, leaf, lambda below, step: digest(step["left"], below, step["right"]))


def proof_text(path: Column) -> Column:
    """All siblings of a path, level by level and from left to right, as one text."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), "")


def _siblings(run: Column, at: Column) -> Column:
    """What stands to the left and right of one member of a run."""
    return F.struct(F.array_join(F.slice(run, F.lit(1), at), "").alias("left"),
                    F.array_join(F.slice(run, at + 2, F.lit(RUN)), "").alias("right"))


def number_leaves(rows: DataFrame, group: Column, order: list[Column]) -> DataFrame:
    """Give each row its ``tree`` (groups ascending by text, null first), its ``place`` there and ``n``, the rows of its group.

    Rows are dealt to ranges in order, so that a large group is numbered by many
    tasks. Rows that tie on ``order`` are numbered in any order.
    """
    spark = rows.sparkSession
    name = F.coalesce(group.cast("string"), F.lit(""))
    rows = materialize(rows.withColumns({"_known": group.isNotNull(), "_name": name, "_row": F.monotonically_increasing_id()}), "leaves")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort = [F.col("_known"), F.col("_name"), *order, F.col("_row")]
    rows = materialize(rows.repartitionByRange(parts, *sort).withColumn("_part", F.spark_partition_id()), "leaf-ranges")
    whole = Window.partitionBy("_known", "_name")  # one row per range that holds the group
    counts = rows.groupBy("_known", "_name", "_part").agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.select("*", F.sum("_n").over(whole).alias("n"), (F.sum("_n").over(whole.orderBy("_part")) - F.col("_n")).alias("_before"))
    groups = materialize(counts.select("_known", "_name").distinct().withColumn("_one", F.lit(1)), "groups")
    trees = exclusive_running_sums(groups, ["_known", "_name"], {"tree": "_one"}, "")
    places = counts.join(trees, ["_known", "_name"]).drop("_n")
    inside = Window.partitionBy("_known", "_name", "_part").orderBy(*sort)
    out = rows.withColumn("_at", F.row_number().over(inside) - 1).join(places, ["_known", "_name", "_part"])
    return out.withColumn("place", F.col("_at") + F.col("_before")).drop("_known", "_name", "_part", "_row", "_at", "_before")


def _runs(nodes: DataFrame, *held: str) -> DataFrame:
    """Neighbours of one parent: their digests as ``run``, their ``held`` columns as lists, and the parent's ``digest``."""
    members = F.array_sort(F.collect_list(F.struct("place", "digest", *held)), lambda a, b: (a["place"] - b["place"]).cast("int"))
    runs = nodes.groupBy("tree", "n", F.floor(F.col("place") / RUN).alias("up")).agg(members.alias("_members"))
    runs = runs.select("tree", "n", "up", F.col("_members.digest").alias("run"), *[F.col(f"_members.{c}").alias(c) for c in held])
    return runs.withColumn("digest", digest(F.array_join("run", "")))


def _parents(runs: DataFrame) -> DataFrame:
    return runs.select("tree", F.col("up").alias("place"), F.ceil(F.col("n") / RUN).alias("n"), "digest")


def _node(tree: Column, level: int, place: Column) -> Column:
    return F.struct(tree.cast("long").alias("tree"), F.lit(level).alias("level"), place.cast("long").alias("place"))


def _link(node: Column, path: Column, subroot: Column, up: Column) -> list[Column]:
    return [node.alias("node"), path.cast(_PATH).alias("path"), subroot.cast("string").alias("subroot"), up.cast(_NODE).alias("up")]


def _climb(nodes: DataFrame, level: int, most: int) -> tuple[list[DataFrame], list[DataFrame], int]:
    """Build the levels above ``nodes`` (``tree``, ``place``, ``n``, ``digest``) of trees of up to ``most`` nodes.

    Returns the links of all nodes that have a parent, the roots of the trees with
    their ``node``, and the highest level.
    """
    links, roots = [], []
    while True:
        roots.append(nodes.where("n = 1").select("tree", _node(F.col("tree"), level, F.lit(0)).alias("node"), "digest"))
        if most <= 1:
            return links, roots, level
        runs = materialize(_runs(nodes.where("n > 1")), "runs")
        own = _node(F.col("tree"), level, F.col("up") * RUN + F.col("at"))
        links.append(runs.select("tree", "run", "up", F.posexplode("run").alias("at", "_")).select(
            *_link(own, F.array(_siblings(F.col("run"), F.col("at"))), F.lit(None), _node(F.col("tree"), level + 1, F.col("up")))))
        nodes, most, level = _parents(runs), -(-most // RUN), level + 1


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def _jump(nodes: DataFrame) -> DataFrame:
    """Let every node point to where the node it points to does, and join their paths.

    The nodes pointed at are either few and sent to every task, or many, and then none
    has more than a small share of the others below it.
    """
    below = nodes.where("up IS NOT NULL")
    wanted = materialize(below.select(F.col("up").alias("node")).distinct(), "wanted")
    targets = nodes.join(wanted, "node", "left_semi").select(
        F.col("node").alias("up"), F.col("path").alias("_path"), F.col("subroot").alias("_subroot"), F.col("up").alias("_up"))
    far = below.join(F.broadcast(targets) if wanted.count() <= FEW_NODES else targets, "up").select(
        "node", F.concat("path", "_path").alias("path"), F.coalesce("subroot", "_subroot").alias("subroot"), F.col("_up").alias("up"))
    return far.unionByName(nodes.where("up IS NULL"))


def prove(leaves: DataFrame, group: str, order: list[str], leaf: str = "leaf") -> DataFrame:
    """Build the manifest of ``leaves`` and prove every row.

    ``leaf`` names the column with the rows' digests. Groups ascend by the text of
    ``group``, null first, and rows in a group by ``order``, then by digest. Returns
    all columns with ``path`` (the siblings to the ``left`` and ``right`` on each level
    up to the root), ``subroot`` (the group's root) and ``root``; columns of these
    names are replaced. A single row is its own root and has an empty path. Repeated
    rows are leaves each. An empty table returns no rows.
    """
    leaves = leaves.drop("path", "subroot", "root")
    rows = leaves.select(F.struct(*[F.col(f"`{c}`") for c in leaves.columns]).alias("row"))
    rows = materialize(number_leaves(rows, F.col("row")[group], [F.col("row")[c] for c in [*order, leaf]]), "placed")
    most, last = rows.agg(F.max("n"), F.max("tree")).first()
    if most is None:
        return leaves.select("*", *[F.lit(None).cast(t).alias(c) for c, t in (("path", _PATH), ("subroot", "string"), ("root", "string"))])
    rows = rows.withColumn("digest", F.col("row")[leaf])
    # Leaves stay in their runs, so that only inner nodes take part in the jumps.
    runs, alone = materialize(_runs(rows.where("n > 1"), "row"), "leaf-runs"), rows.where("n = 1")
    links, roots, height = _climb(_parents(runs), 1, -(-most // RUN))
    roots = _union([*roots, alone.select("tree", _node(F.col("tree"), 0, F.lit(0)).alias("node"), "digest")])
    # A group's root is a leaf of the top tree, reached by a step without siblings.
    links.append(roots.select(*_link(F.col("node"), F.array(), F.col("digest"), _node(F.lit(TOP), 0, F.col("tree")))))
    tops = roots.select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(last + 1).alias("n"), "digest")
    above, top, over = _climb(tops, 0, last + 1)
    end = rows.sparkSession.range(1).select(*_link(_node(F.lit(TOP), over, F.lit(0)), F.array(), F.lit(None), F.lit(None)))
    nodes, reach = materialize(_union([*links, *above, end]), "nodes"), 1
    while reach < height + over:
        nodes, reach = materialize(_jump(nodes), "nodes"), 2 * reach
    root = F.lit(_union(top).first()["digest"]).alias("root")
    nodes = nodes.select("node", F.col("path").alias("above"), "subroot")
    inner = runs.select("run", "row", _node(F.col("tree"), 1, F.col("up")).alias("node")).join(nodes, "node")
    inner = inner.select("run", "above", "subroot", F.posexplode("row").alias("at", "row"))
    path = F.concat(F.array(_siblings(F.col("run"), F.col("at"))), F.col("above"))
    outer = alone.select("row", _node(F.col("tree"), 0, F.lit(0)).alias("node")).join(nodes, "node")
    return inner.select("row.*", path.alias("path"), "subroot", root).unionByName(
        outer.select("row.*", F.col("above").alias("path"), "subroot", root))
