"""A hash tree over a table's rows: one root to compare, and a short proof for every row.

Rows form one tree per group, and the roots of the groups form the tree above. At
each level, nodes are joined with the nodes beside them, whose places are computed:
by XOR in a binary tree, else by adding the slot's offset. The row of a run's first
slot then holds the whole run and gives the node above. Going down again, every run
learns the siblings on its way to the root.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.storage import stored
from eventide.sources.tables import read_table

DIGEST_CHARS = 64
WIDTH = 8
PROOF = "array<struct<left:string,right:string>>"
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def field(value: Column) -> Column:
    """A value with its length in bytes before it, so that neighbours can't run together; null is a dash."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_digest(*values: Column) -> Column:
    """Hash of a row's values, in their order."""
    return F.sha2(F.concat(*[field(v) for v in values]), 256)


def placed(leaves: DataFrame, tree: str, *order: str) -> DataFrame:
    """``leaves`` with ``place``, counted from 0 in each ``tree`` by ``order``, and ``size``, the tree's number of leaves.

    Rows are dealt by ranges of the whole order, so a large tree spreads over many
    tasks; only the number of rows that each task has of a tree is added up.
    """
    rows = stored(leaves.withColumn("row", F.monotonically_increasing_id()), "leaves")
    keys = [tree, *order, "row"]
    in_order = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    rows = stored(in_order.withColumn("row", F.monotonically_increasing_id()).withColumn("part", F.spark_partition_id()), "ordered")
    parts = rows.groupBy(tree, "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    earlier, whole = f"sum(n) over (partition by {tree} order by part) - n", f"sum(n) over (partition by {tree})"
    starts = parts.select(tree, "part", F.expr(f"{earlier} - first").alias("shift"), F.expr(whole).alias("size"))
    return rows.join(starts, [tree, "part"]).withColumn("place", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def runs_above(nodes: DataFrame, width: int) -> DataFrame:
    """``nodes`` (tree, place, size, digest) joined into runs: tree, place and size one level up, and ``run``, the digests in order."""
    slot = F.col("place") % width

    def first_place(offset: int) -> Column:
        """Place of the first slot in the run of a node that stands ``offset`` after it."""
        return F.col("place").bitwiseXOR(F.lit(offset)) if width == 2 else F.col("place") - offset

    joined = nodes.where(slot == 0).withColumnRenamed("digest", "digest_0")
    for k in range(1, width):
        beside = nodes.where(slot == k).select("tree", first_place(k).alias("place"), F.col("digest").alias(f"digest_{k}"))
        joined = joined.join(beside, ["tree", "place"], "left")
    run = F.concat_ws("", *[f"digest_{k}" for k in range(width)])
    return joined.select("tree", F.expr(f"place div {width}").alias("place"), F.ceil(F.col("size") / width).alias("size"), run.alias("run"))


def grown(leaves: DataFrame, width: int) -> tuple[list[DataFrame], DataFrame]:
    """The runs of every level over ``leaves`` (tree, place, size, digest), and tree, depth and digest of the trees' roots."""
    levels, nodes = [], leaves.select("tree", "place", "size", "digest")
    roots = [nodes.where("size = 1").select("tree", F.lit(0).alias("depth"), "digest")]
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        runs = stored(runs_above(nodes.where("size > 1"), width), "runs")
        levels.append(runs)
        nodes = runs.select("tree", "place", "size", F.sha2("run", 256).alias("digest"))
        roots.append(nodes.where("size = 1").select("tree", F.lit(len(levels)).alias("depth"), "digest"))
        largest = -(-largest // width)
    return levels, stored(reduce(DataFrame.unionAll, roots), "roots")


def with_siblings(nodes: DataFrame, levels: list[DataFrame], tops: DataFrame, width: int) -> DataFrame:
    """``nodes`` (tree, place and more) with ``proof``: level by level to the root, the digests left and right of their way.

    ``tops`` has what is known at each tree's root: its tree and depth, the part of the
    proof that starts there, and columns that all nodes of the tree receive.
    """
    known = [c for c in tops.columns if c not in ("tree", "depth")]
    others = [c for c in known if c != "proof"]
    parents = None
    for depth in range(len(levels), -1, -1):
        ends = tops.where(F.col("depth") == depth).select("tree", F.lit(0).cast("long").alias("parent"), F.lit(None).cast("string").alias("beside"), *known)
        # A tree that ends here has no run above it; every other node's run is one level up.
        parents = (ends if parents is None else ends.unionByName(parents)).withColumnRenamed("proof", "rest")
        own = (F.col("place") % width * DIGEST_CHARS).cast("int")
        left = F.substring("beside", F.lit(1), own)
        right = F.substring("beside", own + DIGEST_CHARS + 1, F.lit(width * DIGEST_CHARS))
        step = F.array(F.struct(left.alias("left"), right.alias("right")))
        proof = F.when(F.col("beside").isNull(), F.col("rest")).otherwise(F.concat(step, "rest")).alias("proof")
        below = levels[depth - 1] if depth else nodes
        joined = below.withColumn("parent", F.expr(f"place div {width}")).join(parents, ["tree", "parent"])
        if depth:
            parents = joined.select("tree", F.col("place").alias("parent"), F.col("run").alias("beside"), proof, *others)
    return joined.select(*nodes.columns, proof, *others)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof give."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def merkle_manifest(leaves: DataFrame, group: str, order: list[str], width: int = WIDTH) -> DataFrame:
    """``leaves`` with ``subroot``, the root of their group's tree, ``root`` over all groups, and ``proof``.

    ``leaves`` has the column ``leaf``, the hash of its row, and further columns, which
    are carried along; none may have the name of a result. Leaves ascend by ``order``,
    nulls first, then by hash, so equal rows may come in any order. Each run of
    ``width`` nodes gives the hash above it; the last run of a level may be shorter.
    Groups ascend by their bytes, and the rows without a group are the first one. A
    group of one row is its own root. No rows give no rows.
    """
    leaves = leaves.withColumn("tree", field(F.col(group))).withColumnRenamed("leaf", "digest")
    nodes = stored(placed(leaves, "tree", *order, "digest"), "nodes")
    levels, subroots = grown(nodes, width)

    groups = nodes.where("place = 0").select("tree", F.col(group).alias("name"))
    named = subroots.join(groups, "tree").select(F.col("tree").alias("group"), F.col("depth").alias("own_depth"), "digest", "name", F.lit("all").alias("tree"))
    top = stored(placed(named, "tree", "name"), "groups")
    top_levels, roots = grown(top, width)
    end = roots.select("tree", "depth", F.col("digest").alias("root"), F.array().cast(PROOF).alias("proof"))
    tops = with_siblings(top, top_levels, end, width)
    tops = stored(tops.select(F.col("group").alias("tree"), F.col("own_depth").alias("depth"), F.col("digest").alias("subroot"), "root", "proof"), "tops")
    return with_siblings(nodes, levels, tops, width).withColumnRenamed("digest", "leaf").drop("tree", "place", "size")


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proofs of all documents, tried on copies of which one in three has its capital letters lowered.

    A copy that differs must not be verified: its hash, folded with the proof of the
    original, gives another root.
    """
    docs = read_table(spark, tables_dir, "documents")
    tampered = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, F.lit(False))
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    original = row_digest(*[F.col(c) for c in FIELDS])
    changed = row_digest(*[F.when(tampered, lowered).otherwise(F.col(c)) if c == "text" else F.col(c) for c in FIELDS])
    leaves = docs.select("doc_id", "lang", original.alias("leaf"), changed.alias("tried"))
    manifest = merkle_manifest(leaves, "lang", ["doc_id"])
    siblings = F.aggregate("proof", F.lit(""), lambda text, step: F.concat(text, step["left"], step["right"]))
    checked = manifest.withColumn("proof_sha256", F.sha2(siblings, 256)).withColumn("folded_root", folded(F.col("tried"), F.col("proof")))
    return checked.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
