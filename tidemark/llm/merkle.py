"""A Merkle manifest of a table: one digest vouches for all rows, and a short proof for each of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from tidemark.llm.storage import checkpointed

WIDTH = 16
PROOF = "array<struct<before:string,after:string>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row's values: ``-`` for null, else their UTF-8 length, ``:`` and text, one after another."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts]), 256)


def numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add each node's ``position`` in its ``tree`` by ``order``, from 0 up, and the tree's ``size``.

    Ranges of the whole order are numbered apart and then moved up by the sizes of those before them,
    so a tree with most of the rows is the work of many tasks.  Rows that are equal in all of
    ``order`` are spread by their place in the input, so they need not fit into one range.
    """
    ranges = nodes.repartitionByRange("tree", *order, F.monotonically_increasing_id()).sortWithinPartitions("tree", *order)
    ranges = checkpointed(ranges.select("*", F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("place")))
    sizes = ranges.groupBy("tree", "range").agg(F.count("*").alias("rows"), F.min("place").alias("first"))
    trees = Window.partitionBy("tree")
    before = F.coalesce(F.sum("rows").over(trees.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sizes = sizes.select("tree", "range", (F.col("first") - before).alias("first"), F.sum("rows").over(trees).alias("size"))
    placed = ranges.join(sizes, ["tree", "range"])
    return placed.withColumn("position", F.col("place") - F.col("first")).drop("place", "first", "range")


def siblings(runs: WindowSpec) -> tuple[Column, Column]:
    """The digests before and after a node in its run of 16, each joined to one text.

    Every offset is a column of its own, masked by the node's slot and by the length of its run.
    """
    slot = F.pmod("position", F.lit(WIDTH))
    length = F.least(F.lit(WIDTH), F.col("size") - F.col("position") + slot)
    before = [F.when(slot >= k, F.lag("digest", k).over(runs)) for k in range(WIDTH - 1, 0, -1)]
    after = [F.when(slot + k < length, F.lead("digest", k).over(runs)) for k in range(1, WIDTH)]
    return F.concat_ws("", *before), F.concat_ws("", *after)


def parents(nodes: DataFrame) -> DataFrame:
    """The next level: the first node of each run hashes the run; the only node of a tree stays as it is."""
    block = F.floor(F.col("position") / (WIDTH * WIDTH))
    _, after = siblings(Window.partitionBy("tree", block).orderBy("position"))
    firsts = nodes.withColumn("after", after).filter(F.pmod("position", F.lit(WIDTH)) == 0)
    return firsts.select(
        "tree",
        F.floor(F.col("position") / WIDTH).alias("position"),
        F.ceil(F.col("size") / WIDTH).alias("size"),
        F.when(F.col("size") > 1, F.sha2(F.concat("digest", "after"), 256)).otherwise(F.col("digest")).alias("digest"),
    )


def levels(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` and all levels above them, up to the one where every tree has one node."""
    found, most = [nodes], nodes.agg(F.max("size")).first()[0] or 0
    while most > 1:
        found.append(checkpointed(parents(found[-1].select("tree", "position", "size", "digest"))))
        most = -(-most // WIDTH)
    return found


def with_proofs(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """``nodes`` with what their parents in ``above`` know; a ``proof`` gets the node's own siblings in front."""
    before, after = siblings(Window.partitionBy("tree", "run").orderBy("position"))
    step = F.when(F.col("size") > 1, F.array(F.struct(before.alias("before"), after.alias("after")))).otherwise(F.array().cast(PROOF))
    runs = nodes.withColumn("run", F.floor(F.col("position") / WIDTH)).withColumn("step", step)
    parent = above.withColumnsRenamed({"position": "run", "proof": "rest"})
    return runs.join(parent, ["tree", "run"]).withColumn("proof", F.concat("step", "rest")).drop("step", "rest", "run")


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf digest leads to by way of its proof."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def merkle_manifest(rows: DataFrame, tree: str, order: str) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to ``rows``, each of which has a ``digest``.

    The rows of each value of ``tree`` are the leaves of a tree, in ascending ``order``: as long as
    several nodes are left, each run of 16 becomes the hash of its digests.  What is left is the
    subroot.  The subroots, by the value's UTF-8 bytes with null first, form the root in the same
    way.  A ``proof`` lists, level by level up to the root, the digests before and after the node in
    its run; ``fold`` leads from a digest and its proof back to the root.

    A null value of ``tree`` has a tree of its own, and rows with a null ``order`` come first in
    theirs.  Rows that are equal in ``order`` stand by their digest, and repeated rows are leaves of
    their own.  No rows give no result.  Other columns are kept, but for those of the added names.
    """
    kept = [name for name in rows.columns if name not in ("subroot", "root", "proof")]
    key = F.coalesce(F.concat(F.lit("="), F.col(tree)), F.lit("")).alias("tree")  # null comes before all others
    leaves = rows.select(F.struct(*kept).alias("row"), key, F.col(order).alias("order"), "digest")
    by_tree = levels(numbered(leaves, ["order", "digest"]))
    subroots = by_tree[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    over_trees = levels(numbered(subroots, ["name"]))
    found = over_trees[-1].select("tree", "position", F.col("digest").alias("root"), F.array().cast(PROOF).alias("proof"))
    for level in reversed(over_trees):
        found = with_proofs(level, found.select("tree", "position", "root", "proof"))
    found = found.select(F.col("name").alias("tree"), F.lit(0).alias("position"), F.col("digest").alias("subroot"), "root", "proof")
    found = checkpointed(found)
    for level in reversed(by_tree):
        found = with_proofs(level, found.select("tree", "position", "subroot", "root", "proof"))
    return found.select("row.*", "subroot", "root", "proof")
