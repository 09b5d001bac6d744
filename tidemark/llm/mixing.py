"""Mix the sources of a corpus to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

# A word is a run of characters other than the space and the control characters tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], total_share: float, most: float) -> DataFrame:
    """Add ``target`` to ``sizes`` (one row per ``source`` with its ``source_size``).

    The sources, by code point with null last, take the ``weights`` in turn and share ``total_share``
    times all sizes.  A target stops at ``most`` times its source's size, and the others share the
    excess by weight.  So all targets below their limit are the same multiple of their weight.  In the
    order of limit over weight, the limited sources come first, and the multiple follows from what
    is left after them.  One task orders the sources, which are as few rows as there are sources.
    """
    order = W.orderBy(F.col("source").asc_nulls_last())
    by_limit = W.orderBy("limit_per_weight", F.col("source").asc_nulls_last())
    turn = F.array(*[F.lit(float(x)) for x in weights])
    limited = (
        sizes.withColumn("weight", F.get(turn, F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))))
        .withColumn("limit", F.col("source_size") * float(most))
        .withColumn("limit_per_weight", F.col("limit") / F.col("weight"))
    )
    everything = W.partitionBy()
    before, after = by_limit.rowsBetween(W.unboundedPreceding, -1), by_limit.rowsBetween(0, W.unboundedFollowing)
    share = (
        F.sum("source_size").over(everything) * float(total_share) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    ) / F.sum("weight").over(after)
    return (
        limited.withColumn("share", share)
        .withColumn("free_share", F.max(F.when(F.col("share") <= F.col("limit_per_weight"), F.col("share"))).over(everything))
        .withColumn("target", F.least("limit", F.coalesce(F.col("free_share") * F.col("weight"), F.col("limit"))))
        .select("source", "source_size", "target")
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    total_share: float = 1.5,
    most: float = 2.0,
    seed: int = 0,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """How many copies of each document the mix takes, so that each source comes to its target size.

    ``docs`` has ``doc_id``, ``text`` and ``source``; size is counted in words.  Returns ``doc_id``,
    ``size``, ``source_size``, the source's ``target``, ``copies``, and the columns named in ``keep``.

    Within a source every document is expected ``target / source_size`` times.  The documents stand
    in descending size; their expected copies are summed up, moved by one random offset per source,
    and a document is taken once for each whole number that it crosses.  In this order the words
    taken miss the target by little more than the largest document has.

    A large source is never in one task: its places are counted per size class and hash, summed up
    over these cells, and then numbered within each cell.  A rerun takes the same copies.
    A null source is a source of its own, a null text has size 0, repeated rows count each for itself.
    """
    size = word_count("text")
    places = docs.select(
        *[F.struct(*keep).alias("kept")] if keep else [],
        "doc_id",
        "source",
        size.alias("size"),
        F.xxhash64(F.lit(seed), "doc_id").alias("draw"),
    )
    # 32 size classes for each doubling of the size, and 64 cells in each
    places = places.withColumn("size_class", F.floor(32 * F.log2(F.greatest("size", F.lit(1))))).withColumn(
        "cell", F.pmod("draw", F.lit(64))
    )
    cell = ["source", "size_class", "cell"]
    cells = places.groupBy(*cell).agg(F.count("*").alias("docs"), F.sum("size").alias("cell_size"))
    targets = source_targets(cells.groupBy("source").agg(F.sum("cell_size").alias("source_size")), weights, total_share, most)
    earlier = W.partitionBy("source").orderBy(F.desc("size_class"), "cell").rowsBetween(W.unboundedPreceding, -1)
    starts = (
        cells.withColumn("before", F.coalesce(F.sum("docs").over(earlier), F.lit(0)))
        .withColumnsRenamed({name: f"c_{name}" for name in cell})
        .join(targets, F.col("c_source").eqNullSafe(F.col("source")))
        .drop("source", "docs", "cell_size")
    )
    same = [F.col(name).eqNullSafe(F.col(f"c_{name}")) for name in cell]
    place = F.col("before") + F.row_number().over(W.partitionBy(*cell).orderBy(F.desc("size"), "draw", "doc_id"))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    offset = F.pmod(F.xxhash64(F.lit(seed), F.lit("offset"), "source"), F.lit(1 << 20)) / float(1 << 20)
    return (
        places.join(starts, same)
        .withColumn("place", place)
        .withColumn("expected", expected)
        .withColumn("offset", offset)
        .withColumn(
            "copies",
            F.floor(F.col("place") * F.col("expected") + F.col("offset"))
            - F.floor((F.col("place") - 1) * F.col("expected") + F.col("offset")),
        )
        .select("doc_id", "size", "source_size", "target", "copies", *[f"kept.{name}" for name in keep])
    )
