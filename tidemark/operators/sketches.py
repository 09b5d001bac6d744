"""Heavy hitters with bounded memory, from Spark's mergeable sketch of frequent items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(terms: DataFrame, column: str = "term", support: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Terms whose share of all rows exceeds ``support``, with an estimated count.

    Each task tracks at most ``tracked`` terms, so an estimate is off by a few ``1 / tracked`` of all rows
    at most.  Terms a little below ``support`` may be returned too, but none below half of it.
    Null terms do not count.
    """
    most = int(2 / support)  # no more terms can have half of the support
    sketch = F.expr(f"approx_top_k({column}, {most}, {max(tracked, most)})").alias("top")
    found = terms.where(F.col(column).isNotNull()).agg(sketch, F.count(F.lit(1)).alias("n"))
    rows = found.select("n", F.inline("top").alias("term", "approx_count"))
    return rows.where(F.col("approx_count") > F.col("n") * (support * 0.9)).select("term", "approx_count")
