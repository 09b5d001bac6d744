"""Previous-value lookups along an ordered key without sending a hot key to one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def previous_in_order(df: DataFrame, key: str, order: list[str], value: str, chunk_seconds: int = 3600,
                      out: str = "previous") -> DataFrame:
    """Add ``out``: the ``value`` of the preceding row of the same ``key`` in ``order`` (null for the first).

    A plain ``lag`` over ``partitionBy(key)`` puts every row of a key into one task, so one hot
    stock would stall the stage.  Here rows are windowed per (key, time chunk of ``order[0]``), and
    the first row of each chunk takes the last value of the key's previous non-empty chunk from a
    small per-chunk summary.  The result equals the plain ``lag``.
    """
    ts = order[0]
    chunk = F.floor(F.unix_micros(F.col(ts)) / F.lit(chunk_seconds * 1_000_000)).alias("_chunk")
    rows = df.select("*", chunk)
    within = Window.partitionBy(key, "_chunk").orderBy(*order)
    rows = rows.withColumn(out, F.lag(value).over(within))
    last = rows.groupBy(key, "_chunk").agg(F.max(F.struct(*order, value)).alias("_last"))
    carry = last.select(
        key, "_chunk",
        F.lag(F.col("_last")[value]).over(Window.partitionBy(key).orderBy("_chunk")).alias("_carry"),
    )
    joined = rows.join(carry, [key, "_chunk"], "inner")
    return joined.withColumn(out, F.coalesce(F.col(out), F.col("_carry"))).drop("_chunk", "_carry")


def latest_in_order(df: DataFrame, key: str, order: list[str], value: str, chunk_seconds: int = 3600,
                    out: str = "latest") -> DataFrame:
    """Add ``out``: the last ``value`` that is not null up to and including the row, per ``key`` in ``order``.

    The time ``order[0]`` cuts each key into chunks, as in ``previous_in_order``; a chunk starts with
    the last value of those before it.
    """
    chunk = F.floor(F.unix_micros(F.col(order[0])) / F.lit(chunk_seconds * 1_000_000)).alias("_chunk")
    rows = df.select("*", chunk)
    within = Window.partitionBy(key, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn(out, F.last(value, ignorenulls=True).over(within))
    held = F.max(F.when(F.col(value).isNotNull(), F.struct(*order, value)))[value]
    before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    last = rows.groupBy(key, "_chunk").agg(held.alias("_held"))
    carry = last.select(key, "_chunk", F.last("_held", ignorenulls=True).over(before).alias("_carry"))
    return rows.join(carry, [key, "_chunk"]).withColumn(out, F.coalesce(out, "_carry")).drop("_chunk", "_carry")


def running_total(df: DataFrame, key: str, ts: str, value: str, chunk_seconds: int = 3600, out: str = "total") -> DataFrame:
    """Add ``out``: the sum of ``value`` up to and including the row, per ``key`` in order of ``ts``.

    Keys are cut into chunks of time, as in ``previous_in_order``; a chunk starts with the sum of those before it.
    """
    chunk = F.floor(F.unix_micros(F.col(ts)) / F.lit(chunk_seconds * 1_000_000)).alias("_chunk")
    rows = df.select("*", chunk)
    within = Window.partitionBy(key, "_chunk").orderBy(ts).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(key, "_chunk").agg(F.sum(value).alias("_sum"))
    carry = sums.select(F.col(key).alias("_key"), F.col("_chunk").alias("_at"), F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_carry"))
    joined = rows.join(carry, F.col(key).eqNullSafe(F.col("_key")) & F.col("_chunk").eqNullSafe(F.col("_at")))
    return joined.withColumn(out, F.sum(value).over(within) + F.col("_carry")).drop("_chunk", "_key", "_at", "_carry")
