"""Checks of landed broker messages: gaps, copies and late arrivals per topic and partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ingest_audit(records: DataFrame, block: int = 100_000) -> DataFrame:
    """One row per topic and partition: messages, copies, missing offsets, late messages and the longest delay.

    A message is late when one with a smaller offset has a later time.  The latest time so far is
    worked out in blocks of offsets, each of which starts from the maximum of those before it, so a
    long partition is the work of many tasks.
    """
    key = ["topic", "partition"]
    messages = records.groupBy(*key, "offset").agg(F.count("*").alias("rows"), F.max("ts").alias("ts"))
    messages = messages.withColumn("block", F.floor(F.col("offset") / block))
    earlier = Window.partitionBy(*key, "block").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    blocks = Window.partitionBy(*key).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    heads = messages.groupBy(*key, "block").agg(F.max("ts").alias("most")).withColumn("before", F.max("most").over(blocks)).drop("most")
    timed = messages.withColumn("reached", F.max("ts").over(earlier)).join(heads, [*key, "block"])
    behind = F.unix_micros(F.greatest("reached", "before")) - F.unix_micros("ts")
    return timed.withColumn("behind", behind).groupBy(*key).agg(
        F.count("*").alias("messages"),
        (F.sum("rows") - F.count("*")).alias("copies"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        (F.max("offset") - F.min("offset") + 1 - F.count("*")).alias("missing"),
        F.count_if(F.col("behind") > 0).alias("late"),
        F.floor(F.greatest(F.coalesce(F.max("behind"), F.lit(0)), F.lit(0)) / 1000).alias("max_late_ms"),
    )
