"""Buy and sell transitions between consecutive trading signals of a stock."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ordering import previous_in_order

# Signal codes: 1 Sell, 2 Empty, 3 Buy, 4 Hold.  Reported transitions as 10 * old + new.
TRANSITION_CODES = (13, 23, 31, 41)


def transition_rows(with_previous: DataFrame) -> DataFrame:
    """Rows whose (previous, signal) pair is a reported transition, shaped as the signal table."""
    code = F.col("previous") * 10 + F.col("signal")
    return with_previous.where(code.isin(*TRANSITION_CODES)).select(
        "msg_partition", "msg_offset", "stock_code",
        F.lit(1).alias("wd_signal"),
        code.cast("int").alias("wd_state"),
        "ts",
    )


def signal_transitions(signals: DataFrame, chunk_seconds: int = 3600) -> DataFrame:
    """Transitions 13, 23, 31 and 41 between consecutive signals per stock in (ts, partition, offset) order."""
    prev = previous_in_order(signals, "stock_code", ["ts", "msg_partition", "msg_offset"], "signal", chunk_seconds)
    return transition_rows(prev)


def signal_transition_counts(transitions: DataFrame) -> DataFrame:
    """Transitions and distinct stocks per transition code; all four codes are always present."""
    spark = transitions.sparkSession
    codes = spark.createDataFrame([(c,) for c in TRANSITION_CODES], "wd_state int")
    counts = transitions.groupBy("wd_state").agg(
        F.count(F.lit(1)).alias("transitions"), F.countDistinct("stock_code").alias("stocks")
    )
    return codes.join(F.broadcast(counts), "wd_state", "left").select(
        "wd_state",
        F.coalesce("transitions", F.lit(0)).cast("bigint").alias("transitions"),
        F.coalesce("stocks", F.lit(0)).cast("bigint").alias("stocks"),
    )


def sliding_rows(df: DataFrame, size: str = "120 seconds", slide: str = "60 seconds", ts: str = "ts") -> DataFrame:
    """Each row once per sliding window [start, start + size) that covers its time."""
    w = F.window(F.col(ts), size, slide)
    return df.select(w.start.alias("window_start"), w.end.alias("window_end"), *df.columns)
