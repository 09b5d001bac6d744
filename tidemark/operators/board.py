"""The market board: each stock's latest price, percent change, signal and indicator value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import round_half_up_2
from tidemark.operators import decode as D

PLACE = ["ts", "msg_partition", "msg_offset", "element"]
_PLACE = "ts: timestamp, msg_partition: int, msg_offset: bigint, element: int"
LATEST_SCHEMA = (f"stock_code string, quote struct<{_PLACE}, close: double, previous: double>, "
                 f"signal struct<{_PLACE}, signal: int>, indicator struct<{_PLACE}, wd: double>")


def board_messages(envelope: DataFrame) -> DataFrame:
    """Quotes, signals and indicator readings of a batch, each in the column of its kind with its time and place."""
    whole = F.lit(0).alias("element")  # quotes and signals are one to a message
    quotes = D.decode_quotes(envelope).withColumn("element", whole)
    signals = D.decode_signals(envelope).withColumn("element", whole)
    return (
        quotes.select("stock_code", F.struct(*PLACE, "close", "previous").alias("quote"))
        .unionByName(signals.select("stock_code", F.struct(*PLACE, "signal").alias("signal")), allowMissingColumns=True)
        .unionByName(D.decode_indicators(envelope).select("stock_code", F.struct(*PLACE, "wd").alias("indicator")), allowMissingColumns=True)
    )


def latest_fields(messages: DataFrame) -> DataFrame:
    """One row per stock with the last of each kind by time and place; a maximum that tasks combine before the shuffle."""
    return messages.groupBy("stock_code").agg(*[F.max(kind).alias(kind) for kind in ("quote", "signal", "indicator")])


def market_board(latest: DataFrame, instruments: DataFrame) -> DataFrame:
    """The board over all listed stocks; fields without a message are null, other stocks are left out."""
    change = F.try_divide(F.col("quote.close") - F.col("quote.previous"), F.col("quote.previous")) * F.lit(100.0)
    return instruments.join(latest, "stock_code", "left").select(
        "stock_code", "stock_name",
        F.col("quote.close").alias("close"),
        round_half_up_2(change).alias("percent_now"),
        F.col("signal.signal").alias("signal"),
        F.col("indicator.wd").alias("wd"),
        F.greatest("quote.ts", "signal.ts", "indicator.ts").alias("updated_at"),
    )
