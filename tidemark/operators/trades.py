"""Trades that follow the signals: each buy transition paired with the next sell, at the prices of the time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ordering import latest_in_order, previous_in_order

BUYS = (13, 23)
PLACE = ["ts", "msg_partition", "msg_offset"]


def paired_trades(transitions: DataFrame) -> DataFrame:
    """``stock_code``, ``buy`` (its time, partition and offset) and ``sell_ts``, null for a trade still open.

    A buy opens a trade unless one is open, and the next sell closes it.  So whether a trade is open
    depends only on the side of the transition before: the first of each run of buys opens one,
    and the first of the run of sells that follows closes it.
    """
    sided = transitions.select("stock_code", *PLACE, F.col("wd_state").isin(*BUYS).alias("buys"))
    before = previous_in_order(sided, "stock_code", PLACE, "buys", out="before")
    turns = before.where(F.col("buys") != F.coalesce("before", F.lit(False))).drop("before")
    turns = turns.withColumn("buy", F.when(F.col("buys"), F.struct(*PLACE)))
    closed = previous_in_order(turns, "stock_code", PLACE, "buy", out="opened").where("not buys")
    last = turns.groupBy("stock_code").agg(F.max(F.struct(*PLACE, "buys")).alias("last")).where("last.buys")
    return closed.select("stock_code", F.col("opened").alias("buy"), F.col("ts").alias("sell_ts")).unionByName(
        last.select("stock_code", F.struct(*[F.col(f"last.{x}").alias(x) for x in PLACE]).alias("buy"), F.lit(None).cast("timestamp").alias("sell_ts"))
    )


def priced_trades(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """What each of the paired ``trades`` would have returned, at the last quoted close at or before its buy and its sell."""
    trade = F.struct("buy", "sell_ts").alias("trade")
    asked = trades.select("stock_code", trade, F.explode(F.array(F.struct(F.col("buy.ts").alias("ts"), F.lit(True).alias("buys")),
                                                                   F.struct(F.col("sell_ts").alias("ts"), F.lit(False).alias("buys")))).alias("at"))
    asked = asked.where("at.ts is not null").select("stock_code", "trade", "at.ts", "at.buys", F.lit(1).alias("asks"))
    both = quotes.select("stock_code", *PLACE, "close", F.lit(0).alias("asks")).unionByName(asked, allowMissingColumns=True)
    # a quote of the same moment comes before the question
    priced = latest_in_order(both, "stock_code", ["ts", "asks", "msg_partition", "msg_offset"], "close", out="price")
    prices = priced.where("asks = 1").groupBy("stock_code", "trade").agg(
        F.max(F.when(F.col("buys"), F.col("price"))).alias("buy_price"),
        F.max(F.when(~F.col("buys"), F.col("price"))).alias("sell_price"),
    )
    return prices.select(
        F.col("trade.buy.msg_partition").alias("msg_partition"),
        F.col("trade.buy.msg_offset").alias("msg_offset"),
        "stock_code",
        F.col("trade.buy.ts").alias("buy_ts"),
        F.col("trade.sell_ts").alias("sell_ts"),
        "buy_price", "sell_price",
        (F.try_divide(F.col("sell_price") - F.col("buy_price"), F.col("buy_price")) * 100).alias("return_percent"),
    )
