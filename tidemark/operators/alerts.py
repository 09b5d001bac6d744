"""Instrument dimension, threshold and limit alerts, subscriber fan-out and subscription upkeep."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import json_fields as J
from tidemark.functions.text import round_half_up_2, short_code

# Alert kinds as stored in the subscriptions table.
KINDS = ("price_down", "price_up", "percent_down", "percent_up", "limit")


def load_instruments(feed: DataFrame) -> DataFrame:
    """Stock code -> name from ordered JSON records ``(position, record)``; the last record per code wins.

    Unparsable records and records without a string ``stockCode`` are skipped; names are kept as stored.
    """
    doc = J.parse(F.col("record"))
    code_v = J.field(doc, "stockCode")
    parsed = feed.select(
        "position",
        F.when(J.is_string(code_v), J.text(code_v)).alias("stock_code"),
        J.text(J.field(doc, "stockName")).alias("stock_name"),
    ).where(F.col("stock_code").isNotNull())
    latest = parsed.groupBy("stock_code").agg(F.max(F.struct("position", "stock_name")).alias("r"))
    return latest.select("stock_code", F.col("r.stock_name").alias("stock_name"))


def enrich_instruments(rows: DataFrame, instruments: DataFrame) -> DataFrame:
    """Add ``stock_name`` (null for unknown codes, rows kept) and ``short_code`` (text before the last dot).

    The dimension has one row per listed stock.  Adaptive execution measures it at run time and
    broadcasts it when small.
    """
    dim = instruments.select("stock_code", "stock_name")
    return rows.join(dim, "stock_code", "left").select(
        *rows.columns, "stock_name", short_code(F.col("stock_code")).alias("short_code")
    )


def known_stocks(rows: DataFrame, instruments: DataFrame) -> DataFrame:
    """Rows whose stock_code is in the instrument dimension, with its ``stock_name``."""
    dim = instruments.select("stock_code", "stock_name")
    return rows.join(dim, "stock_code", "inner").select(*rows.columns, "stock_name")


def _threshold_alerts(candidates: DataFrame, down_kind: str, up_kind: str) -> DataFrame:
    down = F.col("state") == 0
    fires = F.when(down, F.col("observed") <= F.col("threshold")).otherwise(F.col("observed") >= F.col("threshold"))
    return candidates.where(fires).select(
        "msg_partition", "msg_offset", "element", "stock_code", "user_id", "state", "observed", "threshold",
        F.when(down, F.lit(down_kind)).otherwise(F.lit(up_kind)).alias("kind"),
        "ts",
    )


def price_alerts(candidates: DataFrame) -> DataFrame:
    """Candidates whose price reached the threshold: state 0 fires at or below it, any other state at or above."""
    return _threshold_alerts(candidates, "price_down", "price_up")


def percent_alerts(candidates: DataFrame) -> DataFrame:
    """The same test on signed percent change: a 5% fall needs the threshold -5."""
    return _threshold_alerts(candidates, "percent_down", "percent_up")


def alert_once(alerts: DataFrame) -> DataFrame:
    """Keep only the earliest alert per (kind, stock_code, user_id) in (ts, partition, offset, element) order.

    A grouped ``min`` over an ordering struct is combined map-side, so a hot stock or user costs
    one partial row per task rather than a full sort.
    """
    order = F.struct("ts", "msg_partition", "msg_offset", "element", "observed", "threshold")
    first = alerts.groupBy("kind", "stock_code", "user_id").agg(F.min(order).alias("f"))
    return first.select(
        "kind", "stock_code", "user_id",
        F.col("f.msg_partition").alias("msg_partition"),
        F.col("f.msg_offset").alias("msg_offset"),
        F.col("f.element").alias("element"),
        F.col("f.observed").alias("observed"),
        F.col("f.threshold").alias("threshold"),
        F.col("f.ts").alias("ts"),
    )


def limit_hits(quotes: DataFrame) -> DataFrame:
    """Quotes at or past the day's limit: 1 when close >= high, else 0 when close <= low.

    ``percent_now`` is ``(close - previous) / previous * 100`` rounded half up to two decimals, null
    for a previous close of 0 (the hit is kept).
    """
    flag = F.when(F.col("close") >= F.col("high"), F.lit(1)).when(F.col("close") <= F.col("low"), F.lit(0))
    pct = F.try_divide(F.col("close") - F.col("previous"), F.col("previous")) * F.lit(100.0)
    return quotes.select(
        "msg_partition", "msg_offset", "stock_code", "close", "high", "low", "previous",
        flag.alias("inc_drop_stop"),
        round_half_up_2(pct).alias("percent_now"),
        "ts",
    ).where(J.keep_if(F.col("inc_drop_stop").isNotNull()))


def hourly_limit_hits(hits: DataFrame) -> DataFrame:
    """Upper and lower limit hits per UTC hour and exchange, the text after the last dot of the stock code."""
    exchange = F.substring_index("stock_code", ".", -1).alias("exchange")
    return hits.groupBy(F.date_trunc("hour", "ts").alias("hour"), exchange).agg(
        F.count_if(F.col("inc_drop_stop") == 1).alias("up_hits"), F.count_if(F.col("inc_drop_stop") == 0).alias("down_hits")
    )


def first_hits(hits: DataFrame) -> DataFrame:
    """Each stock's first hit in (ts, partition, offset) order; a map-side-combined grouped min."""
    order = F.struct("ts", "msg_partition", "msg_offset", "inc_drop_stop", "percent_now")
    first = hits.groupBy("stock_code").agg(F.min(order).alias("f"))
    return first.select(
        "stock_code",
        F.col("f.inc_drop_stop").alias("inc_drop_stop"),
        F.col("f.percent_now").alias("percent_now"),
        F.col("f.ts").alias("ts"),
        F.col("f.msg_partition").alias("msg_partition"),
        F.col("f.msg_offset").alias("msg_offset"),
    )


def limit_subscribers(subscriptions: DataFrame) -> DataFrame:
    return subscriptions.where(F.col("kind") == F.lit("limit")).select("stock_code", "user_id").distinct()


def limit_alerts(hits: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Fan each stock's first limit hit out to its distinct limit subscribers, one alert each.

    Hits are reduced to one row per stock before the join, so a popular stock costs one row per
    subscriber rather than hits times subscribers.  The per-stock side is bounded by the number of
    listed stocks; adaptive execution broadcasts it when its measured size allows.
    """
    first = first_hits(hits)
    return limit_subscribers(subscriptions).join(first, "stock_code", "inner").select(
        "stock_code", "user_id", "inc_drop_stop", "percent_now", "ts", "msg_partition", "msg_offset"
    )


def attach_devices(alerts: DataFrame, devices: DataFrame) -> DataFrame:
    """Add each alerted user's ``device_type`` and ``client_id``; users without a device keep their alerts."""
    dev = devices.select("user_id", "device_type", "client_id")
    return alerts.join(dev, "user_id", "left").select(
        "msg_partition", "msg_offset", "element", "user_id", "kind", "device_type", "client_id"
    )


def fired_keys(*alert_frames: DataFrame) -> DataFrame:
    """Distinct (kind, stock_code, user_id) of fired alerts."""
    keys = None
    for frame in alert_frames:
        part = frame.select("kind", "stock_code", "user_id")
        keys = part if keys is None else keys.unionByName(part)
    return keys.distinct()


def retire_subscriptions(subscriptions: DataFrame, fired: DataFrame) -> DataFrame:
    """Subscriptions still waiting: every row whose (kind, stock_code, user_id) has not fired."""
    return subscriptions.join(fired, ["kind", "stock_code", "user_id"], "left_anti").select(
        "kind", "stock_code", "user_id", "threshold"
    )


def prune_watchlist(watchlist: DataFrame, waiting: DataFrame) -> DataFrame:
    """Distinct watch-list pairs that still have a waiting subscriber of the same kind."""
    pairs = waiting.select("kind", "stock_code").distinct()
    return watchlist.select("kind", "stock_code").distinct().join(pairs, ["kind", "stock_code"], "left_semi")


def push_log(price: DataFrame, percent: DataFrame, limit: DataFrame) -> DataFrame:
    """One sparse log of price, percent and limit alerts; columns a kind does not set stay null."""
    ms = F.unix_millis(F.col("ts")).alias("sys_create_time")
    price_rows = price.select(
        "kind", "stock_code", "user_id",
        F.when(F.col("kind") == "price_down", F.col("threshold")).alias("drop_price"),
        F.when(F.col("kind") == "price_up", F.col("threshold")).alias("inc_price"),
        F.col("observed").alias("price_now"),
        ms,
    )
    percent_rows = percent.select(
        "kind", "stock_code", "user_id",
        F.when(F.col("kind") == "percent_down", F.col("threshold")).alias("drop_percent"),
        F.when(F.col("kind") == "percent_up", F.col("threshold")).alias("inc_percent"),
        F.col("observed").alias("percent_now"),
        ms,
    )
    limit_rows = limit.select(
        F.lit("limit").alias("kind"), "stock_code", "user_id",
        F.col("percent_now").cast("double").alias("percent_now"),
        F.col("inc_drop_stop").cast("int").alias("inc_drop_stop"),
        ms,
    )
    out = price_rows.unionByName(percent_rows, allowMissingColumns=True).unionByName(limit_rows, allowMissingColumns=True)
    return out.select(
        "kind", "stock_code", "user_id",
        F.col("drop_price").cast("double"), F.col("inc_price").cast("double"), F.col("price_now").cast("double"),
        F.col("drop_percent").cast("double"), F.col("inc_percent").cast("double"), F.col("percent_now").cast("double"),
        F.col("inc_drop_stop").cast("int"), "sys_create_time",
    )


def daily_alert_summary(log: DataFrame) -> DataFrame:
    """Alerts, distinct users and distinct stocks per UTC day and kind."""
    day = F.to_date(F.timestamp_millis(F.col("sys_create_time"))).alias("day")
    return log.groupBy(day, "kind").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.countDistinct("user_id").alias("users"),
        F.countDistinct("stock_code").alias("stocks"),
    )
