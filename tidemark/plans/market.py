"""Market-alert queries over the tables of one root folder.

Each function takes ``(spark, root)`` and returns a DataFrame; nothing is collected.  Message
tables are read with only the columns a query needs and filtered by topic at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import alerts as A
from tidemark.operators import decode as D
from tidemark.operators import audit, trades
from tidemark.operators import outputs as O
from tidemark.operators import signals as S
from tidemark.session import new_run_dir
from tidemark.sources.tables import read_table

ENVELOPE = ["topic", "partition", "offset", "key", "value", "ts"]


def messages(spark: SparkSession, root: str, *topics: str) -> DataFrame:
    """Distinct messages of the given topics (redelivered copies count once)."""
    env = read_table(spark, root, "market_msgs", ENVELOPE).where(F.col("topic").isin(*topics))
    return D.distinct_messages(env)


def instruments(spark: SparkSession, root: str) -> DataFrame:
    return A.load_instruments(read_table(spark, root, "instrument_feed"))


def load_instruments(spark: SparkSession, root: str) -> DataFrame:
    return instruments(spark, root)


def decode_price_candidates(spark: SparkSession, root: str) -> DataFrame:
    return D.decode_candidates(messages(spark, root, D.PRICE_TOPIC), "price")


def decode_percent_candidates(spark: SparkSession, root: str) -> DataFrame:
    return D.decode_candidates(messages(spark, root, D.PERCENT_TOPIC), "percent")


def decode_quotes(spark: SparkSession, root: str) -> DataFrame:
    return D.decode_quotes(messages(spark, root, D.QUOTE_TOPIC))


def decode_signals(spark: SparkSession, root: str) -> DataFrame:
    return D.decode_signals(messages(spark, root, D.SIGNAL_TOPIC))


def decode_indicators(spark: SparkSession, root: str) -> DataFrame:
    return D.decode_indicators(messages(spark, root, D.INDICATOR_TOPIC))


def enrich_instruments(spark: SparkSession, root: str) -> DataFrame:
    return A.enrich_instruments(decode_price_candidates(spark, root), instruments(spark, root))


def price_alerts(spark: SparkSession, root: str) -> DataFrame:
    return A.price_alerts(decode_price_candidates(spark, root))


def percent_alerts(spark: SparkSession, root: str) -> DataFrame:
    return A.percent_alerts(decode_percent_candidates(spark, root))


def _known(df: DataFrame, dim: DataFrame) -> DataFrame:
    return A.known_stocks(df, dim).drop("stock_name")


def alert_once(spark: SparkSession, root: str) -> DataFrame:
    dim = instruments(spark, root)
    alerts = _known(price_alerts(spark, root), dim).unionByName(_known(percent_alerts(spark, root), dim))
    return A.alert_once(alerts)


def limit_hits(spark: SparkSession, root: str) -> DataFrame:
    return A.limit_hits(decode_quotes(spark, root))


def limit_alerts(spark: SparkSession, root: str) -> DataFrame:
    return A.limit_alerts(limit_hits(spark, root), read_table(spark, root, "subscriptions", ["kind", "stock_code", "user_id"]))


def attach_devices(spark: SparkSession, root: str) -> DataFrame:
    return A.attach_devices(price_alerts(spark, root), read_table(spark, root, "devices"))


def _known_alert_sets(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    dim = instruments(spark, root)
    return (
        _known(price_alerts(spark, root), dim),
        _known(percent_alerts(spark, root), dim),
        _known(limit_alerts(spark, root), dim),
    )


def retire_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    price, percent, limit = _known_alert_sets(spark, root)
    fired = A.fired_keys(price, percent, limit.withColumn("kind", F.lit("limit")))
    return A.retire_subscriptions(read_table(spark, root, "subscriptions"), fired)


def prune_watchlist(spark: SparkSession, root: str) -> DataFrame:
    return A.prune_watchlist(read_table(spark, root, "watchlist"), retire_subscriptions(spark, root))


def push_log(spark: SparkSession, root: str) -> DataFrame:
    return A.push_log(*_known_alert_sets(spark, root))


def daily_alert_summary(spark: SparkSession, root: str) -> DataFrame:
    return A.daily_alert_summary(push_log(spark, root))


def render_alerts(spark: SparkSession, root: str, templates: dict[str, str] | None = None) -> DataFrame:
    out = O.render_alerts(push_log(spark, root), instruments(spark, root), templates)
    return out.drop("stock_name")


def inbox_outbox(spark: SparkSession, root: str, titles: dict[str, str] | None = None) -> DataFrame:
    rendered = O.render_alerts(push_log(spark, root), instruments(spark, root))
    return O.inbox_outbox(rendered, titles)


def push_outbox(spark: SparkSession, root: str) -> DataFrame:
    rendered = O.render_alerts(push_log(spark, root), instruments(spark, root))
    return O.push_outbox(rendered, read_table(spark, root, "devices"))


def receive_log(spark: SparkSession, root: str, topic: str = D.PRICE_TOPIC) -> DataFrame:
    return O.receive_log(messages(spark, root, topic))


def quote_log(spark: SparkSession, root: str) -> DataFrame:
    return O.quote_log(decode_quotes(spark, root))


def signal_log(spark: SparkSession, root: str) -> DataFrame:
    return O.signal_log(decode_signals(spark, root))


def error_log(spark: SparkSession, root: str) -> DataFrame:
    msgs = messages(spark, root, D.PRICE_TOPIC, D.PERCENT_TOPIC, D.QUOTE_TOPIC, D.SIGNAL_TOPIC)
    dim = instruments(spark, root)
    cols = ["topic", "msg_partition", "msg_offset", "element", "stock_code", "reason", "content", "ts"]
    checked_with_stock = (
        D.checked_candidates(msgs, "price").select(*cols)
        .unionByName(D.checked_candidates(msgs, "percent").select(*cols))
        .unionByName(D.checked_quotes(msgs).select(*cols))
    )
    return O.error_log(checked_with_stock, dim).unionByName(
        O.error_log(D.checked_signals(msgs).select(*cols), check_stock=False)
    )


def signal_transitions(spark: SparkSession, root: str) -> DataFrame:
    return S.signal_transitions(decode_signals(spark, root))


def signal_transition_counts(spark: SparkSession, root: str) -> DataFrame:
    return S.signal_transition_counts(signal_transitions(spark, root))


def sliding_rows(spark: SparkSession, root: str) -> DataFrame:
    return S.sliding_rows(decode_signals(spark, root), "120 seconds", "60 seconds")


def signal_trades(spark: SparkSession, root: str) -> DataFrame:
    """Trades by the signals.  Transitions and trades are few and read several times, so each is written first."""
    folder = new_run_dir(spark, "signal-trades")
    signal_transitions(spark, root).write.parquet(f"{folder}/transitions")
    trades.paired_trades(spark.read.parquet(f"{folder}/transitions")).write.parquet(f"{folder}/trades")
    return trades.priced_trades(spark.read.parquet(f"{folder}/trades"), decode_quotes(spark, root))


def ingest_audit(spark: SparkSession, root: str) -> DataFrame:
    return audit.ingest_audit(read_table(spark, root, "market_msgs", ["topic", "partition", "offset", "ts"]))


def hourly_limit_hits(spark: SparkSession, root: str) -> DataFrame:
    return A.hourly_limit_hits(A.limit_hits(decode_quotes(spark, root)))


# Equivalent SQL (DuckDB dialect) over the raw ``market_msgs`` table: signal decoding and transitions.
SIGNALS_CTE = """
msgs AS (SELECT DISTINCT ON (partition, "offset") * FROM market_msgs WHERE topic = 'wodeSignal'),
parsed AS (
  SELECT partition, "offset", ts, value::JSON AS j FROM msgs WHERE json_valid(value) AND json_type(value::JSON) = 'OBJECT'
),
fields AS (
  SELECT partition, "offset", ts,
         CASE WHEN json_exists(j, '$.stockCode') THEN j->'$.stockCode' ELSE j->'$.stock_code' END AS code_j,
         CASE WHEN json_exists(j, '$.wodeSignal') THEN j->'$.wodeSignal' ELSE j->'$.wd_Code' END AS sig_j
  FROM parsed
),
signals AS (
  SELECT partition AS msg_partition, "offset" AS msg_offset, code_j->>'$' AS stock_code,
         try_cast(sig_j->>'$' AS INTEGER) AS signal, ts
  FROM fields
  WHERE json_type(code_j) = 'VARCHAR' AND contains(code_j->>'$', '.')
    AND try_cast(sig_j->>'$' AS INTEGER) BETWEEN 1 AND 4
)"""

SIGNAL_TRANSITIONS_SQL = "WITH " + SIGNALS_CTE + """,
ordered AS (
  SELECT *, lag(signal) OVER (PARTITION BY stock_code ORDER BY ts, msg_partition, msg_offset) AS previous FROM signals
)
SELECT msg_partition, msg_offset, stock_code, 1 AS wd_signal, 10 * previous + signal AS wd_state, ts
FROM ordered WHERE 10 * previous + signal IN (13, 23, 31, 41)"""

SIGNAL_LOG_SQL = "WITH " + SIGNALS_CTE + """
SELECT msg_partition, msg_offset, stock_code, signal AS wd_signal, epoch_us(ts) // 1000 AS sys_create_time FROM signals"""

QUOTES_CTE = """
quote_msgs AS (
  SELECT DISTINCT ON (partition, "offset") partition, "offset", ts, value::JSON AS j FROM market_msgs
  WHERE topic = 'incDownStopNew' AND json_valid(value) AND json_type(value::JSON) = 'OBJECT'
),
quotes AS (
  SELECT partition AS msg_partition, "offset" AS msg_offset, j->>'$.stockCode' AS stock_code,
         try_cast(j->>'$.stockPriceClose' AS DOUBLE) AS close, ts
  FROM quote_msgs
  WHERE json_type(j->'$.stockCode') = 'VARCHAR' AND contains(j->>'$.stockCode', '.')
    AND isfinite(try_cast(j->>'$.stockPriceClose' AS DOUBLE)) AND isfinite(try_cast(j->>'$.stockPriceHigh' AS DOUBLE))
    AND isfinite(try_cast(j->>'$.stockPriceLow' AS DOUBLE)) AND isfinite(try_cast(j->>'$.stockPriceYesterday' AS DOUBLE))
)"""

SIGNAL_TRADES_SQL = "WITH " + SIGNALS_CTE + "," + QUOTES_CTE + """,
ordered AS (
  SELECT *, lag(signal) OVER (PARTITION BY stock_code ORDER BY ts, msg_partition, msg_offset) AS previous FROM signals
),
sides AS (
  SELECT msg_partition, msg_offset, stock_code, ts, signal = 3 AS buys FROM ordered WHERE 10 * previous + signal IN (13, 23, 31, 41)
),
turns AS (
  SELECT * FROM (SELECT *, lag(buys, 1, false) OVER (PARTITION BY stock_code ORDER BY ts, msg_partition, msg_offset) AS before FROM sides)
  WHERE buys != before
),
pairs AS (
  SELECT *, lead(ts) OVER (PARTITION BY stock_code ORDER BY ts, msg_partition, msg_offset) AS sell_ts FROM turns
),
priced AS (
  SELECT msg_partition, msg_offset, stock_code, ts AS buy_ts, sell_ts,
    (SELECT arg_max(close, (q.ts, q.msg_partition, q.msg_offset)) FROM quotes q WHERE q.stock_code = p.stock_code AND q.ts <= p.ts) AS buy_price,
    (SELECT arg_max(close, (q.ts, q.msg_partition, q.msg_offset)) FROM quotes q WHERE q.stock_code = p.stock_code AND q.ts <= p.sell_ts) AS sell_price
  FROM pairs p WHERE buys
)
SELECT *, (sell_price - buy_price) / nullif(buy_price, 0) * 100 AS return_percent FROM priced"""

INGEST_AUDIT_SQL = """
WITH messages AS (SELECT topic, partition, "offset", count(*) AS rows, max(ts) AS ts FROM market_msgs GROUP BY ALL),
timed AS (
  SELECT *, epoch_us(max(ts) OVER (PARTITION BY topic, partition ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
            - epoch_us(ts) AS behind
  FROM messages
)
SELECT topic, partition, count(*) AS messages, sum(rows) - count(*) AS copies, min("offset") AS first_offset, max("offset") AS last_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing, count(*) FILTER (WHERE behind > 0) AS late,
       greatest(coalesce(max(behind), 0), 0) // 1000 AS max_late_ms
FROM timed GROUP BY topic, partition"""

HOURLY_LIMIT_HITS_SQL = "WITH " + QUOTES_CTE + """,
hits AS (
  SELECT date_trunc('hour', ts) AS hour, string_split(j->>'$.stockCode', '.')[-1] AS exchange,
         try_cast(j->>'$.stockPriceClose' AS DOUBLE) >= try_cast(j->>'$.stockPriceHigh' AS DOUBLE) AS up,
         try_cast(j->>'$.stockPriceClose' AS DOUBLE) <= try_cast(j->>'$.stockPriceLow' AS DOUBLE) AS down
  FROM quote_msgs SEMI JOIN quotes ON msg_partition = partition AND msg_offset = "offset"
)
SELECT hour, exchange, count(*) FILTER (WHERE up) AS up_hits, count(*) FILTER (WHERE NOT up) AS down_hits
FROM hits WHERE up OR down GROUP BY ALL"""
