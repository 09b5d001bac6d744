"""Market streams: ingestion, threshold and limit alert services, and the trading-signal tracker.

Each job reads broker records (see ``topic_stream``), keeps its position in a checkpoint and writes
every output table batch by batch under ``out_dir/<table>/batch_id=N``; a retried or restarted
batch overwrites its own folder, so no row is lost or doubled.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, TimerValues

from tidemark.operators import alerts as A
from tidemark.operators import board as B
from tidemark.operators import decode as D
from tidemark.operators import outputs as O
from tidemark.operators.signals import TRANSITION_CODES
from tidemark.sources.tables import read_table
from tidemark.streaming.common import read_batches, record_stream, run_to_end, timed_state, topic_records, topic_stream, write_batch
from tidemark.streaming.kept import KeptTable, once_each

ENVELOPE_SCHEMA = "topic string, partition int, offset bigint, key string, value string, ts timestamp"


def _dimensions(spark: SparkSession, tables_root: str, out_dir: str) -> dict[str, DataFrame]:
    """Instrument dimension (written once per run) and the subscription tables."""
    A.load_instruments(read_table(spark, tables_root, "instrument_feed")).write.mode("overwrite").parquet(
        f"{out_dir}/instruments"
    )
    return {
        "instruments": spark.read.parquet(f"{out_dir}/instruments"),
        "subscriptions": read_table(spark, tables_root, "subscriptions"),
        "watchlist": read_table(spark, tables_root, "watchlist"),
        "devices": read_table(spark, tables_root, "devices"),
    }


def read_topic(spark: SparkSession, source: str, out_dir: str, topics: str = "stockPrice,stockPercent",
               glob: str | None = None, max_files_per_trigger: int | None = None, brokers: str | None = None,
               starting: str = "earliest") -> DataFrame:
    """Land the records of a comma-separated topic list, one per (topic, partition, offset)."""
    wanted = [t.strip() for t in topics.split(",") if t.strip()]
    records = topic_records(spark, source, glob, max_files_per_trigger, brokers=brokers, topics=wanted, starting=starting)
    path = f"{out_dir}/records"
    land = once_each(spark, f"{out_dir}/_read", lambda b, i: write_batch(b, path, i))
    run_to_end(records, f"{out_dir}/_checkpoint", land)
    return read_batches(spark, path, ENVELOPE_SCHEMA).drop("batch_id")


def market_ingest_job(spark: SparkSession, source: str, out_dir: str, max_rows: int = 6000,
                      glob: str | None = None, max_files_per_trigger: int | None = None,
                      brokers: str | None = None, topics: list[str] | None = None, starting: str = "earliest") -> DataFrame:
    """Land the broker log in a table, at most ``max_rows`` records per trigger, each once and unchanged.

    Landed files may hold any number of records, so they are first dealt to files of at most
    ``max_rows``, of which a trigger takes one.
    """
    if brokers:
        records = topic_records(spark, source, max_offsets_per_trigger=max_rows, brokers=brokers, topics=topics, starting=starting)
    else:
        landed = topic_records(spark, source, glob, max_files_per_trigger, topics=topics)
        run_to_end(landed, f"{out_dir}/_checkpoint_dealt", sink="parquet",
                   sink_options={"path": f"{out_dir}/_dealt", "maxRecordsPerFile": str(max_rows)})
        records = record_stream(spark, f"{out_dir}/_dealt", "market_msgs", max_files_per_trigger=1)
    path = f"{out_dir}/landing"
    land = once_each(spark, f"{out_dir}/_read", lambda b, i: write_batch(b, path, i))
    run_to_end(records, f"{out_dir}/_checkpoint", land)
    return read_batches(spark, path, ENVELOPE_SCHEMA).drop("batch_id")


def append_table(spark: SparkSession, source: str, out_dir: str, glob: str | None = None,
                 max_files_per_trigger: int | None = None, brokers: str | None = None) -> DataFrame:
    """Append the signal log of every batch to a table, each message once."""
    records = topic_records(spark, source, glob, max_files_per_trigger, brokers=brokers, topics=[D.SIGNAL_TOPIC])
    path = f"{out_dir}/wd_signal_log"
    log = once_each(spark, f"{out_dir}/_read", lambda b, i: write_batch(O.signal_log(D.decode_signals(b)), path, i))
    run_to_end(records, f"{out_dir}/_checkpoint", log)
    return read_batches(spark, path, "msg_partition int, msg_offset bigint, stock_code string, wd_signal int, "
                                     "sys_create_time bigint").drop("batch_id")


def compact_subscriptions(spark: SparkSession, out_dir: str, subscriptions: DataFrame, watchlist: DataFrame) -> None:
    """Materialize waiting subscriptions and the pruned watch list from the fired-key log."""
    fired = read_batches(spark, f"{out_dir}/fired", "kind string, stock_code string, user_id bigint").drop("batch_id")
    waiting = A.retire_subscriptions(subscriptions, fired.distinct())
    waiting.write.mode("overwrite").parquet(f"{out_dir}/subscriptions_waiting")
    waiting = spark.read.parquet(f"{out_dir}/subscriptions_waiting")
    A.prune_watchlist(watchlist, waiting).write.mode("overwrite").parquet(f"{out_dir}/watchlist_kept")


def threshold_alert_job(spark: SparkSession, source: str, tables_root: str, out_dir: str, kind: str = "price",
                        glob: str | None = None, max_files_per_trigger: int | None = None,
                        brokers: str | None = None) -> DataFrame:
    """Price (``kind='price'``) or percent alert service.

    Per batch: log every message, set failed elements aside with their reason, alert candidates
    that reached their threshold on listed stocks, log the alerts, write push payloads for users
    with a device, and record the fired subscriptions.  A candidate sent twice alerts twice; copies of a
    message count once, and messages may come late by any time.
    """
    topic = D.CANDIDATE_FIELDS[kind][0]
    dims = _dimensions(spark, tables_root, out_dir)
    records = topic_records(spark, source, glob, max_files_per_trigger, brokers=brokers, topics=[topic])
    value_name = "price_now" if kind == "price" else "percent_now"
    select_alerts = A.price_alerts if kind == "price" else A.percent_alerts

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(O.receive_log(batch), f"{out_dir}/receive_log", batch_id)
        checked = D.checked_candidates(batch, kind).persist()
        write_batch(O.error_log(checked, dims["instruments"]), f"{out_dir}/error_log", batch_id)
        candidates = checked.where(F.col("reason").isNull()).select(*D.CANDIDATE_COLUMNS)
        alerts = A.known_stocks(select_alerts(candidates), dims["instruments"]).persist()
        write_batch(alerts.select(
            "msg_partition", "msg_offset", "element", "stock_code", "user_id", "kind",
            F.col("observed").alias(value_name), "threshold", "stock_name", F.col("ts").alias("sys_create_time"),
        ), f"{out_dir}/alerts", batch_id)
        empty = alerts.limit(0)
        log = A.push_log(alerts, empty, empty.select(
            "stock_code", "user_id", F.lit(None).cast("int").alias("inc_drop_stop"),
            F.lit(None).cast("decimal(18,2)").alias("percent_now"), "ts")) if kind == "price" else A.push_log(
            empty, alerts, empty.select("stock_code", "user_id", F.lit(None).cast("int").alias("inc_drop_stop"),
                                        F.lit(None).cast("decimal(18,2)").alias("percent_now"), "ts"))
        write_batch(log, f"{out_dir}/push_log", batch_id)
        rendered = O.render_alerts(log, dims["instruments"])
        write_batch(O.push_outbox(rendered, dims["devices"]), f"{out_dir}/push_outbox", batch_id)
        write_batch(alerts.select("kind", "stock_code", "user_id").distinct(), f"{out_dir}/fired", batch_id)
        alerts.unpersist()
        checked.unpersist()

    run_to_end(records, f"{out_dir}/_checkpoint", once_each(spark, f"{out_dir}/_read", on_batch))
    compact_subscriptions(spark, out_dir, dims["subscriptions"], dims["watchlist"])
    return read_batches(spark, f"{out_dir}/alerts", "msg_partition int, msg_offset bigint, element int, "
                        f"stock_code string, user_id bigint, kind string, {value_name} double, threshold double, "
                        "stock_name string, sys_create_time timestamp").drop("batch_id")


def price_alert_job(spark: SparkSession, source: str, tables_root: str, out_dir: str, **kw) -> DataFrame:
    return threshold_alert_job(spark, source, tables_root, out_dir, "price", **kw)


def percent_alert_job(spark: SparkSession, source: str, tables_root: str, out_dir: str, **kw) -> DataFrame:
    return threshold_alert_job(spark, source, tables_root, out_dir, "percent", **kw)


ONCE_SCHEMA = ("kind string, stock_code string, user_id bigint, msg_partition int, msg_offset bigint, element int, "
               "observed double, threshold double, ts timestamp")


def alert_once_job(spark: SparkSession, source: str, tables_root: str, out_dir: str, glob: str | None = None,
                   max_files_per_trigger: int | None = None, brokers: str | None = None) -> DataFrame:
    """Alert each price and percent subscription once, by its earliest alert on a listed stock.

    The table of alerts is kept across batches.  An alert that comes late, but is earlier by message
    time, takes the place of the one held; copies and later repeats change nothing.
    """
    instruments = _dimensions(spark, tables_root, out_dir)["instruments"]
    alerts = KeptTable(spark, f"{out_dir}/alerts", ONCE_SCHEMA, A.alert_once)
    records = topic_records(spark, source, glob, max_files_per_trigger, brokers=brokers, topics=[D.PRICE_TOPIC, D.PERCENT_TOPIC])

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        reached = A.price_alerts(D.decode_candidates(batch, "price")).unionByName(A.percent_alerts(D.decode_candidates(batch, "percent")))
        alerts.update(batch_id, A.alert_once(A.known_stocks(reached, instruments)))

    run_to_end(records, f"{out_dir}/_checkpoint", on_batch)
    return alerts.latest()


def market_snapshot_job(spark: SparkSession, source: str, tables_root: str, out_dir: str, glob: str | None = None,
                        max_files_per_trigger: int | None = None, brokers: str | None = None) -> DataFrame:
    """A live board with each listed stock's latest price, percent change, signal and indicator value.

    Every field is held with the time of its message, and only a later message replaces it.  So
    the board does not depend on how messages are batched, delayed or repeated.
    """
    instruments = _dimensions(spark, tables_root, out_dir)["instruments"]
    board = KeptTable(spark, f"{out_dir}/latest", B.LATEST_SCHEMA, B.latest_fields)
    topics = [D.QUOTE_TOPIC, D.SIGNAL_TOPIC, D.INDICATOR_TOPIC]
    records = topic_records(spark, source, glob, max_files_per_trigger, brokers=brokers, topics=topics)
    run_to_end(records, f"{out_dir}/_checkpoint", lambda b, i: board.update(i, B.latest_fields(B.board_messages(b))))
    return B.market_board(board.latest(), instruments)


# ---------------------------------------------------------------- ordered per-stock state

FIRST_HIT_SCHEMA = ("stock_code string, inc_drop_stop int, percent_now decimal(18,2), ts timestamp, "
                    "msg_partition int, msg_offset bigint")
FIRST_HIT_STATE = ("done boolean, ts_us long, msg_partition int, msg_offset long, inc_drop_stop int, "
                   "percent_now string")


def _first_hit(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Hold a stock's earliest hit until the watermark passes it, then emit it once."""
    cols = ["stock_code", "inc_drop_stop", "percent_now", "ts", "msg_partition", "msg_offset"]
    best = state.get if state.exists else (False, None, None, None, None, None)
    for pdf in () if state.hasTimedOut else pdfs:
        if best[0] or pdf.empty:
            continue
        ts_us = pdf["ts"].astype("datetime64[us]").astype("int64")
        frame = pd.DataFrame({"t": ts_us, "p": pdf["msg_partition"], "o": pdf["msg_offset"],
                              "f": pdf["inc_drop_stop"], "c": pdf["percent_now"]})
        row = frame.sort_values(["t", "p", "o"]).iloc[0]
        cand = (int(row.t), int(row.p), int(row.o))
        if best[1] is None or cand < (best[1], best[2], best[3]):
            best = (False, cand[0], cand[1], cand[2], int(row.f), None if pd.isna(row.c) else str(row.c))
    if best[0] or best[1] is None:
        return
    # A later hit can come when the watermark is already past the held one, which no timeout may then name.
    if state.hasTimedOut or state.getCurrentWatermarkMs() > best[1] // 1000:
        state.update((True, *best[1:]))
        yield pd.DataFrame([{
            "stock_code": key[0], "inc_drop_stop": best[4],
            "percent_now": None if best[5] is None else Decimal(best[5]),
            "ts": pd.Timestamp(best[1], unit="us"), "msg_partition": best[2], "msg_offset": best[3],
        }], columns=cols)
    else:
        state.update(best)
        state.setTimeoutTimestamp(best[1] // 1000 + 1)


def limit_alert_job(spark: SparkSession, source: str, tables_root: str, out_dir: str, lateness: str = "5 minutes",
                    glob: str | None = None, max_files_per_trigger: int | None = None,
                    brokers: str | None = None) -> DataFrame:
    """Daily-limit alert service: each limit subscriber of a listed stock is alerted once.

    A stock's first hit in (ts, partition, offset) order is final once the watermark passes it,
    because records arrive at most ``lateness`` late.  Per-stock state holds that hit until then
    (``applyInPandasWithState`` with an event-time timeout) and remembers the stock afterwards.
    Logs of messages, quotes and failures are written by a second, stateless query.
    """
    dims = _dimensions(spark, tables_root, out_dir)
    env = topic_stream(spark, source, [D.QUOTE_TOPIC], lateness, glob, max_files_per_trigger, brokers=brokers)
    records = topic_records(spark, source, glob, max_files_per_trigger, brokers=brokers, topics=[D.QUOTE_TOPIC])

    def on_logs(batch: DataFrame, batch_id: int) -> None:
        write_batch(O.receive_log(batch), f"{out_dir}/receive_log", batch_id)
        checked = D.checked_quotes(batch).persist()
        write_batch(O.quote_log(checked.where(F.col("reason").isNull())), f"{out_dir}/quote_log", batch_id)
        write_batch(O.error_log(checked, dims["instruments"]), f"{out_dir}/error_log", batch_id)
        checked.unpersist()

    run_to_end(records, f"{out_dir}/_checkpoint_logs", once_each(spark, f"{out_dir}/_read", on_logs))

    hits = A.limit_hits(D.decode_quotes(env, filter_topic=False))
    firsts = hits.groupBy("stock_code").applyInPandasWithState(
        _first_hit, FIRST_HIT_SCHEMA, FIRST_HIT_STATE, "append", GroupStateTimeout.EventTimeTimeout
    )

    def on_hits(batch: DataFrame, batch_id: int) -> None:
        fanned = A.limit_subscribers(dims["subscriptions"]).join(batch, "stock_code", "inner")
        alerts = A.known_stocks(fanned, dims["instruments"]).persist()
        write_batch(alerts.select("stock_code", "user_id", "inc_drop_stop", "percent_now", "stock_name",
                                  F.col("ts").alias("sys_create_time")), f"{out_dir}/alerts", batch_id)
        empty = spark.createDataFrame([], "kind string, stock_code string, user_id bigint, observed double, "
                                          "threshold double, ts timestamp")
        write_batch(A.push_log(empty, empty, alerts), f"{out_dir}/push_log", batch_id)
        write_batch(alerts.select(F.lit("limit").alias("kind"), "stock_code", "user_id"), f"{out_dir}/fired", batch_id)
        alerts.unpersist()

    run_to_end(firsts, f"{out_dir}/_checkpoint_alerts", on_hits)
    compact_subscriptions(spark, out_dir, dims["subscriptions"], dims["watchlist"])
    return read_batches(spark, f"{out_dir}/alerts", "stock_code string, user_id bigint, inc_drop_stop int, "
                        "percent_now decimal(18,2), stock_name string, sys_create_time timestamp").drop("batch_id")


TRANSITION_SCHEMA = ("msg_partition int, msg_offset bigint, stock_code string, wd_signal int, wd_state int, "
                     "ts timestamp")
SIGNAL = "t long, p int, o long, s int"


class SignalTracker(StatefulProcessor):
    """A stock's transitions in (ts, partition, offset) order, given out once the watermark has passed them.

    New signals are added to a waiting list, since earlier ones may still arrive.  Timers on full
    ``hold_ms`` of event time take out those that are over, so the list is not written anew with each
    batch.  The last signal taken out is kept, and the next one is compared with it.
    """

    def __init__(self, hold_ms: int = 60_000):
        self.hold_ms = hold_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getListState("waiting", SIGNAL)
        self.last = handle.getValueState("last", SIGNAL)

    def wake_after(self, first_us: int) -> None:
        self.handle.registerTimer((first_us // 1000 // self.hold_ms + 1) * self.hold_ms)

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        for new in rows:
            if len(new):
                times = new["ts"].astype("datetime64[us]").astype("int64")
                found = zip(times, new["msg_partition"], new["msg_offset"], new["signal"], strict=True)
                self.waiting.appendList([tuple(map(int, row)) for row in found])
                self.wake_after(int(times.min()))
        return iter(())

    def handleExpiredTimer(self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo) -> Iterator[pd.DataFrame]:
        rows = pd.DataFrame(list(self.waiting.get()), columns=list("tpos"), dtype="int64")
        last = self.last.get() if self.last.exists() else None
        over = rows["t"] < timerValues.getCurrentWatermarkInMs() * 1000
        later = rows[~over]
        if len(later):
            self.waiting.put(list(later.itertuples(index=False, name=None)))
            self.wake_after(int(later["t"].min()))
        else:
            self.waiting.clear()
        ready = rows[over].drop_duplicates(["p", "o"])
        if last is not None:  # copies of signals that were taken out before
            places = pd.MultiIndex.from_frame(ready[["t", "p", "o"]])
            ready = ready[np.array([place > tuple(last)[:3] for place in places], dtype=bool)]
        ready = ready.sort_values(["t", "p", "o"])
        if len(ready):
            self.last.update(tuple(map(int, ready.iloc[-1])))
            state = ready["s"].shift(fill_value=last[3] if last is not None else 0) * 10 + ready["s"]
            turned = state.isin(TRANSITION_CODES)
            out = ready[turned]
            yield pd.DataFrame({
                "msg_partition": out["p"], "msg_offset": out["o"], "stock_code": key[0], "wd_signal": 1,
                "wd_state": state[turned], "ts": pd.to_datetime(out["t"], unit="us"),
            })

    def close(self) -> None:
        pass


def signal_alert_job(spark: SparkSession, source: str, out_dir: str, lateness: str = "5 minutes",
                     glob: str | None = None, max_files_per_trigger: int | None = None,
                     brokers: str | None = None) -> DataFrame:
    """Trading-signal tracker: log every signal and record buy and sell transitions per stock.

    Transitions come in event-time order per stock, whatever the batching, because each stock's
    state keeps its last signal and those still within ``lateness`` (see ``SignalTracker``).
    """
    env = topic_stream(spark, source, [D.SIGNAL_TOPIC], lateness, glob, max_files_per_trigger, brokers=brokers)
    records = topic_records(spark, source, glob, max_files_per_trigger, brokers=brokers, topics=[D.SIGNAL_TOPIC])

    def on_logs(batch: DataFrame, batch_id: int) -> None:
        checked = D.checked_signals(batch).persist()
        write_batch(O.signal_log(checked.where(F.col("reason").isNull())), f"{out_dir}/wd_signal_log", batch_id)
        write_batch(O.error_log(checked, check_stock=False), f"{out_dir}/error_log", batch_id)
        checked.unpersist()

    run_to_end(records, f"{out_dir}/_checkpoint_logs", once_each(spark, f"{out_dir}/_read", on_logs))
    transitions = D.decode_signals(env, filter_topic=False).groupBy("stock_code").transformWithStateInPandas(
        SignalTracker(), TRANSITION_SCHEMA, "append", "eventtime"
    )
    path = f"{out_dir}/wd_signal"
    with timed_state(spark):
        run_to_end(transitions, f"{out_dir}/_checkpoint_signals", lambda b, i: write_batch(b, path, i))
    return read_batches(spark, path, TRANSITION_SCHEMA).select(
        "msg_partition", "msg_offset", "stock_code", "wd_signal", "wd_state", F.col("ts").alias("sys_create_time")
    )
