"""Broker streams lose no record and count copies once, however far a partition lags and wherever they stop."""

import datetime as dt
import json
import random

import pytest

from tests.compare import assert_same_rows
from tests.test_streaming import ENV, T0
from tidemark.operators import alerts as A
from tidemark.operators import board as B
from tidemark.operators import decode as D
from tidemark.operators import outputs as O
from tidemark.streaming import market as SM

STOCKS = ["A.SZ", "B.SH", "C.SZ", "X.SZ"]


def log_rows(n=240, seed=5):
    """Records of all topics in two partitions; the second one lags behind by hours, and copies come at any age."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        part, stock, price = i % 2, rng.choice(STOCKS), round(rng.uniform(8, 12), 2)
        ts = T0 + dt.timedelta(seconds=60 * i) - dt.timedelta(hours=5 * part)
        candidate = {"stockCode": stock, "userId": rng.randint(1, 4), "state": rng.randint(0, 1)}
        topic, value = rng.choice([
            ("stockPrice", [candidate | {"stockPriceClose": price, "userPriceSetting": 10}]),
            ("stockPercent", [candidate | {"stockPercent": price - 10, "userPercentSetting": 1}] * 2),
            ("incDownStopNew", {"stockCode": stock, "stockPriceClose": price, "stockPriceHigh": 11, "stockPriceLow": 9, "stockPriceYesterday": 10}),
            ("wodeSignal", {"stockCode": stock, "wodeSignal": rng.randint(1, 5)}),
            ("stockWd", [{"stockCode": stock, "wd": price}, {"stockCode": "B.SH", "wd": str(price)}]),
        ])
        rows.append((topic, part, i // 2, None, json.dumps(value), ts))
        if rng.random() < 0.2:
            rows.append(rng.choice(rows))
    return rows


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    feed = [(i, json.dumps({"stockCode": code, "stockName": f"name {code}"})) for i, code in enumerate([*STOCKS[:3], "Q.SZ"])]
    subscriptions = [(kind, code, user, 10.0) for kind in ("price_up", "price_down", "percent_up", "limit") for code in STOCKS for user in (1, 2, 9)]
    spark.createDataFrame(feed, "position bigint, record string").write.parquet(f"{root}/instrument_feed.parquet")
    spark.createDataFrame(subscriptions, "kind string, stock_code string, user_id bigint, threshold double").write.parquet(f"{root}/subscriptions.parquet")
    spark.createDataFrame([(k, c) for k, c, u, _ in subscriptions if u == 1], "kind string, stock_code string").write.parquet(f"{root}/watchlist.parquet")
    spark.createDataFrame([(1, 0, "c1"), (2, 1, None)], "user_id bigint, device_type int, client_id string").write.parquet(f"{root}/devices.parquet")
    return root


def in_two_runs(spark, folder, rows, run):
    """The result of ``run`` after a first run over half of the records and a second one over the rest."""
    for half in range(2):
        mine = rows[half * len(rows) // 2 : (half + 1) * len(rows) // 2]
        for i in range(2):
            part = spark.createDataFrame(mine[i * len(mine) // 2 : (i + 1) * len(mine) // 2], ENV)
            part.coalesce(1).write.parquet(f"{folder}/in/p{half}{i}")
        result = run(f"{folder}/in/p*", f"{folder}/out")
    return result.collect()


def test_every_record_lands_once(spark, tmp_dir):
    rows = log_rows()
    landed = in_two_runs(spark, tmp_dir, rows, lambda source, out: SM.market_ingest_job(spark, source, out, max_rows=50))
    assert_same_rows(landed, set(rows), "landing table")
    sizes = [x["count"] for x in spark.read.parquet(f"{tmp_dir}/out/landing").groupBy("batch_id").count().collect()]
    assert max(sizes) <= 50 and len(sizes) >= 5
    topics = "stockPrice, wodeSignal"
    named = SM.read_topic(spark, f"{tmp_dir}/in/p*", f"{tmp_dir}/topic", topics, max_files_per_trigger=1)
    assert_same_rows(named.collect(), {x for x in rows if x[0] in topics.split(", ")}, "named topics")


def test_signal_log_has_every_signal_once(spark, tmp_dir):
    rows = log_rows()
    logged = in_two_runs(spark, tmp_dir, rows, lambda source, out: SM.append_table(spark, source, out, max_files_per_trigger=1))
    assert_same_rows(logged, O.signal_log(D.decode_signals(spark.createDataFrame(list(set(rows)), ENV))).collect(), "signal log")


def test_price_alerts_of_a_lagging_partition(spark, tables, tmp_dir):
    rows = log_rows()
    got = in_two_runs(spark, tmp_dir, rows, lambda source, out: SM.price_alert_job(spark, source, tables, out, max_files_per_trigger=1))
    alerts = A.price_alerts(D.decode_candidates(spark.createDataFrame(list(set(rows)), ENV), "price")).where("stock_code != 'X.SZ'")
    key = lambda x: (x.msg_partition, x.msg_offset, x.element, x.stock_code, x.user_id, x.kind)
    assert sorted(map(key, got)) == sorted(map(key, alerts.collect())) and {x.msg_partition for x in got} == {0, 1}


def test_alert_once_keeps_the_earliest_however_late(spark, tables, tmp_dir):
    rows = log_rows()
    got = in_two_runs(spark, tmp_dir, rows, lambda source, out: SM.alert_once_job(spark, source, tables, out, max_files_per_trigger=1))
    envelope = spark.createDataFrame(list(set(rows)), ENV)
    alerts = A.price_alerts(D.decode_candidates(envelope, "price")).unionByName(A.percent_alerts(D.decode_candidates(envelope, "percent")))
    earliest = {}
    for x in alerts.where("stock_code != 'X.SZ'").collect():
        row = (x.kind, x.stock_code, x.user_id, x.msg_partition, x.msg_offset, x.element, x.observed, x.threshold, x.ts)
        place = (x.ts, x.msg_partition, x.msg_offset, x.element)
        earliest[row[:3]] = min(earliest.get(row[:3], (place, row)), (place, row))
    assert_same_rows(got, [row for _, row in earliest.values()], "alerts")


def test_market_board_holds_the_latest_of_each_kind(spark, tables, tmp_dir):
    rows = log_rows()
    got = in_two_runs(spark, tmp_dir, rows, lambda source, out: SM.market_snapshot_job(spark, source, tables, out, max_files_per_trigger=1))
    latest = {}
    for topic, part, offset, _, value, ts in set(rows):
        value = json.loads(value)
        for element, x in enumerate(value if isinstance(value, list) else [value]):
            field = {"incDownStopNew": "stockPriceClose", "wodeSignal": "wodeSignal", "stockWd": "wd"}.get(topic)
            if field and (field != "wodeSignal" or x[field] < 5):
                key, found = (x["stockCode"], field), ((ts, part, offset, element), float(x[field]))
                latest[key] = max(latest.get(key, found), found)
    wanted = []
    for code in [*STOCKS[:3], "Q.SZ"]:
        (t1, close), (t2, signal), (t3, wd) = (latest.get((code, x), ((None,), None)) for x in ("stockPriceClose", "wodeSignal", "wd"))
        times = [t[0] for t in (t1, t2, t3) if t[0]]
        percent = None if close is None else round((close - 10) * 10, 2)
        wanted.append((code, f"name {code}", close, percent, signal, wd, max(times, default=None)))
    assert_same_rows(got, wanted, "board")
    assert B.board_messages(spark.createDataFrame([], ENV)).count() == 0
