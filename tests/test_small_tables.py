"""Each operator's rows on small tables with known answers."""

import datetime as dt
import json

import pytest

from tests.compare import assert_same_rows
from tests.test_streaming import ENV, T0, heartbeats, land
from tidemark.operators import aggregates as G
from tidemark.operators import alerts as A
from tidemark.operators import decode as D
from tidemark.operators import outputs as O
from tidemark.operators import people as P
from tidemark.operators import sessions as S
from tidemark.operators import signals as SG
from tidemark.operators import text as T
from tidemark.plans import people
from tidemark.streaming import market as SM


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def test_instruments_take_the_last_record(spark):
    records = ['{"stockCode": "A.SZ", "stockName": "old"}', '{"stockCode": "A.SZ", "stockName": " new "}', '{"stockCode": "B.SZ"}', "{", '{"stockCode": 5}', None]
    feed = spark.createDataFrame([*enumerate(records)][::-1], "position bigint, record string")
    assert_same_rows(A.load_instruments(feed).collect(), [("A.SZ", " new "), ("B.SZ", None)])


def test_message_logs(spark):
    quote = {"stockCode": "A.SZ", "stockPriceClose": "10.5", "stockPriceHigh": 11, "stockPriceLow": 9, "stockPriceYesterday": 10}
    wd = [{"stockCode": "A.SZ", "wd": "1.5"}, {"stockCode": "A.SZ", "wd": "x"}, {"wd": 2}, {"stockCode": "B.SZ", "wd": 3}]
    rows = [("incDownStopNew", 1, 7, "k", json.dumps(quote), T0), ("stockWd", 0, 8, None, json.dumps(wd), T0)]
    envelope, ms = spark.createDataFrame(rows, ENV), int(T0.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    assert_same_rows(O.receive_log(envelope).collect(), [(1, 7, f"(k,{rows[0][4]})", T0), (0, 8, f"(null,{rows[1][4]})", T0)])
    assert_same_rows(O.quote_log(D.decode_quotes(envelope)).collect(), [(1, 7, "A.SZ", 10.5, 11.0, 9.0, ms)])
    assert_same_rows(D.decode_indicators(envelope).collect(), [(0, 8, 0, "A.SZ", 1.5, T0), (0, 8, 3, "B.SZ", 3.0, T0)])


@pytest.fixture(scope="module")
def alerts(spark):
    rows = [(0, 1, 0, "A.SZ", 1, 0, 9.0, 10.0, "price_down", T0), (0, 2, 0, "A.SZ", 2, 1, 6.0, 5.0, "percent_up", T0), (0, 3, 1, "B.SZ", 3, 1, 12.0, 10.0, "price_up", T0)]
    return spark.createDataFrame(rows, "msg_partition int, msg_offset long, element int, stock_code string, user_id long, state int, observed double, threshold double, kind string, ts timestamp")


def test_devices_and_push_payloads(spark, alerts):
    devices = spark.createDataFrame([(1, 0, "c1"), (2, 1, "c2")], "user_id long, device_type int, client_id string")
    attached = [(0, 1, 0, 1, "price_down", 0, "c1"), (0, 2, 0, 2, "percent_up", 1, "c2"), (0, 3, 1, 3, "price_up", None, None)]
    assert_same_rows(A.attach_devices(alerts, devices).collect(), attached)
    limit = spark.createDataFrame([("B.SZ", 4, -10.0, 0, T0)], "stock_code string, user_id long, percent_now double, inc_drop_stop int, ts timestamp")
    log, ms = A.push_log(alerts.where("kind like 'price%'"), alerts.where("kind like 'percent%'"), limit), int(T0.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    assert_same_rows(log.collect(), [
        ("price_down", "A.SZ", 1, 10.0, None, 9.0, None, None, None, None, ms), ("price_up", "B.SZ", 3, None, 10.0, 12.0, None, None, None, None, ms),
        ("percent_up", "A.SZ", 2, None, None, None, None, 5.0, 6.0, None, ms), ("limit", "B.SZ", 4, None, None, None, None, None, -10.0, 0, ms),
    ])
    names = spark.createDataFrame([("A.SZ", "Ace")], "stock_code string, stock_name string")
    rendered = O.render_alerts(log, names, {"price_down": "{name} {value}", "percent_up": "{code} {threshold}"})
    sent = {x.user_id: x for x in O.push_outbox(rendered, devices, {"price_down": "P", "percent_up": "C"}, ttl_hours=1).collect()}
    assert {user: (x.client_id, x.platform, x.expires_at - x.sys_create_time) for user, x in sent.items()} == {1: ("c1", "android", 3_600_000), 2: ("c2", "ios", 3_600_000)}
    assert json.loads(sent[1].payload) == {"title": "P", "content": "Ace 9.00"}
    assert json.loads(sent[2].payload) == {"title": "C", "content": "A 5.00", "body": "A 5.00", "stockCode": "A", "stockName": "Ace"}


def test_labels(spark):
    rows = P.label_rows(spark.createDataFrame([("Ann", 15), ("Bo", None)], "name string, age long")).collect()
    assert [(x.label, x.fields) for x in rows] == [("Name: Ann", {"name": "Ann", "age": "15"}), ("Name: Bo", {"name": "Bo", "age": None})]


def test_average_without_employees_is_one_row(spark, tmp_dir):
    spark.createDataFrame([], "value string").write.text(f"{tmp_dir}/none")
    (row,) = people.average_salary_job(spark, f"{tmp_dir}/none").collect()
    assert row.average_salary != row.average_salary
    spark.createDataFrame([('{"name": "a", "salary": 1}',), ('{"name": "a", "salary": 4}',), ('{"name": "b"}',)], "value string").write.text(f"{tmp_dir}/some")
    assert [x.average_salary for x in people.average_salary_job(spark, f"{tmp_dir}/some").collect()] == [2.5]


def test_sessions_are_listed_and_sampled(spark):
    schema = "session_id string, user_id long, action_time timestamp, action_id long, page_id long, kind string, search_keyword string, " \
             "click_category_id long, click_product_id long, order_category_ids string, order_product_ids string, pay_category_ids string, pay_product_ids string, date date"
    rows = [(s, 1, at(i), i, i, "view", *[None] * 8) for i, s in enumerate("aabbc")]
    ids = lambda *names: spark.createDataFrame([(x,) for x in names], "session_id string")
    assert [x.session_id for x in S.session_detail(spark.createDataFrame(rows, schema), ids("a", "z"), ids("a", "c")).orderBy("session_id").collect()] == ["a", "a", "c"]
    summary = spark.createDataFrame([(f"s{i}", at(i) if i else None, at(i), "") for i in range(1001)], "session_id string, start_time timestamp, end_time timestamp, search_keywords string")
    assert S.approx_session_sample(summary, 5000).count() == 1000 and 140 < S.approx_session_sample(summary, 200).count() < 260
    assert S.approx_session_sample(summary.limit(0), 5).count() == 0


def test_word_totals_run_on_over_hours(spark):
    times = [0, 1, 12, 3600, 3601, 9000, 9011]
    words = spark.createDataFrame([("a", at(t)) for t in times] + [("b", at(9000)), (None, at(0)), (None, at(9000))], "word string, ts timestamp")
    wanted = [("a", at(t), at(t + 10), n, total) for t, n, total in [(0, 2, 2), (10, 1, 3), (3600, 2, 5), (9000, 1, 6), (9010, 1, 7)]]
    wanted += [("b", at(9000), at(9010), 1, 1), (None, at(0), at(10), 1, 1), (None, at(9000), at(9010), 1, 2)]
    assert_same_rows(T.cumulative_counts(words).collect(), wanted)


def test_sliding_rows_and_means(spark):
    rows = spark.createDataFrame([("c", 10, at(25)), ("c", None, at(31)), ("c", 20, at(31))], "camera_id string, speed int, ts timestamp")
    placed = [(at(s), at(s + 20), *row) for row in rows.collect() for s in ((10, 20) if row.ts == at(25) else (20, 30))]
    assert_same_rows(SG.sliding_rows(rows, "20 seconds", "10 seconds").collect(), placed)
    means = [("c", at(s), at(s + 20), total, n, total / n) for s, total, n in [(10, 10, 1), (20, 30, 2), (30, 20, 1)]]
    assert_same_rows(G.sliding_mean(rows, "camera_id", "speed").collect(), means)


def test_hot_search_terms(spark):
    lines = spark.createDataFrame([(i, f"{term} more", at(i)) for i, term in enumerate("bbaacd")], "line_no long, value string, ts timestamp")
    found = T.hot_search_terms(T.tokenize_first_word(lines), k=3).where(f"window_start = '{T0}'").collect()
    assert [(x["rank"], x.term, x["count"]) for x in sorted(found, key=lambda x: x["rank"])] == [(1, "a", 2), (2, "b", 2), (3, "c", 1)]


def test_copies_of_signals_change_no_transition(spark, tmp_dir):
    rows = [("wodeSignal", 0, i, None, json.dumps({"stockCode": "A.SZ", "wodeSignal": s}), at(70 * i)) for i, s in enumerate([1, 3, 1, 3, 4, 1, 3, 2])]
    land(spark, [*rows[:6], rows[4], rows[5], *rows[6:], rows[5]], ENV, f"{tmp_dir}/in", 5)
    heartbeats(spark, f"{tmp_dir}/in")
    turned = SM.signal_alert_job(spark, f"{tmp_dir}/in/p*", f"{tmp_dir}/out", max_files_per_trigger=1).collect()
    assert_same_rows(turned, [(0, i, "A.SZ", 1, state, at(70 * i)) for i, state in [(1, 13), (2, 31), (3, 13), (5, 41), (6, 13)]])
