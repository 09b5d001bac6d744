"""Edge cases of the operators on small rows built here (including odd rows)."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tidemark.operators import aggregates as G
from tidemark.operators import alerts as A
from tidemark.operators import decode as D
from tidemark.operators import outputs as O
from tidemark.operators import sessions as S
from tidemark.operators import signals as SG
from tidemark.operators import sketches as K
from tidemark.operators import text as T

T0 = dt.datetime(2026, 3, 2, 1, 0, 0)
ENV = "topic string, partition int, offset bigint, key string, value string, ts timestamp"


def env(spark, topic, values, start=0):
    rows = [(topic, 0, start + i, None, v, T0 + dt.timedelta(seconds=i)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, ENV)


def test_split_rules(spark):
    lines = spark.createDataFrame([(1, "a  b ", T0), (2, " a", T0), (3, "", T0), (4, "  ", T0)], "line_no long, value string, ts timestamp")
    got = {}
    for r in T.tokenize_words(lines).collect():
        got.setdefault(r.line_no, []).append((r.position, r.word))
    assert [w for _, w in sorted(got[1])] == ["a", "", "b"]
    assert [w for _, w in sorted(got[2])] == ["", "a"]
    assert [w for _, w in sorted(got[3])] == [""]
    assert 4 not in got
    assert sorted(r.word for r in T.tokenize_words(lines, drop_empty=True).collect()) == ["a", "a", "b"]
    terms = {r.line_no: r.term for r in T.tokenize_first_word(lines).collect()}
    assert terms == {1: "a", 2: "", 3: ""}


def test_decode_candidates_and_errors(spark):
    good = {"stockCode": "000001.SZ", "userId": "7", "state": 0, "stockPriceClose": "9.5", "userPriceSetting": 10}
    bare = dict(good, stockPriceClose=9.5)
    no_state = {k: v for k, v in good.items() if k != "state"}
    values = [
        json.dumps([good]), json.dumps([bare]), "[]", "[{", json.dumps([good, no_state]),
        json.dumps([dict(good, stockPriceClose="NaN")]), json.dumps([dict(good, stockCode="000001")]),
        json.dumps([dict(good, userId="x1")]),
    ]
    e = env(spark, "stockPrice", values)
    rows = D.decode_candidates(e, "price").collect()
    assert sorted((r.msg_offset, r.element, r.observed) for r in rows) == [(0, 0, 9.5), (1, 0, 9.5), (4, 0, 9.5)]
    dim = spark.createDataFrame([("000001.SZ", "One")], "stock_code string, stock_name string")
    errs = {(r.msg_offset, r.element): r.reason for r in O.error_log(D.checked_candidates(e, "price"), dim).collect()}
    assert errs == {(3, None): "malformed_json", (4, 1): "missing_field", (5, 0): "bad_number",
                    (6, 0): "bad_code", (7, 0): "bad_number"}


def test_unknown_stock_and_short_code(spark):
    good = {"stockCode": "A.B.C", "userId": 1, "state": 1, "stockPriceClose": 1, "userPriceSetting": 1}
    e = env(spark, "stockPrice", [json.dumps([good])])
    dim = spark.createDataFrame([("X.SZ", "X")], "stock_code string, stock_name string")
    cands = D.decode_candidates(e, "price")
    enriched = A.enrich_instruments(cands, dim).collect()
    assert enriched[0].short_code == "A.B" and enriched[0].stock_name is None
    errs = O.error_log(D.checked_candidates(e, "price"), dim).collect()
    assert [r.reason for r in errs] == ["unknown_stock"]


def test_threshold_directions(spark):
    rows = [(0, i, 0, "S.SZ", 1, st, obs, thr, T0) for i, (st, obs, thr) in
            enumerate([(0, 10.0, 10.0), (1, 10.0, 10.0), (2, 11.0, 10.0), (0, 10.01, 10.0)])]
    cands = spark.createDataFrame(rows, "msg_partition int, msg_offset long, element int, stock_code string, user_id long, "
                                        "state int, observed double, threshold double, ts timestamp")
    fired = {r.msg_offset: r.kind for r in A.price_alerts(cands).collect()}
    assert fired == {0: "price_down", 1: "price_up", 2: "price_up"}
    pct = [(0, i, 0, "S.SZ", 1, 0, obs, thr, T0) for i, (obs, thr) in enumerate([(-6.0, -5.0), (1.0, 5.0), (-4.0, -5.0)])]
    pcands = spark.createDataFrame(pct, cands.schema)
    assert sorted(r.msg_offset for r in A.percent_alerts(pcands).collect()) == [0, 1]
    twice = cands.unionByName(cands)
    alerts = A.price_alerts(twice)
    assert alerts.count() == 6
    assert A.alert_once(alerts).count() == 2


def test_limit_alerts_once_per_subscriber(spark):
    quote = lambda close: json.dumps({"stockCode": "S.SZ", "stockPriceClose": close, "stockPriceHigh": 11,
                                      "stockPriceLow": 9, "stockPriceYesterday": 10})
    e = env(spark, "incDownStopNew", [quote(10.5), quote(11), quote(9), json.dumps(
        {"stockCode": "Z.SZ", "stockPriceClose": 5, "stockPriceHigh": 5, "stockPriceLow": 5, "stockPriceYesterday": 0})])
    hits = A.limit_hits(D.decode_quotes(e))
    by_offset = {r.msg_offset: (r.inc_drop_stop, r.percent_now) for r in hits.collect()}
    assert by_offset[1][0] == 1 and str(by_offset[1][1]) == "10.00"
    assert by_offset[2][0] == 0
    assert by_offset[3] == (1, None)
    subs = spark.createDataFrame([("limit", "S.SZ", 1, None), ("limit", "S.SZ", 2, None), ("limit", "S.SZ", 2, None),
                                  ("price_up", "S.SZ", 3, 1.0)], "kind string, stock_code string, user_id long, threshold double")
    alerts = A.limit_alerts(hits, subs).collect()
    assert sorted((r.user_id, r.inc_drop_stop, str(r.percent_now)) for r in alerts) == [(1, 1, "10.00"), (2, 1, "10.00")]
    fired = A.fired_keys(A.limit_alerts(hits, subs).withColumn("kind", F.lit("limit")))
    waiting = A.retire_subscriptions(subs, fired)
    assert [r.kind for r in waiting.collect()] == ["price_up"]
    watch = spark.createDataFrame([("limit", "S.SZ"), ("limit", "S.SZ"), ("price_up", "S.SZ")], "kind string, stock_code string")
    assert sorted(tuple(r) for r in A.prune_watchlist(watch, waiting).collect()) == [("price_up", "S.SZ")]


@pytest.mark.parametrize("chunk", [1, 3600])
def test_signal_transitions_across_chunks(spark, chunk):
    seq = [1, 3, 1, 2, 3, 4, 1]
    msgs = [json.dumps({"stockCode": "S.SZ", "wodeSignal": s}) for s in seq]
    msgs += [json.dumps({"stock_code": "Q.SZ", "wd_Code": "3"}), json.dumps({"stockCode": "Q.SZ", "wodeSignal": 5}),
             json.dumps({"stockCode": "Q.SZ", "wodeSignal": 1})]
    signals = D.decode_signals(env(spark, "wodeSignal", msgs))
    got = sorted((r.msg_offset, r.stock_code, r.wd_state) for r in SG.signal_transitions(signals, chunk).collect())
    assert got == [(1, "S.SZ", 13), (2, "S.SZ", 31), (4, "S.SZ", 23), (6, "S.SZ", 41), (9, "Q.SZ", 31)]
    counts = {r.wd_state: (r.transitions, r.stocks) for r in SG.signal_transition_counts(SG.signal_transitions(signals, chunk)).collect()}
    assert counts == {13: (1, 1), 23: (1, 1), 31: (2, 2), 41: (1, 1)}


def test_buckets(spark):
    durations = [0, 3, 4, 30, 31, 60, 61, 1800, 1801, None]
    steps = [3, 4, 30, 31, 60, 61, 1, 1, 1, 1]
    rows = [(str(i), d, s) for i, (d, s) in enumerate(zip(durations, steps))]
    stat = S.session_aggr_stat(spark.createDataFrame(rows, "session_id string, duration_s long, steps long")).first()
    assert stat.session_count == 10
    assert stat.dur_1s_3s == 0.1 and stat.dur_4s_6s == 0.1 and stat.dur_10s_30s == 0.1
    assert stat.dur_30s_60s == 0.2 and stat.dur_1m_3m == 0.1 and stat.dur_10m_30m == 0.1 and stat.dur_30m == 0.1
    assert stat.steps_1_3 == 0.5 and stat.steps_60 == 0.1 and stat.steps_30_60 == 0.2
    empty = S.session_aggr_stat(spark.createDataFrame([], "session_id string, duration_s long, steps long")).first()
    assert empty.session_count == 0 and empty.dur_1s_3s is None


def test_hour_quotas(spark):
    hours = [T0] * 5 + [T0 + dt.timedelta(hours=1)] * 3 + [T0 + dt.timedelta(hours=2)] * 2
    rows = [(f"s{i}", h) for i, h in enumerate(hours)]
    q = {r.hour: r.quota for r in S.hour_quotas(spark.createDataFrame(rows, "session_id string, hour timestamp"), 5).collect()}
    assert sorted(q.values(), reverse=True) == [3, 1, 1]
    summary = spark.createDataFrame([(f"s{i}", h, h, "") for i, h in enumerate(hours)],
                                    "session_id string, start_time timestamp, end_time timestamp, search_keywords string")
    assert S.session_random_extract(summary, 5).count() == 5
    assert S.session_random_extract(summary, 50).count() == 10


def test_normalize_actions_kinds(spark):
    cols = ("action_id long, date string, user_id long, session_id string, page_id long, action_time string, "
            "search_keyword string, click_category_id long, click_product_id long, order_category_ids string, "
            "order_product_ids string, pay_category_ids string, pay_product_ids string")
    rows = [
        (1, "2026-03-02", 1, "s", 1, "2026-03-02 3:04:05", "tea", 0, 0, "", "", "", ""),
        (2, "2026-03-02", 1, "s", 2, "2026-03-02 13:04:05", "", 0, 0, "", "", "", ""),
        (2, "2026-03-02", 1, "s", 2, "2026-03-02 13:04:05", "", 0, 0, "", "", "", ""),
        (3, "2026-03-02", 1, "s", 3, "2026-03-02T3:04:05.000", None, None, None, None, None, "1, 2", "7,8"),
        (4, "2026-03-02", 1, "s", 4, None, "", None, None, "", "", "", ""),
    ]
    got = {r.action_id: r for r in S.normalize_actions(spark.createDataFrame(rows, cols)).collect()}
    assert len(got) == 4
    assert got[1].kind == "search" and got[1].click_category_id is None
    assert got[1].action_time == dt.datetime(2026, 3, 2, 3, 4, 5)
    assert got[2].kind == "click" and got[2].click_category_id == 0
    assert got[3].kind == "pay" and got[3].pay_category_ids == [1, 2] and got[3].action_time is None
    assert got[4].kind == "view"


def test_page_conversion_example(spark):
    rows = [(i, "s", p, T0 + dt.timedelta(seconds=i)) for i, p in enumerate([1, 2, 1, 3])]
    actions = spark.createDataFrame(rows, "action_id long, session_id string, page_id long, action_time timestamp")
    got = {(r.from_page, r.to_page): (r.visits, r.moves, r.rate) for r in S.page_conversion(actions, [1, 2, 3]).collect()}
    assert got == {(1, 2): (2, 1, 0.5), (2, 3): (1, 0, 0.0)}


def test_means(spark):
    df = spark.createDataFrame([("a", 10), ("a", None), ("a", 20), ("b", None)], "k string, v int")
    got = {r.k: (r.readings, r.mean) for r in G.mergeable_average(df, "v", ("k",)).collect()}
    assert got["a"] == (2, 15.0) and got["b"][0] == 0 and got["b"][1] != got["b"][1]
    G.register_average(spark, "average")
    df.createOrReplaceTempView("numbers")
    by_sql = {r.k: r.m for r in spark.sql("SELECT k, average(v) AS m FROM numbers GROUP BY k").collect()}
    assert by_sql["a"] == 15.0 and by_sql["b"] != by_sql["b"]


def test_sliding_counts_window_edges(spark):
    words = spark.createDataFrame([(1, 0, "w", dt.datetime(2026, 3, 2, 0, 1, 0))], "line_no long, position int, word string, ts timestamp")
    starts = sorted(r.window_start for r in T.sliding_counts(words, "60 seconds", "10 seconds").collect())
    assert starts[0] == dt.datetime(2026, 3, 2, 0, 0, 10) and starts[-1] == dt.datetime(2026, 3, 2, 0, 1, 0)
    assert len(starts) == 6
    generic = T.sliding_counts(words, "25 seconds", "10 seconds").count()
    assert generic == 3


def test_heavy_hitters_against_exact_counts(spark):
    terms = ["hot"] * 300 + ["warm"] * 40 + [f"t{i}" for i in range(660)]
    df = spark.createDataFrame([(t,) for t in terms], "term string").repartition(4)
    got = {r.term: r.approx_count for r in K.heavy_hitters(df, "term", support=0.01).collect()}
    assert set(got) == {"hot", "warm"}
    assert abs(got["hot"] - 300) <= 5 and abs(got["warm"] - 40) <= 5


def test_render_and_payloads(spark):
    log = spark.createDataFrame(
        [("limit", "S.SZ", 1, None, None, None, None, None, -0.001, 0, 1772415162663),
         ("price_down", "S.SZ", 2, 5.0, None, 4.996, None, None, None, None, 1772415162663)],
        "kind string, stock_code string, user_id long, drop_price double, inc_price double, price_now double, "
        "drop_percent double, inc_percent double, percent_now double, inc_drop_stop int, sys_create_time long")
    dim = spark.createDataFrame([("S.SZ", "Name {code}")], "stock_code string, stock_name string")
    templates = {"limit_down": "{name}|{code}|{time}|{value}|{threshold}", "price_down": "{value}<={threshold}"}
    rendered = {r.user_id: (r.case, r.content) for r in O.render_alerts(log, dim, templates).collect()}
    assert rendered[1] == ("limit_down", "Name {code}|S|2026-03-02 01:32:42|0.00|")
    assert rendered[2] == ("price_down", "5.00<=5.00")
    inbox = O.inbox_outbox(O.render_alerts(log, dim, templates)).collect()
    payload = json.loads(sorted(inbox, key=lambda r: r.user_id)[0].payload)
    assert payload["code"] == 1 and payload["message"]["data"]["stockCode"] == "S"
    assert payload["message"]["date"] == "2026-03-02 01:32"
