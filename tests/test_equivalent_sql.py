"""Each query against its equivalent SQL, run by DuckDB over the same parquet tables."""

import os

import duckdb
import pytest

from tests.compare import assert_same_rows
from tidemark.plans import market, sessions, text

TABLES = ["action_log", "market_msgs", "text_lines"]

CASES = [
    ("top_categories", sessions.top_categories, sessions.TOP_CATEGORIES_SQL),
    ("top_category_sessions", sessions.top_category_sessions, sessions.TOP_CATEGORY_SESSIONS_SQL),
    ("session_summary", sessions.session_summary, sessions.SESSION_SUMMARY_SQL),
    ("session_aggr_stat", sessions.session_aggr_stat, sessions.SESSION_AGGR_STAT_SQL),
    ("session_random_extract", sessions.session_random_extract, sessions.SESSION_RANDOM_EXTRACT_SQL),
    ("page_conversion", sessions.page_conversion, sessions.PAGE_CONVERSION_SQL),
    ("running_counts", text.running_counts, text.RUNNING_COUNTS_SQL),
    ("tumbling_counts", text.tumbling_counts, text.TUMBLING_COUNTS_SQL),
    ("hot_words", text.hot_words, text.HOT_WORDS_SQL),
    ("signal_transitions", market.signal_transitions, market.SIGNAL_TRANSITIONS_SQL),
    ("signal_log", market.signal_log, market.SIGNAL_LOG_SQL),
    ("signal_trades", market.signal_trades, market.SIGNAL_TRADES_SQL),
    ("ingest_audit", market.ingest_audit, market.INGEST_AUDIT_SQL),
    ("hourly_limit_hits", market.hourly_limit_hits, market.HOURLY_LIMIT_HITS_SQL),
    ("related_products", sessions.related_products_job, sessions.RELATED_PRODUCTS_SQL),
    ("session_funnel", sessions.session_funnel, sessions.SESSION_FUNNEL_SQL),
    ("user_retention", sessions.user_retention_job, sessions.USER_RETENTION_SQL),
]


def duck_rows(root, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_equivalent_sql(spark, data_dir, scale, name, query, sql):
    root = f"{data_dir}/{scale}"
    df = query(spark, root)
    expected = duck_rows(root, sql)
    assert_same_rows(df.collect(), expected, name)


def test_odd_tables(spark, data_dir):
    root = f"{data_dir.rstrip('/')}/odd"
    if not os.path.isdir(root):
        pytest.skip("no odd tables next to the scale folders")
    for name, query, sql in CASES:
        assert_same_rows(query(spark, root).collect(), duck_rows(root, sql), name)
