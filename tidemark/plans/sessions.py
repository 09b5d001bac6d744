"""Session-report queries over the click log, and the job that writes the five report tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import sessions as S
from tidemark.operators import shop
from tidemark.session import new_run_dir
from tidemark.sources.tables import SCHEMAS, read_table

# Columns of the raw click log the reports read.
RAW_COLUMNS = [c.split()[0] for c in SCHEMAS["action_log"].split(", ")]


def actions(spark: SparkSession, root: str) -> DataFrame:
    return S.normalize_actions(read_table(spark, root, "action_log", RAW_COLUMNS))


def normalize_actions(spark: SparkSession, root: str) -> DataFrame:
    return actions(spark, root)


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    return S.session_summary(actions(spark, root))


def session_aggr_stat(spark: SparkSession, root: str) -> DataFrame:
    return S.session_aggr_stat(session_summary(spark, root))


def top_categories(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return S.top_categories(actions(spark, root), k)


def top_category_sessions(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    acts = actions(spark, root)
    return S.top_category_sessions(acts, S.top_categories(acts, k), k)


def session_random_extract(spark: SparkSession, root: str, n: int = 1000, seed: int = 0) -> DataFrame:
    return S.session_random_extract(session_summary(spark, root), n, seed)


def approx_session_sample(spark: SparkSession, root: str, n: int = 1000, seed: int = 0) -> DataFrame:
    return S.approx_session_sample(session_summary(spark, root), n, seed)


def session_detail(spark: SparkSession, root: str, k: int = 10, n: int = 1000, seed: int = 0) -> DataFrame:
    acts = actions(spark, root)
    sampled = S.session_random_extract(S.session_summary(acts), n, seed)
    top = S.top_category_sessions(acts, S.top_categories(acts, k), k)
    return S.session_detail(acts, sampled, top)


def page_conversion(spark: SparkSession, root: str, flow: list[int] | None = None) -> DataFrame:
    return S.page_conversion(actions(spark, root), flow)


def related_products_job(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return shop.related_products(actions(spark, root), k)


def session_funnel(spark: SparkSession, root: str) -> DataFrame:
    return shop.session_funnel(actions(spark, root))


def user_retention_job(spark: SparkSession, root: str) -> DataFrame:
    return shop.user_retention(actions(spark, root))


def session_report_job(spark: SparkSession, root: str, out_dir: str | None = None, k: int = 10, n: int = 1000,
                       seed: int = 0) -> DataFrame:
    """Run the session analysis over the whole click log of ``root``; see ``write_session_reports``."""
    out_dir = out_dir or new_run_dir(spark, "session-reports")
    return write_session_reports(spark, read_table(spark, root, "action_log", RAW_COLUMNS), out_dir, k, n, seed)


def write_session_reports(spark: SparkSession, raw_actions: DataFrame, out_dir: str, k: int = 10, n: int = 1000,
                          seed: int = 0) -> DataFrame:
    """Write the five session reports under ``out_dir`` and return the session statistics row.

    The normalized actions are written once and every report reads that table, so all five see
    the same rows and a lost executor recomputes nothing upstream.  Reports are overwritten on a
    rerun, never appended to.
    """
    base = out_dir.rstrip("/")
    S.normalize_actions(raw_actions).write.mode("overwrite").parquet(f"{base}/_actions")
    acts = spark.read.parquet(f"{base}/_actions")
    summary = S.session_summary(acts)
    summary.write.mode("overwrite").parquet(f"{base}/_sessions")
    sessions = spark.read.parquet(f"{base}/_sessions")

    S.session_aggr_stat(sessions).coalesce(1).write.mode("overwrite").parquet(f"{base}/session_aggr_stat")
    sampled = S.session_random_extract(sessions, n, seed)
    sampled.write.mode("overwrite").parquet(f"{base}/session_random_extract")
    top = S.top_categories(acts, k)
    top.coalesce(1).write.mode("overwrite").parquet(f"{base}/top10_category")
    top = spark.read.parquet(f"{base}/top10_category")
    top_sessions = S.top_category_sessions(acts, top, k)
    top_sessions.write.mode("overwrite").parquet(f"{base}/top10_category_session")
    S.session_detail(
        acts,
        spark.read.parquet(f"{base}/session_random_extract"),
        spark.read.parquet(f"{base}/top10_category_session"),
    ).write.mode("overwrite").parquet(f"{base}/session_detail")
    return spark.read.parquet(f"{base}/session_aggr_stat")


REPORT_TABLES = ("session_aggr_stat", "session_random_extract", "top10_category", "top10_category_session",
                 "session_detail")


# Equivalent SQL (DuckDB dialect) over the raw ``action_log`` table, restating the reports above.
NORMALIZED_ACTIONS_CTE = """
actions AS (
  SELECT action_id, user_id, session_id, page_id,
         try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AS action_time,
         CASE WHEN nullif(search_keyword, '') IS NOT NULL THEN 'search'
              WHEN nullif(order_category_ids, '') IS NOT NULL THEN 'order'
              WHEN nullif(pay_category_ids, '') IS NOT NULL THEN 'pay'
              WHEN click_category_id IS NOT NULL THEN 'click' ELSE 'view' END AS kind,
         nullif(search_keyword, '') AS search_keyword,
         click_category_id,
         list_transform(string_split(nullif(order_category_ids, ''), ','), lambda x: try_cast(trim(x) AS BIGINT)) AS order_category_ids,
         list_transform(string_split(nullif(pay_category_ids, ''), ','), lambda x: try_cast(trim(x) AS BIGINT)) AS pay_category_ids
  FROM (SELECT DISTINCT ON (action_id) * FROM action_log)
)"""

SESSIONS_CTE = NORMALIZED_ACTIONS_CTE + """,
sessions AS (
  SELECT session_id, min(user_id) AS user_id, min(action_time) AS start_time, max(action_time) AS end_time,
         epoch(max(action_time))::BIGINT - epoch(min(action_time))::BIGINT AS duration_s, count(*) AS steps,
         coalesce(array_to_string(list_sort(list_distinct(list(search_keyword) FILTER (WHERE search_keyword IS NOT NULL))), ','), '') AS search_keywords
  FROM actions GROUP BY session_id
)"""

SESSION_SUMMARY_SQL = "WITH " + SESSIONS_CTE + " SELECT * FROM sessions"

SESSION_AGGR_STAT_SQL = "WITH " + SESSIONS_CTE + """
SELECT count(*) AS session_count,
  count(*) FILTER (WHERE duration_s BETWEEN 1 AND 3) / count(*) AS dur_1s_3s,
  count(*) FILTER (WHERE duration_s BETWEEN 4 AND 6) / count(*) AS dur_4s_6s,
  count(*) FILTER (WHERE duration_s BETWEEN 7 AND 9) / count(*) AS dur_7s_9s,
  count(*) FILTER (WHERE duration_s BETWEEN 10 AND 30) / count(*) AS dur_10s_30s,
  count(*) FILTER (WHERE duration_s BETWEEN 31 AND 60) / count(*) AS dur_30s_60s,
  count(*) FILTER (WHERE duration_s BETWEEN 61 AND 180) / count(*) AS dur_1m_3m,
  count(*) FILTER (WHERE duration_s BETWEEN 181 AND 600) / count(*) AS dur_3m_10m,
  count(*) FILTER (WHERE duration_s BETWEEN 601 AND 1800) / count(*) AS dur_10m_30m,
  count(*) FILTER (WHERE duration_s > 1800) / count(*) AS dur_30m,
  count(*) FILTER (WHERE steps BETWEEN 1 AND 3) / count(*) AS steps_1_3,
  count(*) FILTER (WHERE steps BETWEEN 4 AND 6) / count(*) AS steps_4_6,
  count(*) FILTER (WHERE steps BETWEEN 7 AND 9) / count(*) AS steps_7_9,
  count(*) FILTER (WHERE steps BETWEEN 10 AND 30) / count(*) AS steps_10_30,
  count(*) FILTER (WHERE steps BETWEEN 31 AND 60) / count(*) AS steps_30_60,
  count(*) FILTER (WHERE steps > 60) / count(*) AS steps_60
FROM sessions"""

CATEGORY_COUNTS_CTE = NORMALIZED_ACTIONS_CTE + """,
tagged AS (
  SELECT click_category_id AS c, 1 AS k FROM actions WHERE kind = 'click'
  UNION ALL SELECT unnest(order_category_ids) AS c, 2 AS k FROM actions
  UNION ALL SELECT unnest(pay_category_ids) AS c, 3 AS k FROM actions
),
counts AS (
  SELECT c AS category_id, count(*) FILTER (WHERE k = 1) AS click_count, count(*) FILTER (WHERE k = 2) AS order_count,
         count(*) FILTER (WHERE k = 3) AS pay_count
  FROM tagged WHERE c IS NOT NULL GROUP BY c
),
top AS (
  SELECT row_number() OVER (ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id) AS rank, *
  FROM counts QUALIFY rank <= 10
)"""

TOP_CATEGORIES_SQL = "WITH " + CATEGORY_COUNTS_CTE + " SELECT rank, category_id, click_count, order_count, pay_count FROM top"

TOP_CATEGORY_SESSIONS_SQL = "WITH " + CATEGORY_COUNTS_CTE + """,
clicks AS (
  SELECT click_category_id AS category_id, session_id, count(*) AS click_count
  FROM actions WHERE kind = 'click' AND click_category_id IN (SELECT category_id FROM top)
  GROUP BY ALL
)
SELECT category_id, session_id, click_count,
       row_number() OVER (PARTITION BY category_id ORDER BY click_count DESC, session_id) AS rank
FROM clicks QUALIFY rank <= 10"""

SESSION_RANDOM_EXTRACT_SQL = "WITH " + SESSIONS_CTE + """,
eligible AS (SELECT *, date_trunc('hour', start_time) AS hour FROM sessions WHERE start_time IS NOT NULL),
strata AS (SELECT hour, count(*) AS c FROM eligible GROUP BY hour),
sized AS (SELECT hour, c, sum(c) OVER () AS n_all, least(1000, sum(c) OVER ()) AS m FROM strata),
based AS (SELECT hour, c, m, (c * m) // n_all AS base, (c * m) % n_all AS rem FROM sized),
quotas AS (
  SELECT hour, base + CASE WHEN row_number() OVER (ORDER BY rem DESC, hour) <= m - sum(base) OVER () THEN 1 ELSE 0 END AS quota
  FROM based
),
ranked AS (
  SELECT e.*, row_number() OVER (PARTITION BY e.hour ORDER BY md5('0:' || e.session_id), e.session_id) AS pick FROM eligible e
)
SELECT r.session_id, r.start_time, r.end_time, r.search_keywords
FROM ranked r JOIN quotas q USING (hour) WHERE r.pick <= q.quota"""

PAGE_CONVERSION_SQL = "WITH " + NORMALIZED_ACTIONS_CTE + """,
steps AS (
  SELECT page_id AS from_page, lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, action_id) AS to_page
  FROM actions WHERE action_time IS NOT NULL
),
pairs AS (SELECT i::BIGINT AS from_page, (i + 1)::BIGINT AS to_page FROM range(0, 9) t(i)),
visits AS (SELECT from_page, count(*) AS visits FROM steps GROUP BY 1),
moves AS (SELECT from_page, to_page, count(*) AS moves FROM steps WHERE to_page IS NOT NULL GROUP BY 1, 2)
SELECT p.from_page, p.to_page, coalesce(v.visits, 0) AS visits, coalesce(m.moves, 0) AS moves,
       coalesce(m.moves, 0) / nullif(coalesce(v.visits, 0), 0) AS rate
FROM pairs p LEFT JOIN visits v USING (from_page) LEFT JOIN moves m USING (from_page, to_page)"""

RELATED_PRODUCTS_SQL = """
WITH bought AS (
  SELECT DISTINCT session_id, product_id FROM (
    SELECT session_id, try_cast(trim(unnest(string_split(nullif(pay_product_ids, ''), ','))) AS BIGINT) AS product_id FROM action_log
  ) WHERE product_id IS NOT NULL
),
buyers AS (SELECT product_id, count(*) AS buyers FROM bought GROUP BY product_id),
counts AS (
  SELECT a.product_id, b.product_id AS related_id, count(*) AS sessions
  FROM bought a JOIN bought b ON a.session_id = b.session_id AND a.product_id != b.product_id GROUP BY ALL
)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY sessions DESC, related_id) AS rank, related_id, sessions,
       sessions / buyers AS share
FROM counts JOIN buyers USING (product_id) QUALIFY rank <= 5"""

SESSION_FUNNEL_SQL = "WITH " + NORMALIZED_ACTIONS_CTE + """,
histories AS (
  SELECT session_id, coalesce(string_agg(kind, ' ' ORDER BY action_time, action_id) FILTER (WHERE action_time IS NOT NULL), '') AS kinds
  FROM actions GROUP BY session_id
),
stages AS (
  SELECT * FROM (VALUES (1, 'search', 'search'), (2, 'click', 'search.*click'), (3, 'order', 'search.*click.*order'),
                        (4, 'pay', 'search.*click.*order.*pay')) t(step, stage, pattern)
)
SELECT step, stage, count(*) FILTER (WHERE regexp_matches(kinds, pattern)) AS sessions,
       count(*) FILTER (WHERE regexp_matches(kinds, pattern)) / count(*) AS share
FROM stages CROSS JOIN histories GROUP BY step, stage"""

USER_RETENTION_SQL = "WITH " + NORMALIZED_ACTIONS_CTE + """,
days AS (SELECT DISTINCT user_id, action_time::DATE AS day FROM actions WHERE action_time IS NOT NULL),
cohorts AS (SELECT user_id, day, min(day) OVER (PARTITION BY user_id) AS cohort_day FROM days),
sizes AS (SELECT cohort_day, count(DISTINCT user_id) AS users FROM cohorts GROUP BY cohort_day)
SELECT cohort_day, day - cohort_day AS days_after, users, count(*) AS active, count(*) / users AS retention
FROM cohorts JOIN sizes USING (cohort_day) GROUP BY cohort_day, days_after, users"""
