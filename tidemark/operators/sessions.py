"""Click-log session analysis: typed actions, session summaries, bucket shares, rankings, samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ACTION_COLUMNS = [
    "action_id", "date", "user_id", "session_id", "page_id", "action_time", "kind", "search_keyword",
    "click_category_id", "click_product_id", "order_category_ids", "order_product_ids",
    "pay_category_ids", "pay_product_ids",
]
DETAIL_COLUMNS = [c for c in ACTION_COLUMNS if c not in ("date", "kind")]

# Duration buckets in whole seconds and step-count buckets, inclusive bounds (None = open end).
DURATION_BUCKETS = [
    ("dur_1s_3s", 1, 3), ("dur_4s_6s", 4, 6), ("dur_7s_9s", 7, 9), ("dur_10s_30s", 10, 30),
    ("dur_30s_60s", 31, 60), ("dur_1m_3m", 61, 180), ("dur_3m_10m", 181, 600),
    ("dur_10m_30m", 601, 1800), ("dur_30m", 1801, None),
]
STEP_BUCKETS = [
    ("steps_1_3", 1, 3), ("steps_4_6", 4, 6), ("steps_7_9", 7, 9), ("steps_10_30", 10, 30),
    ("steps_30_60", 31, 60), ("steps_60", 61, None),
]


def _blank_to_null(c: Column) -> Column:
    return F.when(c != F.lit(""), c)


def _id_list(c: Column) -> Column:
    """``"16, 56"`` -> ``[16, 56]``; empty or null -> null."""
    text = _blank_to_null(c)
    return F.when(text.isNotNull(), F.transform(F.split(text, ","), lambda x: F.trim(x).try_cast("bigint")))


def normalize_actions(raw: DataFrame) -> DataFrame:
    """Type the raw click log, one row per distinct ``action_id``.

    ``action_time`` parses ``yyyy-MM-dd H:mm:ss`` (unpadded hour) as UTC; other forms give null.
    Empty strings count as null.  ``kind`` is search, order or pay when that field is non-empty,
    else click when ``click_category_id`` is set, else view.  Click ids are kept on clicks only.
    """
    keyword = _blank_to_null(F.col("search_keyword"))
    orders = _blank_to_null(F.col("order_category_ids"))
    pays = _blank_to_null(F.col("pay_category_ids"))
    kind = (
        F.when(keyword.isNotNull(), F.lit("search"))
        .when(orders.isNotNull(), F.lit("order"))
        .when(pays.isNotNull(), F.lit("pay"))
        .when(F.col("click_category_id").isNotNull(), F.lit("click"))
        .otherwise(F.lit("view"))
    )
    is_click = kind == F.lit("click")
    return raw.dropDuplicates(["action_id"]).select(
        "action_id",
        F.try_to_date(F.col("date"), "yyyy-MM-dd").alias("date"),
        "user_id",
        "session_id",
        "page_id",
        F.try_to_timestamp(F.col("action_time"), F.lit("yyyy-MM-dd H:mm:ss")).alias("action_time"),
        kind.alias("kind"),
        keyword.alias("search_keyword"),
        F.when(is_click, F.col("click_category_id")).alias("click_category_id"),
        F.when(is_click, F.col("click_product_id")).alias("click_product_id"),
        _id_list(F.col("order_category_ids")).alias("order_category_ids"),
        _id_list(F.col("order_product_ids")).alias("order_product_ids"),
        _id_list(F.col("pay_category_ids")).alias("pay_category_ids"),
        _id_list(F.col("pay_product_ids")).alias("pay_product_ids"),
    )


def session_summary(actions: DataFrame) -> DataFrame:
    """One row per session: user, first and last action time, duration, steps and sorted distinct keywords."""
    agg = actions.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.min("action_time").alias("start_time"),
        F.max("action_time").alias("end_time"),
        F.count(F.lit(1)).alias("steps"),
        F.collect_set("search_keyword").alias("keywords"),
    )
    return agg.select(
        "session_id", "user_id", "start_time", "end_time",
        (F.unix_seconds("end_time") - F.unix_seconds("start_time")).alias("duration_s"),
        "steps",
        F.array_join(F.array_sort("keywords"), ",").alias("search_keywords"),
    )


def _in_bucket(c: Column, lo: int, hi: int | None) -> Column:
    return (c >= lo) if hi is None else c.between(lo, hi)


def session_aggr_stat(sessions: DataFrame) -> DataFrame:
    """Session count and the unrounded share of sessions per duration and step bucket (one row)."""
    total = F.count(F.lit(1))
    shares = [
        F.try_divide(F.count_if(_in_bucket(F.col("duration_s"), lo, hi)), total).alias(name)
        for name, lo, hi in DURATION_BUCKETS
    ] + [
        F.try_divide(F.count_if(_in_bucket(F.col("steps"), lo, hi)), total).alias(name)
        for name, lo, hi in STEP_BUCKETS
    ]
    return sessions.agg(total.alias("session_count"), *shares)


def category_counts(actions: DataFrame) -> DataFrame:
    """Clicks, orders and payments per category; a category seen in any of them gets 0 for the others."""
    click = F.when(F.col("click_category_id").isNotNull(),
                   F.array(F.struct(F.col("click_category_id").alias("c"), F.lit(1).alias("k"))))
    order = F.transform(F.col("order_category_ids"), lambda x: F.struct(x.alias("c"), F.lit(2).alias("k")))
    pay = F.transform(F.col("pay_category_ids"), lambda x: F.struct(x.alias("c"), F.lit(3).alias("k")))
    empty = F.array().cast("array<struct<c:bigint,k:int>>")
    tagged = actions.select(
        F.explode(F.concat(F.coalesce(click, empty), F.coalesce(order, empty), F.coalesce(pay, empty))).alias("t")
    ).where(F.col("t.c").isNotNull())
    return tagged.groupBy(F.col("t.c").alias("category_id")).agg(
        F.count_if(F.col("t.k") == 1).alias("click_count"),
        F.count_if(F.col("t.k") == 2).alias("order_count"),
        F.count_if(F.col("t.k") == 3).alias("pay_count"),
    )


def top_categories(actions: DataFrame, k: int = 10) -> DataFrame:
    """The k categories with most clicks, then orders, then payments (ties by id), ranked 1..k."""
    order = [F.desc("click_count"), F.desc("order_count"), F.desc("pay_count"), F.asc("category_id")]
    top = category_counts(actions).orderBy(*order).limit(k)
    # At most k rows remain, so a global window over them is cheap.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", "category_id", "click_count", "order_count", "pay_count")


def top_category_sessions(actions: DataFrame, categories: DataFrame, k: int = 10) -> DataFrame:
    """Per top category, the k sessions with most clicks on it (ties by session id), ranked 1..k.

    ``categories`` holds at most k rows, so it is broadcast.  The filter ``rank <= k`` lets Spark
    keep only k rows per category in each task before the shuffle (window group limit).
    """
    cats = F.broadcast(categories.select("category_id"))
    clicks = actions.where(F.col("kind") == "click").select(
        F.col("click_category_id").alias("category_id"), "session_id"
    ).join(cats, "category_id", "left_semi")
    counts = clicks.groupBy("category_id", "session_id").agg(F.count(F.lit(1)).alias("click_count"))
    w = Window.partitionBy("category_id").orderBy(F.desc("click_count"), F.asc("session_id"))
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "category_id", "session_id", "click_count", "rank"
    )


def _sample_key(seed: int) -> Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col("session_id")))


def hour_quotas(eligible: DataFrame, n: int) -> DataFrame:
    """Places per start hour: ``floor(c * m / N)``, leftovers to the largest remainders, earlier hour first.

    One row per clock hour, so the table is bounded by the time span, not by the data volume;
    the global windows below run over those few rows only.
    """
    strata = eligible.groupBy("hour").agg(F.count(F.lit(1)).alias("c"))
    everything = Window.partitionBy()
    with_total = strata.withColumn("N", F.sum("c").over(everything))
    m = F.least(F.lit(n).cast("bigint"), F.col("N"))
    base = with_total.select(
        "hour", "c", "N", m.alias("m"),
        F.floor(F.col("c") * m / F.col("N")).cast("bigint").alias("base"),
        F.pmod(F.col("c") * m, F.col("N")).alias("rem"),
    )
    leftover = F.col("m") - F.sum("base").over(everything)
    ranked = base.withColumn("lo_rank", F.row_number().over(Window.orderBy(F.desc("rem"), F.asc("hour"))))
    return ranked.select(
        "hour", "c",
        (F.col("base") + F.when(F.col("lo_rank") <= leftover, 1).otherwise(0)).alias("quota"),
    )


def session_random_extract(sessions: DataFrame, n: int = 1000, seed: int = 0) -> DataFrame:
    """Exactly ``min(n, N)`` sessions drawn in proportion to how session starts spread over the hours.

    Within an hour the order is the MD5 of ``seed:session_id``, so the draw is reproducible and
    survives task retries.  ``rank <= n`` bounds every hour to n rows per task before the shuffle.
    """
    eligible = sessions.where(F.col("start_time").isNotNull()).withColumn("hour", F.date_trunc("hour", "start_time"))
    quotas = F.broadcast(hour_quotas(eligible, n).select("hour", "quota"))
    w = Window.partitionBy("hour").orderBy(_sample_key(seed), F.col("session_id"))
    ranked = eligible.withColumn("pick", F.row_number().over(w)).where(F.col("pick") <= n)
    return ranked.join(quotas, "hour").where(F.col("pick") <= F.col("quota")).select(
        "session_id", "start_time", "end_time", "search_keywords"
    )


def approx_session_sample(sessions: DataFrame, n: int = 1000, seed: int = 0) -> DataFrame:
    """Each eligible session kept independently with probability ``min(1, n / N)``.

    The coin is a hash of ``seed`` and ``session_id`` mapped to [0, 1), so recomputing a lost
    partition draws the same sessions.  No ranking or shuffle beyond the count of N.
    """
    eligible = sessions.where(F.col("start_time").isNotNull())
    total = eligible.agg(F.count(F.lit(1))).scalar()
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("session_id")), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return eligible.where(u * total < F.lit(float(n))).select("session_id", "start_time", "end_time", "search_keywords")


def session_detail(actions: DataFrame, *session_sets: DataFrame) -> DataFrame:
    """Every action of the sessions in ``session_sets`` (a session in several counts once).

    The planner broadcasts the sessions' ids where they turn out to be few.
    """
    ids = None
    for s in session_sets:
        part = s.select("session_id")
        ids = part if ids is None else ids.unionByName(part)
    return actions.join(ids.distinct(), "session_id", "left_semi").select(*DETAIL_COLUMNS)


def page_conversion(actions: DataFrame, flow: list[int] | None = None) -> DataFrame:
    """One-step conversion between consecutive pages of ``flow`` within sessions.

    ``visits`` counts actions on page a, ``moves`` the actions on a immediately followed in their
    session (ordered by time, then action id) by one on page b; ``rate = moves / visits``.
    Sessions are windowed one at a time, so a heavy user costs nothing extra.
    """
    flow = list(range(10)) if flow is None else list(flow)
    spark = actions.sparkSession
    pairs = spark.createDataFrame(list(zip(flow[:-1], flow[1:])), "from_page bigint, to_page bigint")
    pages = F.broadcast(spark.createDataFrame([(p,) for p in set(flow)], "from_page bigint"))
    timed = actions.where(F.col("action_time").isNotNull())
    w = Window.partitionBy("session_id").orderBy("action_time", "action_id")
    steps = timed.select(F.col("page_id").alias("from_page"), F.lead("page_id").over(w).alias("to_page"))
    # Steps are counted once: per page all of them, and those to each page of the flow.
    counts = steps.join(pages, "from_page", "left_semi").groupBy("from_page", "to_page").agg(F.count(F.lit(1)).alias("moves"))
    wanted = F.when(F.col("to_page").isin(flow), F.struct("to_page", "moves"))
    visits = counts.groupBy("from_page").agg(F.sum("moves").alias("visits"), F.map_from_entries(F.collect_list(wanted)).alias("to"))
    out = pairs.join(visits, "from_page", "left")
    visits_c = F.coalesce("visits", F.lit(0)).cast("bigint")
    moves_c = F.coalesce(F.try_element_at("to", F.col("to_page")), F.lit(0)).cast("bigint")
    return out.select(
        "from_page", "to_page", visits_c.alias("visits"), moves_c.alias("moves"),
        F.try_divide(moves_c.cast("double"), visits_c).alias("rate"),
    )
