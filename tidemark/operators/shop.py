"""What shop sessions lead to: products bought together, the purchase funnel and users who come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STAGES = ("search", "click", "order", "pay")


def related_products(actions: DataFrame, k: int = 5) -> DataFrame:
    """For each product the ``k`` others paid for in most of the same sessions, ties by id.

    A session's products are a sorted set.  Each pair is made once, smaller id first, and counted
    before the shuffle; only the counts are mirrored.
    """
    bought = actions.select("session_id", F.explode("pay_product_ids").alias("product_id")).where("product_id is not null")
    baskets = bought.groupBy("session_id").agg(F.array_sort(F.collect_set("product_id")).alias("products"))
    buyers = baskets.select(F.explode("products").alias("product_id")).groupBy("product_id").agg(F.count("*").alias("buyers"))
    first = baskets.select("products", F.posexplode("products").alias("place", "a"))
    pairs = first.select("a", F.explode(F.slice("products", F.col("place") + 2, F.size("products"))).alias("b"))
    counts = pairs.groupBy("a", "b").agg(F.count("*").alias("sessions"))
    both = F.explode(F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("related_id")),
                             F.struct(F.col("b").alias("product_id"), F.col("a").alias("related_id")))).alias("pair")
    ordered = Window.partitionBy("product_id").orderBy(F.desc("sessions"), "related_id")
    ranked = counts.select(both, "sessions").select("pair.*", "sessions").withColumn("rank", F.row_number().over(ordered))
    return ranked.where(F.col("rank") <= k).join(buyers, "product_id").select(
        "product_id", "rank", "related_id", "sessions", (F.col("sessions") / F.col("buyers")).alias("share")
    )


def session_funnel(actions: DataFrame) -> DataFrame:
    """How many sessions reach a search, then a click, then an order, then a payment, in that order.

    A stage is reached by the first action of its kind after the stage before it, and taking the
    earliest never spoils a later stage.  So each stage is a minimum over the session, and no
    session has to be sorted.  Actions without a time reach nothing, but their sessions count.
    """
    session, place = Window.partitionBy("session_id"), F.struct("action_time", "action_id")
    rows, before = actions.select("session_id", "kind", "action_time", "action_id"), None
    for stage in STAGES:
        reaches = (F.col("kind") == stage) & F.col("action_time").isNotNull()
        reaches = reaches if before is None else reaches & (place > F.col(before))
        rows, before = rows.withColumn(stage, F.min(F.when(reaches, place)).over(session)), stage
    sessions = rows.groupBy("session_id").agg(*[F.max(F.col(stage).isNotNull()).alias(stage) for stage in STAGES])
    totals = sessions.agg(F.count("*").alias("all"), *[F.count_if(stage).alias(stage) for stage in STAGES])
    steps = [F.struct(F.lit(i + 1).alias("step"), F.lit(x).alias("stage"), F.col(x).alias("sessions")) for i, x in enumerate(STAGES)]
    return totals.select("all", F.explode(F.array(*steps)).alias("s")).select("s.*", F.try_divide("s.sessions", "all").alias("share"))


def user_retention(actions: DataFrame) -> DataFrame:
    """Per first active day of users: how many of them are active on it and on each later day."""
    days = actions.where("action_time is not null").select("user_id", F.to_date("action_time").alias("day")).distinct()
    first = days.groupBy("user_id").agg(F.min("day").alias("cohort_day"))
    after = F.date_diff("day", "cohort_day").alias("days_after")
    active = days.join(first, "user_id").groupBy("cohort_day", after).agg(F.count("*").alias("active"))
    users = first.groupBy("cohort_day").agg(F.count("*").alias("users"))
    return active.join(users, "cohort_day").select(
        "cohort_day", "days_after", "users", "active", (F.col("active") / F.col("users")).alias("retention")
    )
