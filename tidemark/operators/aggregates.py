"""Mean aggregates: a mergeable (sum, count) mean and a mean registered by name for SQL."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf


def mergeable_mean(value: str | Column) -> Column:
    """Mean from a (sum, count) state Spark merges across partitions; NaN when there is no value.

    Usable anywhere an aggregate column is: ``df.groupBy(k).agg(mergeable_mean("x"))``.
    """
    col = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.try_divide(F.sum(col).cast("double"), F.count(col)), F.lit(float("nan")))


def mergeable_average(df: DataFrame, value: str, keys: tuple[str, ...] = (), count_name: str = "readings",
                      mean_name: str = "mean") -> DataFrame:
    """Per ``keys``: the number of non-null ``value`` readings and their mean (NaN without any)."""
    aggs = [F.count(value).alias(count_name), mergeable_mean(value).alias(mean_name)]
    return df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)


def _mean_of(values: pa.Array) -> pa.Scalar:
    present = len(values) - values.null_count
    mean = float(pc.sum(values).as_py()) / present if present else float("nan")
    return pa.scalar(mean, pa.float64())


def register_average(spark: SparkSession, name: str = "average") -> str:
    """Register a mean aggregate under ``name`` for SQL; nulls are skipped and no value gives NaN.

    This is a grouped Arrow aggregate: each group's values meet in one Python worker, with no
    partial aggregation.  For large groups prefer ``mergeable_mean``, which Spark combines map-side.
    """
    spark.udf.register(name, arrow_udf(_mean_of, "double"))
    return name


def sliding_mean(df: DataFrame, key: str, value: str, size: str = "20 seconds", slide: str = "10 seconds") -> DataFrame:
    """Windowed sum, count and mean of ``value`` per key; sum and mean are null without readings."""
    w = F.window("ts", size, slide)
    agg = df.groupBy(key, w.alias("w")).agg(
        F.sum(value).alias("speed_sum"), F.count(value).alias("speed_count")
    )
    return agg.select(
        key,
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        F.col("speed_sum").cast("bigint").alias("speed_sum"),
        "speed_count",
        F.try_divide(F.col("speed_sum").cast("double"), F.col("speed_count")).alias("speed_avg"),
    )
