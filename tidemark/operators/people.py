"""Small table operators on people rows: projection, SQL over a view, labels and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Teenagers by inclusive age, as run over the ``people`` view.
TEENAGERS_SQL = "SELECT name, age FROM people WHERE age BETWEEN 13 AND 19"


def project_filter(people: DataFrame, min_age_exclusive: int = 21) -> DataFrame:
    """People older than ``min_age_exclusive`` with their age next year."""
    return people.where(F.col("age") > min_age_exclusive).select("name", (F.col("age") + 1).alias("age_next"))


def sql_over_views(query: str, **tables: DataFrame) -> DataFrame:
    """Register each table as a temporary view under its keyword name and run ``query``."""
    spark = None
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
        spark = df.sparkSession
    return spark.sql(query)


def teenagers(people: DataFrame) -> DataFrame:
    return sql_over_views(TEENAGERS_SQL, people=people)


def label_rows(people: DataFrame, prefix: str = "Name: ") -> DataFrame:
    """A prefixed label and a column-name-to-text map per row."""
    fields = F.create_map(
        F.lit("name"), F.col("name"), F.lit("age"), F.col("age").cast("string")
    )
    return people.select(F.concat(F.lit(prefix), F.col("name")).alias("label"), fields.alias("fields"))


def count_by(df: DataFrame, *keys: str, name: str = "count") -> DataFrame:
    """Rows per key value; null keys form their own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
