"""File readers: text lines, comma-delimited people and JSON lines with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import json_fields as J

def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, ``value`` exactly as written (no trimming; empty lines kept)."""
    return spark.read.option("wholetext", "false").text(path)


def read_delimited(spark: SparkSession, path: str) -> DataFrame:
    """``name, age`` lines into ``(name string, age bigint)``.

    The name is the text before the first comma (the whole line without one), kept exactly; the age
    is the next field with surrounding spaces removed, null unless it is a base-10 integer.  No
    quoting rules apply and empty lines give no row.
    """
    lines = read_lines(spark, path).where(F.col("value") != F.lit(""))
    parts = F.split(F.col("value"), ",", -1)
    return lines.select(
        F.get(parts, 0).alias("name"),
        F.trim(F.get(parts, 1)).try_cast("bigint").alias("age"),
    )


def read_json(spark: SparkSession, path: str, schema: str = "name string, salary bigint") -> tuple[DataFrame, DataFrame]:
    """JSON lines into typed rows with a declared schema, and the lines (``line``) set aside.

    A line gives a row if it is one whole JSON object.  Every declared field is read as text and cast,
    so a quoted number (``"4200"``) reads as 4200 and a bad value becomes null rather than spoiling the line.
    """
    fields = [f.strip().split() for f in schema.split(",")]
    lines = read_lines(spark, path).select("value", J.parse_object("value").alias("doc"))
    values = [J.text(J.field(F.col("doc"), name)).try_cast(dtype).alias(name) for name, dtype in fields]
    return lines.where("doc is not null").select(*values), lines.where("doc is null").select(F.col("value").alias("line"))
