"""Queries over people and employee files, and the camera-speed aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import aggregates as G
from tidemark.operators import people as P
from tidemark.session import new_run_dir
from tidemark.sources.files import read_delimited, read_json
from tidemark.sources.tables import read_table

# Average salary through the aggregate registered as ``average``, which gives no row without employees; max makes it one.
AVERAGE_SALARY_SQL = """SELECT coalesce(max(mean), double('NaN')) AS average_salary
FROM (SELECT average(salary) AS mean FROM employees)"""
AVERAGE_SALARY_BY_NAME_SQL = "SELECT name, average(salary) AS average_salary FROM employees GROUP BY name"


def people(spark: SparkSession, path: str) -> DataFrame:
    return read_delimited(spark, path)


def project_filter(spark: SparkSession, path: str) -> DataFrame:
    return P.project_filter(people(spark, path))


def sql_over_views(spark: SparkSession, path: str) -> DataFrame:
    return P.teenagers(people(spark, path))


def label_rows(spark: SparkSession, path: str) -> DataFrame:
    return P.label_rows(P.teenagers(people(spark, path)))


def count_by(spark: SparkSession, path: str) -> DataFrame:
    return P.count_by(people(spark, path), "age", name="people")


def people_sql_job(spark: SparkSession, path: str) -> DataFrame:
    """Read people with a declared schema, register the ``people`` view, select teenagers, label them."""
    return P.label_rows(P.teenagers(people(spark, path)))


def employees(spark: SparkSession, path: str) -> DataFrame:
    return read_json(spark, path, "name string, salary bigint")[0]


def load_employees(spark: SparkSession, path: str, rejects: str | None = None) -> DataFrame:
    """Employees of a JSON-lines file; its unreadable lines are written to ``rejects``, by default a fresh work folder."""
    rows, unreadable = read_json(spark, path, "name string, salary bigint")
    unreadable.write.mode("append").text(rejects or new_run_dir(spark, "unreadable-employees"))
    return rows


def register_average(spark: SparkSession, path: str) -> DataFrame:
    G.register_average(spark, "average")
    employees(spark, path).createOrReplaceTempView("employees")
    return spark.sql(AVERAGE_SALARY_BY_NAME_SQL)


def average_salary_job(spark: SparkSession, path: str) -> DataFrame:
    """Register the named mean and the ``employees`` view, then average all salaries in SQL."""
    G.register_average(spark, "average")
    employees(spark, path).createOrReplaceTempView("employees")
    return spark.sql(AVERAGE_SALARY_SQL)


def typed_average_salary_job(spark: SparkSession, path: str) -> DataFrame:
    return G.mergeable_average(employees(spark, path), "salary", mean_name="average_salary").select("average_salary")


def mergeable_average(spark: SparkSession, root: str) -> DataFrame:
    speeds = read_table(spark, root, "camera_speeds", ["camera_id", "speed"])
    return G.mergeable_average(speeds, "speed", ("camera_id",), "readings", "mean_speed")


def sliding_mean(spark: SparkSession, root: str) -> DataFrame:
    speeds = read_table(spark, root, "camera_speeds")
    return G.sliding_mean(speeds, "camera_id", "speed", "20 seconds", "10 seconds")
