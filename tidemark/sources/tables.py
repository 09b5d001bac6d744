"""Parquet tables of the service: schemas and a reader that prunes columns at the scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw input tables and their column types.
SCHEMAS = {
    "action_log": (
        "action_id bigint, date string, user_id bigint, session_id string, page_id bigint, "
        "action_time string, search_keyword string, click_category_id bigint, click_product_id bigint, "
        "order_category_ids string, order_product_ids string, pay_category_ids string, pay_product_ids string"
    ),
    "market_msgs": "topic string, partition int, offset bigint, key string, value string, ts timestamp",
    "text_lines": "line_no bigint, stream string, value string, ts timestamp",
    "instrument_feed": "position bigint, record string",
    "subscriptions": "kind string, stock_code string, user_id bigint, threshold double",
    "watchlist": "kind string, stock_code string",
    "devices": "user_id bigint, device_type int, client_id string",
    "camera_speeds": "camera_id string, speed int, ts timestamp",
    "person_lines": "line string",
    "employee_lines": "line string",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one table from ``root``; selecting ``columns`` right away keeps the scan's ReadSchema narrow."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df
