"""Alert output tables: message logs, rendered text, push and inbox payloads, error log."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import short_code, two_decimals

# Default alert wording per case; callers pass their own templates.
DEFAULT_TEMPLATES = {
    "price_down": "{name} ({code}) fell to {value} at {time}, at or below your alert price {threshold}.",
    "price_up": "{name} ({code}) rose to {value} at {time}, at or above your alert price {threshold}.",
    "percent_down": "{name} ({code}) changed {value}% at {time}, at or below your alert level {threshold}%.",
    "percent_up": "{name} ({code}) changed {value}% at {time}, at or above your alert level {threshold}%.",
    "limit_up": "{name} ({code}) reached its upper limit at {time}, change {value}%.",
    "limit_down": "{name} ({code}) reached its lower limit at {time}, change {value}%.",
}
DEFAULT_TITLES = {
    "price_down": "Price alert",
    "price_up": "Price alert",
    "percent_down": "Change alert",
    "percent_up": "Change alert",
    "limit": "Limit alert",
}
PLACEHOLDER = re.compile(r"\{(name|code|time|value|threshold)\}")


def receive_log(messages: DataFrame) -> DataFrame:
    """Every message as ``(key,value)`` text before decoding; a null key is written ``null``."""
    content = F.concat(F.lit("("), F.coalesce(F.col("key"), F.lit("null")), F.lit(","), F.col("value"), F.lit(")"))
    return messages.select(
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        content.alias("content"),
        F.col("ts").alias("sys_create_date"),
    )


def quote_log(quotes: DataFrame) -> DataFrame:
    return quotes.select(
        "msg_partition", "msg_offset", "stock_code",
        F.col("close").alias("stock_price"),
        F.col("high").alias("stock_price_high"),
        F.col("low").alias("stock_price_low"),
        F.unix_millis("ts").alias("sys_create_time"),
    )


def signal_log(signals: DataFrame) -> DataFrame:
    return signals.select(
        "msg_partition", "msg_offset", "stock_code",
        F.col("signal").alias("wd_signal"),
        F.unix_millis("ts").alias("sys_create_time"),
    )


def error_log(checked: DataFrame, instruments: DataFrame | None = None, check_stock: bool = True) -> DataFrame:
    """Failed messages and elements with their first reason; usable rows on unlisted stocks are ``unknown_stock``."""
    reason = F.col("reason")
    if check_stock and instruments is not None:
        dim = instruments.select("stock_code", F.lit(True).alias("_known"))
        checked = checked.join(dim, "stock_code", "left")
        reason = F.when(reason.isNull() & F.col("_known").isNull(), F.lit("unknown_stock")).otherwise(reason)
    return checked.select(
        "topic", "msg_partition", "msg_offset", "element", reason.alias("reason"), "content", "ts"
    ).where(F.col("reason").isNotNull())


def alert_case(kind: Column, inc_drop_stop: Column) -> Column:
    return (
        F.when(kind != F.lit("limit"), kind)
        .when(inc_drop_stop == 1, F.lit("limit_up"))
        .otherwise(F.lit("limit_down"))
    )


def _fill(template: str, values: dict[str, Column]) -> Column:
    """``concat`` of the template's literal pieces and the placeholder columns (no re-substitution)."""
    parts: list[Column] = []
    pos = 0
    for m in PLACEHOLDER.finditer(template):
        if m.start() > pos:
            parts.append(F.lit(template[pos:m.start()]))
        parts.append(values[m.group(1)])
        pos = m.end()
    if pos < len(template):
        parts.append(F.lit(template[pos:]))
    return F.concat(*parts) if parts else F.lit("")


def render_alerts(log: DataFrame, instruments: DataFrame, templates: dict[str, str] | None = None) -> DataFrame:
    """Long alert text per push-log row from one template per case.

    Placeholders: ``{name}`` stock name, ``{code}`` code before its last dot, ``{time}`` alert time
    ``yyyy-MM-dd HH:mm:ss`` UTC, ``{value}`` price or percent now, ``{threshold}`` the setting.
    Numbers print with two decimals rounded half up; nulls print as ''.
    """
    templates = {**DEFAULT_TEMPLATES, **(templates or {})}
    rows = log.join(instruments.select("stock_code", "stock_name"), "stock_code", "left")
    case = alert_case(F.col("kind"), F.col("inc_drop_stop"))
    value = F.when(F.col("kind").startswith("price"), F.col("price_now")).otherwise(F.col("percent_now"))
    threshold = F.coalesce("drop_price", "inc_price", "drop_percent", "inc_percent")
    values = {
        "name": F.coalesce(F.col("stock_name"), F.lit("")),
        "code": short_code(F.col("stock_code")),
        "time": F.date_format(F.timestamp_millis(F.col("sys_create_time")), "yyyy-MM-dd HH:mm:ss"),
        "value": two_decimals(value),
        "threshold": two_decimals(threshold),
    }
    content = None
    for name, template in templates.items():
        filled = _fill(template, values)
        content = F.when(case == F.lit(name), filled) if content is None else content.when(case == F.lit(name), filled)
    return rows.select(
        "kind", "stock_code", "user_id", "sys_create_time", case.alias("case"), content.alias("content"),
        "stock_name",
    )


def inbox_outbox(rendered: DataFrame, titles: dict[str, str] | None = None) -> DataFrame:
    """One nested in-app message per alert, as JSON (null fields kept as null)."""
    titles = {**DEFAULT_TITLES, **(titles or {})}
    title = None
    for kind, text in titles.items():
        title = F.when(F.col("kind") == kind, F.lit(text)) if title is None else title.when(F.col("kind") == kind, F.lit(text))
    message = F.struct(
        F.date_format(F.timestamp_millis("sys_create_time"), "yyyy-MM-dd HH:mm").alias("date"),
        title.alias("title"),
        F.col("content").alias("content"),
        F.struct(
            short_code(F.col("stock_code")).alias("stockCode"),
            F.col("stock_name").alias("stockName"),
            F.col("content").alias("content"),
        ).alias("data"),
    )
    payload = F.to_json(
        F.struct(F.col("user_id").alias("userId"), F.lit(1).alias("code"), message.alias("message")),
        {"ignoreNullFields": "false"},
    )
    return rendered.select("user_id", "kind", "sys_create_time", payload.alias("payload"))


def push_outbox(rendered: DataFrame, devices: DataFrame, titles: dict[str, str] | None = None,
                ttl_hours: int = 24) -> DataFrame:
    """One push payload per alert whose user has a device.

    Device type 0 is Android and gets a plain notification; any other type is iOS and also carries
    the title, body and stock fields.  The payload expires ``ttl_hours`` after the alert.
    """
    titles = {**DEFAULT_TITLES, **(titles or {})}
    title = None
    for kind, text in titles.items():
        title = F.when(F.col("kind") == kind, F.lit(text)) if title is None else title.when(F.col("kind") == kind, F.lit(text))
    rows = rendered.join(devices.select("user_id", "device_type", "client_id"), "user_id", "inner")
    android = F.col("device_type") == 0
    common = [title.alias("title"), F.col("content").alias("content")]
    ios_extra = [
        F.col("content").alias("body"),
        short_code(F.col("stock_code")).alias("stockCode"),
        F.col("stock_name").alias("stockName"),
    ]
    payload = F.when(android, F.to_json(F.struct(*common))).otherwise(F.to_json(F.struct(*common, *ios_extra)))
    return rows.select(
        "user_id", "client_id",
        F.when(android, F.lit("android")).otherwise(F.lit("ios")).alias("platform"),
        "kind", "sys_create_time",
        (F.col("sys_create_time") + F.lit(ttl_hours * 3_600_000)).alias("expires_at"),
        payload.alias("payload"),
    )
