"""Decoding of broker messages into typed rows, plus the reasons a message or element is rejected.

A message envelope has the columns ``topic, partition, offset, key, value, ts``.  Each decoder
checks every element once and yields ``reason`` (null for a usable row); the decode operators keep
the usable rows and ``error_log`` keeps the others.  Reasons, first applicable wins:
``malformed_json``, ``missing_field``, ``bad_number``, ``bad_code``, ``unknown_stock``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import json_fields as J

# Topics of the alert service and the JSON fields each one needs.
PRICE_TOPIC = "stockPrice"
PERCENT_TOPIC = "stockPercent"
QUOTE_TOPIC = "incDownStopNew"
SIGNAL_TOPIC = "wodeSignal"
INDICATOR_TOPIC = "stockWd"

CANDIDATE_FIELDS = {
    "price": (PRICE_TOPIC, "stockPriceClose", "userPriceSetting"),
    "percent": (PERCENT_TOPIC, "stockPercent", "userPercentSetting"),
}
QUOTE_FIELDS = ("stockPriceClose", "stockPriceHigh", "stockPriceLow", "stockPriceYesterday")


def distinct_messages(envelope: DataFrame, topic: str | None = None) -> DataFrame:
    """One row per (topic, partition, offset); redelivered copies are identical, so any one is kept."""
    if topic is not None:
        envelope = envelope.where(F.col("topic") == F.lit(topic))
    return envelope.dropDuplicates(["topic", "partition", "offset"])


def _first_reason(*checks: tuple[Column, str]) -> Column:
    out = F.lit(None).cast("string")
    for failed, reason in reversed(checks):
        out = F.when(failed, F.lit(reason)).otherwise(out)
    return out


def _code_checks(code_value: Column) -> tuple[Column, Column]:
    code_text = J.text(code_value)
    bad_code = ~J.is_string(code_value) | ~code_text.contains(".")
    return code_text, bad_code


def _array_elements(envelope: DataFrame, texts: bool = False) -> DataFrame:
    """Explode JSON-array messages into (element, e); non-arrays get one row with e null.

    With ``texts`` each element also has its ``written`` text, cut out of the message once.
    """
    doc = J.as_array(J.parse(F.col("value")))
    elements = F.arrays_zip(doc.alias("e"), J.element_texts(F.col("value"), doc).alias("written")) if texts else doc
    found = envelope.select(
        "topic", "partition", "offset", "key", "value", "ts",
        F.posexplode_outer(elements).alias("element", "found"),
        doc.isNull().alias("malformed"),
    ).where(F.col("malformed") | F.col("found").isNotNull())
    return found.select("*", "found.*") if texts else found.withColumnRenamed("found", "e")


def _of_topic(envelope: DataFrame, topic: str, filter_topic: bool) -> DataFrame:
    """Messages of one topic.  Streams pass ``filter_topic=False``: they filter topics themselves,
    above the event-time watermark, so that every record still moves event time."""
    return envelope.where(F.col("topic") == F.lit(topic)) if filter_topic else envelope


def checked_candidates(envelope: DataFrame, kind: str, filter_topic: bool = True, content: bool = True) -> DataFrame:
    """Every element of price (``kind='price'``) or percent messages with its values, reason and ``content`` as written."""
    topic, observed_name, threshold_name = CANDIDATE_FIELDS[kind]
    rows = _array_elements(_of_topic(envelope, topic, filter_topic), texts=content)
    e = F.col("e")
    code_v, user_v, state_v = J.field(e, "stockCode"), J.field(e, "userId"), J.field(e, "state")
    obs_v, thr_v = J.field(e, observed_name), J.field(e, threshold_name)
    code_text, bad_code = _code_checks(code_v)
    user = J.integer(J.text(user_v))
    state = J.integer(J.text(state_v), "int")
    observed = J.finite_double(J.text(obs_v))
    threshold = J.finite_double(J.text(thr_v))
    missing = F.lit(False)
    for v in (code_v, user_v, state_v, obs_v, thr_v):
        missing = missing | J.text(v).isNull()
    reason = _first_reason(
        (F.col("malformed"), "malformed_json"),
        (missing, "missing_field"),
        (user.isNull() | state.isNull() | observed.isNull() | threshold.isNull(), "bad_number"),
        (bad_code, "bad_code"),
    )
    return rows.select(
        "topic",
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.when(~F.col("malformed"), F.col("element")).alias("element"),
        code_text.alias("stock_code"),
        user.alias("user_id"),
        state.alias("state"),
        observed.alias("observed"),
        threshold.alias("threshold"),
        "ts",
        reason.alias("reason"),
        *([F.when(F.col("malformed"), F.col("value")).otherwise(F.col("written")).alias("content")] if content else []),
    )


CANDIDATE_COLUMNS = ["msg_partition", "msg_offset", "element", "stock_code", "user_id", "state",
                     "observed", "threshold", "ts"]


def decode_candidates(envelope: DataFrame, kind: str, filter_topic: bool = True) -> DataFrame:
    """Typed price or percent candidates, one per valid array element (invalid ones are skipped)."""
    return checked_candidates(envelope, kind, filter_topic, content=False).where(J.keep_if(F.col("reason").isNull())).select(*CANDIDATE_COLUMNS)


def checked_quotes(envelope: DataFrame, filter_topic: bool = True) -> DataFrame:
    doc = J.parse(F.col("value"))
    rows = _of_topic(envelope, QUOTE_TOPIC, filter_topic).select("*", doc.alias("d"))
    d = F.col("d")
    code_v = J.field(d, "stockCode")
    code_text, bad_code = _code_checks(code_v)
    values = [J.field(d, name) for name in QUOTE_FIELDS]
    nums = [J.finite_double(J.text(v)) for v in values]
    missing = J.text(code_v).isNull()
    bad_number = F.lit(False)
    for v, n in zip(values, nums):
        missing = missing | J.text(v).isNull()
        bad_number = bad_number | n.isNull()
    reason = _first_reason(
        (~J.is_object(d), "malformed_json"),
        (missing, "missing_field"),
        (bad_number, "bad_number"),
        (bad_code, "bad_code"),
    )
    return rows.select(
        "topic",
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.lit(None).cast("int").alias("element"),
        code_text.alias("stock_code"),
        nums[0].alias("close"),
        nums[1].alias("high"),
        nums[2].alias("low"),
        nums[3].alias("previous"),
        "ts",
        reason.alias("reason"),
        F.col("value").alias("content"),
    )


QUOTE_COLUMNS = ["msg_partition", "msg_offset", "stock_code", "close", "high", "low", "previous", "ts"]


def decode_quotes(envelope: DataFrame, filter_topic: bool = True) -> DataFrame:
    """Daily quotes: close, the day's upper and lower limit prices and the previous close."""
    return checked_quotes(envelope, filter_topic).where(J.keep_if(F.col("reason").isNull())).select(*QUOTE_COLUMNS)


def checked_signals(envelope: DataFrame, filter_topic: bool = True) -> DataFrame:
    doc = J.parse(F.col("value"))
    rows = _of_topic(envelope, SIGNAL_TOPIC, filter_topic).select("*", doc.alias("d"))
    d = F.col("d")
    code_v = J.field(d, "stockCode", "stock_code")
    signal_v = J.field(d, "wodeSignal", "wd_Code")
    code_text, bad_code = _code_checks(code_v)
    signal = J.integer(J.text(signal_v), "int")
    reason = _first_reason(
        (~J.is_object(d), "malformed_json"),
        (J.text(code_v).isNull() | J.text(signal_v).isNull(), "missing_field"),
        (signal.isNull() | ~signal.between(1, 4), "bad_number"),
        (bad_code, "bad_code"),
    )
    return rows.select(
        "topic",
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.lit(None).cast("int").alias("element"),
        code_text.alias("stock_code"),
        signal.alias("signal"),
        "ts",
        reason.alias("reason"),
        F.col("value").alias("content"),
    )


SIGNAL_COLUMNS = ["msg_partition", "msg_offset", "stock_code", "signal", "ts"]


def decode_signals(envelope: DataFrame, filter_topic: bool = True) -> DataFrame:
    """Trading signals (1 Sell, 2 Empty, 3 Buy, 4 Hold) under either key spelling."""
    return checked_signals(envelope, filter_topic).where(J.keep_if(F.col("reason").isNull())).select(*SIGNAL_COLUMNS)


def decode_indicators(envelope: DataFrame) -> DataFrame:
    """Indicator readings: one row per array element that has a string code and a finite ``wd``."""
    rows = _array_elements(envelope.where(F.col("topic") == F.lit(INDICATOR_TOPIC))).where(~F.col("malformed"))
    e = F.col("e")
    code_v = J.field(e, "stockCode")
    wd = J.finite_double(J.text(J.field(e, "wd")))
    return rows.where(J.is_string(code_v) & wd.isNotNull()).select(
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("element").cast("int").alias("element"),
        J.text(code_v).alias("stock_code"),
        wd.alias("wd"),
        "ts",
    )
