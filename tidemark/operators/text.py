"""Tokenizing text lines and counting words per tumbling, sliding and cumulative time window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.text import drop_empty_tokens, split_spaces
from tidemark.operators.ordering import running_total


def seconds(duration: str | int) -> int:
    if isinstance(duration, int):
        return duration
    value, unit = duration.split()
    scale = {"second": 1, "seconds": 1, "minute": 60, "minutes": 60, "hour": 3600, "hours": 3600}[unit]
    return int(value) * scale


def tokenize_words(lines: DataFrame, drop_empty: bool = False) -> DataFrame:
    """One row per token ``(line_no, position, word, ts)``; splitting follows ``split_spaces``."""
    tokens = split_spaces(F.col("value"))
    if drop_empty:
        tokens = drop_empty_tokens(tokens)
    return lines.select("line_no", "ts", F.posexplode(tokens).alias("position", "word")).select(
        "line_no", F.col("position").cast("int").alias("position"), "word", "ts"
    )


def tokenize_first_word(lines: DataFrame) -> DataFrame:
    """The first token of each line (the search term); lines of only spaces have none."""
    tokens = split_spaces(F.col("value"))
    return lines.where(F.size(tokens) > 0).select("line_no", F.get(tokens, 0).alias("term"), "ts")


def tokenize_whole_line(lines: DataFrame) -> DataFrame:
    return lines.select("line_no", F.col("value").alias("key"), "ts")


def tumbling_counts(words: DataFrame, size: str = "10 seconds", key: str = "word") -> DataFrame:
    """Occurrences per epoch-aligned window [start, start + size) and key."""
    w = F.window("ts", size)
    return words.groupBy(w.alias("w"), key).agg(F.count(F.lit(1)).alias("count")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), key, "count"
    )


def sliding_counts(words: DataFrame, size: str = "60 seconds", slide: str = "10 seconds", key: str = "word") -> DataFrame:
    """Occurrences per sliding window [start, start + size), start a multiple of ``slide``.

    When ``slide`` divides ``size`` the words are first counted per slide-long bucket (combined
    map-side), and only those bucket counts are copied into the ``size / slide`` windows that
    contain them, instead of copying every word.
    """
    size_s, slide_s = seconds(size), seconds(slide)
    if size_s % slide_s:
        w = F.window("ts", size, slide)
        return words.groupBy(w.alias("w"), key).agg(F.count(F.lit(1)).alias("count")).select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), key, "count"
        )
    slide_us = slide_s * 1_000_000
    bucket = (F.floor(F.unix_micros("ts") / F.lit(slide_us)) * F.lit(slide_us)).cast("bigint")
    buckets = words.groupBy(bucket.alias("b"), key).agg(F.count(F.lit(1)).alias("n"))
    spread = buckets.select(
        key, "n", F.explode(F.sequence(F.lit(0), F.lit(size_s // slide_s - 1))).alias("i"), "b"
    ).select(key, "n", (F.col("b") - F.col("i") * F.lit(slide_us)).alias("start_us"))
    counts = spread.groupBy("start_us", key).agg(F.sum("n").alias("count"))
    return counts.select(
        F.timestamp_micros("start_us").alias("window_start"),
        F.timestamp_micros(F.col("start_us") + F.lit(size_s * 1_000_000)).alias("window_end"),
        key,
        F.col("count").cast("bigint").alias("count"),
    )


def top_k_per_window(counts: DataFrame, k: int = 3, key: str = "word") -> DataFrame:
    """The k highest counts per window, ties by key ascending, ranked 1..k.

    The ``rank <= k`` filter lets Spark keep k rows per window in each task before the shuffle.
    """
    w = Window.partitionBy("window_start").orderBy(F.desc("count"), F.asc(key))
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "window_start", "window_end", "rank", key, "count"
    )


def hot_words(words: DataFrame, size: str = "60 seconds", slide: str = "10 seconds", k: int = 3) -> DataFrame:
    return top_k_per_window(sliding_counts(words, size, slide), k)


def hot_search_terms(terms: DataFrame, size: str = "60 seconds", slide: str = "10 seconds", k: int = 3) -> DataFrame:
    return top_k_per_window(sliding_counts(terms, size, slide, key="term"), k, key="term")


def running_counts(words: DataFrame) -> DataFrame:
    """All-time occurrences per word."""
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def cumulative_counts(words: DataFrame, step: str = "10 seconds") -> DataFrame:
    """Each word's running total at the end of every step in which it occurs.

    Words are counted per (word, step) first.  The running sum then runs over those counts in chunks of
    time, so a word that is always in use does not fill one task.
    """
    per_step = tumbling_counts(words, step).select(
        "word", F.col("window_start").alias("step_start"), F.col("window_end").alias("step_end"),
        F.col("count").alias("step_count"),
    )
    return running_total(per_step, "word", "step_start", "step_count")


def stream_lines(lines: DataFrame, stream: str) -> DataFrame:
    return lines.where(F.col("stream") == F.lit(stream)).select("line_no", "value", "ts")
