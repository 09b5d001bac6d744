"""Quality rules whose cutoffs are chosen from labelled documents at a guaranteed rate of false rejections."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import checkpointed

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Each signal is high in bad text; a document is rejected where one lies above its cutoff.
SIGNALS = {
    "symbols_per_word": "n_symbols / n_words",
    "repeated_share": "n_repeat_words / n_words",
    "duplicate_lines_per_word": "n_dup_lines / n_words",
    "capital_share": "n_capitals / word_chars",
    "exclamations_per_word": "n_exclamations / n_words",
}

# Shares of good documents beyond the cutoff of each signal, from the mildest choice to the strictest.
LEVELS = (0.0, 0.0005, 0.001, 0.002, 0.005, 0.01)


def let(value: Column, body) -> Column:
    """``body(value)``, with ``value`` worked out once however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def count_of(characters: str) -> Column:
    """How many of these characters the text has."""
    return F.char_length("text") - F.char_length(F.translate("text", characters, ""))


def words(text: Column) -> Column:
    """Runs of characters other than white space."""
    return F.array_remove(F.split(F.translate(text, SPACES, " " * len(SPACES)), " "), "")


def repeated_words(words: Column) -> Column:
    """Number of words in windows of three words that the text has twice or more.

    The windows' hashes are sorted together with their places, so equal windows are neighbours;
    their places in order then tell how many words they cover.  Texts without equal windows, most
    texts, need no sorting.
    """

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = lambda s, x, i: F.coalesce(F.get(s, i)["h"] == x["h"], F.lit(False))
        twice = let(placed, lambda s: F.filter(s, lambda x, i: same(s, x, i - 1) | same(s, x, i + 1)))
        places = F.sort_array(F.transform(twice, lambda x: x["i"]))
        new = let(places, lambda p: F.transform(p, lambda x, i: F.least(F.coalesce(F.get(p, i + 1) - x, F.lit(3)), F.lit(3))))
        return F.aggregate(new, F.lit(0), lambda total, x: total + x)

    windows = lambda w: F.transform(
        F.slice(w, F.lit(1), F.size(w) - 2), lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2))
    )
    found = let(windows(words), lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
    return F.when(F.size(words) > 3, found).otherwise(0)


def text_counts(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Word, character, symbol, line and repetition counts of each text, all 0 for a null text."""
    blank = lambda line: F.translate(line, SPACES, "") == ""
    lines = F.filter(F.split("text", "\n"), lambda line: ~blank(line))
    by_words = let(words(F.col("text")), lambda w: F.struct(F.size(w).alias("n"), repeated_words(w).alias("repeated")))
    counts = docs.select(
        *keep,
        by_words.alias("by_words"),
        F.char_length(F.translate("text", SPACES, "")).alias("word_chars"),
        count_of(SYMBOLS).alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"),
        count_of(CAPITALS).alias("n_capitals"),
        count_of("!").alias("n_exclamations"),
    )
    number = lambda column: F.coalesce(F.col(column).cast("long"), F.lit(0).cast("long"))
    return counts.select(
        *keep,
        *[
            number(column).alias(name)
            for name, column in {
                "n_words": "by_words.n",
                "word_chars": "word_chars",
                "n_symbols": "n_symbols",
                "n_dup_lines": "n_dup_lines",
                "n_repeat_words": "by_words.repeated",
                "n_capitals": "n_capitals",
                "n_exclamations": "n_exclamations",
            }.items()
        ],
    )


def binomial_tail(trials: Column, successes: Column, rate: float) -> Column:
    """Exact chance of at most ``successes`` in ``trials`` at this ``rate``, summed term by term."""
    odds = math.log(rate / (1 - rate))
    first = trials * math.log1p(-rate)
    steps = F.when(successes > 0, F.sequence(F.lit(1).cast("long"), successes)).otherwise(F.array().cast("array<bigint>"))

    def step(state: Column, j: Column) -> Column:
        term = state["term"] + F.log((trials - j + 1) / j) + odds
        return F.struct(term.alias("term"), (state["total"] + F.exp(term)).alias("total"))

    return F.aggregate(steps, F.struct(first.alias("term"), F.exp(first).alias("total")), step, lambda state: state["total"])


def choose_cutoffs(labelled: DataFrame, false_rejections: float, error: float) -> DataFrame:
    """The strictest proven ``cutoffs`` of each ``stratum``, from its labelled good documents.

    One half of them proposes the cutoffs: for each level, the value that this share of good
    documents exceeds.  The other half tests the levels in turn, from the mildest on.  A level holds
    if as few rejected documents as were seen would have a chance of at most ``error`` divided by
    the number of strata, were the true rate of false rejections ``false_rejections`` or more.  The
    first level that fails ends the search, so the levels need no further correction.  A stratum
    with too few labelled documents proves nothing, and has no row.
    """
    half = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2))
    good = labelled.select("stratum", half.alias("half"), *[F.expr(value).alias(name) for name, value in SIGNALS.items()])
    shares = [1 - level for level in LEVELS]
    proposed = (
        good.filter("half = 0")
        .groupBy("stratum")
        .agg(F.array(*[F.percentile_approx(name, shares, 10_000) for name in SIGNALS]).alias("proposed"))
    )
    level = F.posexplode(F.array(*[F.lit(x) for x in LEVELS])).alias("level", "share")
    cutoffs = F.transform("proposed", lambda of_signal: F.get(of_signal, F.col("level")))
    tested = (
        good.filter("half = 1")
        .join(proposed, "stratum")
        .select("*", level)
        .withColumn("cutoffs", cutoffs)
        .groupBy("stratum", "level", "cutoffs")
        .agg(F.count("*").alias("good"), F.count_if(exceeds([F.col(x) for x in SIGNALS], F.col("cutoffs"))).alias("rejected"))
    )
    strata = labelled.agg(F.count_distinct("stratum")).scalar()
    proven = binomial_tail(F.col("good"), F.col("rejected"), false_rejections) <= error / strata
    return (
        tested.withColumn("proven", proven)
        .groupBy("stratum")
        .agg(
            F.min(F.when(~F.col("proven"), F.col("level"))).alias("failed"),
            F.collect_list(F.struct("level", "cutoffs")).alias("levels"),
        )
        .withColumn("held", F.filter("levels", lambda x: x["level"] < F.coalesce("failed", F.lit(len(LEVELS)))))
        .filter(F.size("held") > 0)
        .select("stratum", F.array_max("held")["cutoffs"].alias("cutoffs"))
    )


def exceeds(signals: list[Column], cutoffs: Column) -> Column:
    """Whether any signal lies above its cutoff."""
    return F.exists(F.transform(F.array(*signals), lambda x, i: x > F.get(cutoffs, i)), lambda above: above)


def quality_verdicts(
    docs: DataFrame, labels: DataFrame, false_rejections: float = 0.02, error: float = 0.05
) -> DataFrame:
    """Count what each text of ``docs`` (``doc_id``, ``text``, ``lang``) holds, and say whether to keep it.

    ``base_failed``: fewer than 50 words, or more than half of them in repeated windows of three
    words.  The other documents are kept unless a signal exceeds the cutoff for their language.
    With confidence ``1 - error`` the cutoffs of every language reject at most ``false_rejections`` of
    its good documents (``quality`` 1 in ``labels``).  Languages without enough labels keep all.

    A null text has no words and fails the base rule; a null language is a stratum of its own.
    Repeated rows are judged each for itself; labels that contradict each other count each.
    """
    stratum = F.coalesce("lang", F.lit("")).alias("stratum")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counts = text_counts(docs.select("doc_id", "text", stratum), ("doc_id", "stratum")).withColumn("base_failed", failed)
    counts = checkpointed(counts)
    good = labels.filter("quality = 1").select("doc_id")
    cutoffs = choose_cutoffs(counts.filter(~F.col("base_failed")).join(good, "doc_id"), false_rejections, error)
    by_stratum = cutoffs.agg(F.map_from_entries(F.collect_list(F.struct("stratum", "cutoffs")))).scalar()
    rejected = F.coalesce(exceeds([F.expr(value) for value in SIGNALS.values()], F.col("cutoffs")), F.lit(False))
    judged = counts.withColumn("cutoffs", F.element_at(by_stratum, F.col("stratum")))
    return judged.withColumn("kept", ~F.col("base_failed") & ~rejected).drop("stratum", "cutoffs")
