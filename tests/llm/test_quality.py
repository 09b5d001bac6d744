"""Quality rules: counts equal a plain recount, and cutoffs reject junk but hardly any good text."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidemark.llm.quality import binomial_tail, quality_verdicts, text_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = [
    None, "", " \n\t", "a b c", "a b c a b c", "x x x x x", "one\n one\none\n\none", "a b # $ | <y>\r\n\x0bz",
    "p q r s " * 700 + "end", "aa\nbb\naa\nbb cc dd\nbb cc dd",
]


def recount(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    repeated = {i + j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    symbols = sum(x in "#*$%&|<>" for x in text)
    return (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated))


def test_counts_equal_a_plain_recount(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string")
    got = {row[0]: tuple(row[1:6]) for row in text_counts(docs, ("doc_id",)).collect()}
    assert got == {i: recount(text) for i, text in enumerate(TEXTS)}


@pytest.mark.parametrize("trials, successes, rate", [(10, 0, 0.1), (50, 3, 0.02), (3000, 61, 0.02), (5, 5, 0.5)])
def test_binomial_tail_is_exact(spark, trials, successes, rate):
    wanted = sum(math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k) for k in range(successes + 1))
    row = spark.range(1).select(binomial_tail(F.lit(trials).cast("long"), F.lit(successes).cast("long"), rate)).first()
    assert row[0] == pytest.approx(wanted)


def test_cutoffs_reject_junk_and_keep_good_text(spark):
    clean = lambda i: " ".join(f"word{(i * 31 + j * j) % 9973}" for j in range(60))
    rows = [(i, clean(i), "en", "clash") for i in range(1500)]
    rows += [(i, clean(i).replace(" ", " ### "), "en", None) for i in range(1500, 1560)]
    rows += [(i, clean(i), None, None) for i in range(1560, 1570)] + [(None, None, None, None), (0, clean(0), "en", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, kept string")
    labels = docs.filter("doc_id < 1560").select("doc_id", (F.col("doc_id") < 1500).cast("int").alias("quality"))
    verdicts = quality_verdicts(docs, labels)
    assert verdicts.count() == len(rows)
    kept = {row.doc_id for row in verdicts.filter("kept").collect()}
    assert not kept & set(range(1500, 1560)) and None not in kept
    assert len(kept & set(range(1500))) >= 1470 and set(range(1560, 1570)) <= kept
    assert quality_verdicts(docs.limit(0), labels).count() == 0
    assert quality_verdicts(docs, labels.limit(0)).filter("kept").count() == len(rows) - 1
