"""Fingerprints: edited texts stay like their originals, other texts do not."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tidemark.llm.fingerprints import edit_likeness, id_range, likeness, signatures, with_next


def test_edits_and_neighbours(spark):
    draw = random.Random(2)
    word = lambda: draw.choice(["the", "of", "and", "to", "in"]) if draw.random() < 0.4 else f"word{draw.randrange(10**6)}"
    texts = {i: " ".join(word() for _ in range(200)) for i in range(0, 5000, 2)}
    texts |= {1: None, 3: "", 5: "a", 7: "the of", 4999: "é" * 7, 4998: texts[4996], 9: "To " * 5000}
    rows = [(i, text, "x") for i, text in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, next string")
    got = {x.doc_id: x for x in edit_likeness(docs).collect()}
    order = sorted(texts, reverse=True)
    assert len(got) == len(rows)
    for i, after in zip(order, order[1:] + order[:1], strict=True):
        text, other = texts[i] or "", texts[after] or ""
        half = len(text) // 2
        assert got[i].n_chars == len(text) and got[i].edited == text[: len(text) - half] + other[:half]
        assert (got[i].fingerprint == got[i].edited_fingerprint) or text != got[i].edited
        if len(text) > 1000 and len(other) > 1000 and i not in (4998, 9):
            assert 0.1 < got[i].near_edited < 0.6 and got[i].near_next < 0.05
    assert got[4998].near_next == 1 and got[4998].fingerprint == got[4996].fingerprint
    assert hashlib.sha256(got[1].edited.encode()).hexdigest().startswith("e3b0c442")
    odd = spark.createDataFrame([(None, "a b", "x"), (None, None, "x"), (4, "word", "x"), (4, "word", "x")], docs.schema)
    assert edit_likeness(odd).count() == 4 and edit_likeness(docs.limit(0)).count() == 0


@pytest.mark.parametrize("ids", [
    [draw.randrange(-(2**63), 2**63) for draw in [random.Random(3)] for _ in range(3000)], [*range(3000), 2**63 - 1], [-(2**63), 2**63 - 1], [7],
])
def test_neighbours_of_ids_anywhere(spark, ids):
    docs = spark.createDataFrame([(i, str(i)) for i in ids], "doc_id bigint, text string")
    order = sorted(ids, reverse=True)
    assert {x.doc_id: int(x.next.text) for x in with_next(docs, ("text",), 20).collect()} == dict(zip(order, order[1:] + order[:1], strict=True))
    sizes = [x["count"] for x in docs.groupBy(id_range(docs, 20)).count().collect()]
    assert max(sizes) <= 80


def test_texts_without_common_words_differ_after_their_beginning(spark):
    start = "alpha bravo charlie delta foxtrot "
    texts = [(start + " ".join(f"{kind}{i}" for i in range(1000, 1100)),) for kind in ("item", "part")]
    one, other = (set(x[0]) for x in spark.createDataFrame(texts, "text string").select(signatures(F.col("text"))).collect())
    assert min(len(one), len(other)) > 10 and len(one & other) < 5


def test_likeness_stops_at_its_bound(spark):
    sets = spark.createDataFrame([([1, 2, 3], [2, 3, 4]), ([1], [1, 2, 3, 4])], "a array<int>, b array<int>")
    found = sets.select(likeness(F.col("a"), F.col("b")), likeness(F.col("a"), F.col("b"), 0.5)).collect()
    assert [tuple(x) for x in found] == [(0.5, 0.5), (0.25, 0.0)]
