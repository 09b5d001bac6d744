"""Toxicity: marginals equal a pass over every word, and held-out documents are told apart."""

import math
import random

import numpy as np
import pytest

from tidemark.llm.toxicity import WORD, Tagger, features, score_toxicity, train_tagger


def every_word(tagger, text):
    """Marginals of all words by summing over every labelling."""
    words = WORD.findall(text.lower())
    e = [tagger.bias + sum(tagger.weights.get(x, 0) for x in features(w)) for w in words]
    total, toxic = 0.0, np.zeros(len(words))
    for code in range(2 ** len(words)):
        labels = [code >> i & 1 for i in range(len(words))]
        score = sum(x for x, y in zip(e, labels, strict=True) if y)
        weight = math.exp(score + sum(tagger.moves[a, b] for a, b in zip(labels, labels[1:], strict=False)))
        total += weight
        toxic += weight * np.array(labels)
    return toxic / total


@pytest.mark.parametrize("text", ["oafish", "a b oafish c d e oafs f", "oafish oafish x", "x y z oafs", "", "p q"])
def test_marginals_equal_the_sum_over_all_labellings(text):
    tagger = Tagger({"oafish": 2.0, "oafs*": 1.0}, -1.5, np.array([[0.5, -0.5], [-0.2, 0.7]]))
    places, got = tagger.marginals(text)
    assert got == pytest.approx([every_word(tagger, text)[i] for i in places])


def test_held_out_documents_are_told_apart(spark):
    # "grumb..." stands for insults; all words are made up for the test
    draw = random.Random(1)
    word = lambda: f"{draw.choice('bcdfgh')}{draw.randrange(4000)}en"
    text = lambda i: " ".join(word() for _ in range(40)) + (f" Grumb{word()}! end" if i % 5 == 0 else "")
    rows = [(i, text(i), "x", 1.0) for i in range(1000)] + [(None, None, None, None), (5, "", "x", 2.0), (6, "İ grumbling" * 3, "x", 2.0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, spans string, score double")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)] + [(None, 1), (7, None)], "doc_id bigint, toxic int")
    tagger = train_tagger(docs, labels)
    scored = score_toxicity(docs, tagger, keep=("doc_id", "text")).collect()
    assert len(scored) == len(rows)
    wrong = 0
    for row in scored:
        if row.text and row.doc_id >= 600:
            wrong += (row.score >= 0.5) != (row.doc_id % 5 == 0)
            assert any(row.text[s.start : s.end].startswith("Grumb") for s in row.spans) == (row.doc_id % 5 == 0)
        elif not row.text:
            assert 0 <= row.score < 0.5 and row.spans == []
    assert wrong <= 8
    same = score_toxicity(docs, train_tagger(docs, labels.limit(0))).select("score").distinct().count()
    assert same == 1 and score_toxicity(docs.limit(0), tagger).count() == 0
