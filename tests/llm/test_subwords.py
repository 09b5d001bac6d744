"""Quality classifier: the table's rows are those of all words and strings, and held-out texts are told apart."""

import random

import numpy as np
import pyarrow as pa

from tidemark.llm import subwords
from tidemark.llm.subwords import AGAIN, score_quality, text_rows, train_classifier


def rows(text):
    return sorted(np.concatenate([*next(text_rows(pa.array([text], pa.string()))), np.zeros(0, np.uint64)]).tolist())


def test_rows_of_a_text_do_not_depend_on_blocks_or_white_space(monkeypatch):
    text = "Some words, some  more words words\nand é ß at the end"
    one = {x for word in text.split() for x in rows(word)}
    assert one | {AGAIN} == set(rows(text)) and rows(text).count(AGAIN) == 1
    assert len(rows("ab")) == 1 + 2 + 1  # the word; " ab" and "ab "; " ab "
    assert rows(None) == rows("") == rows(" \n") == []
    whole = rows(text)
    monkeypatch.setattr(subwords, "BLOCK", 7)
    assert rows(text) == whole


def test_held_out_texts_are_told_apart(spark):
    # bad texts shout or say every word again; all words are made up for the test
    draw = random.Random(2)
    word = lambda: "".join(draw.choice(["ka", "lo", "mi", "re", "tu", "s"]) for _ in range(draw.randint(1, 4)))

    def text(i):
        words = [word() for _ in range(60)]
        return " ".join([words, [f"{x.upper()}!!" for x in words], [x for x in words for _ in range(3)], words][i % 4])

    good = lambda i: int(i % 4 in (0, 3))
    odd = [(None, None, 0.5), (5001, "", 0.5), (5002, None, 0.5), (5003, "re " * 200_000, 0.5), (5003, "re " * 200_000, 0.5)]
    docs = spark.createDataFrame([(i, text(i), 0.5) for i in range(800)] + odd, "doc_id bigint, text string, score double")
    labels = spark.createDataFrame([(i, good(i)) for i in range(400)] + [(None, 1), (7, None), (5002, 1)], "doc_id bigint, label int")
    found = score_quality(docs, train_classifier(docs, labels), keep=("doc_id", "text")).collect()
    assert len(found) == 805 and all(0 <= x.score <= 1 for x in found)
    wrong = [x.doc_id for x in found if x.doc_id is not None and 400 <= x.doc_id < 800 and (x.score >= 0.5) != good(x.doc_id)]
    assert len(wrong) <= 4
    assert all(x.score < 0.5 for x in found if x.doc_id == 5003)
    untrained = train_classifier(docs, labels.limit(0))
    assert {x.score for x in score_quality(docs, untrained).collect()} == {0.5}
    assert score_quality(docs.limit(0), untrained).collect() == []
