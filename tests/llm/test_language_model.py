"""Language model: base scores equal a plain recount, chances add up, and the model beats the base."""

import math
import random
import re
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tidemark.llm.language_model import CHANCES, Trie, pack_sorted, score_texts, unpack_sorted

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 50), max_size=60))
def test_sorted_numbers_come_back(values):
    values = np.array(sorted(values), dtype=np.uint64)
    assert (unpack_sorted(pack_sorted(values)) == values).all()


def test_chances_of_a_context_add_up():
    pairs = np.array([5 << 28 | w for w in (1, 2, 9)] + [7 << 28 | 2], dtype=np.uint64)
    trie = Trie(pairs, np.array([5.0, 2.0, 1.0, 3.0]))
    found, left = trie.find(pairs)
    assert abs(CHANCES[found][:3].sum() + CHANCES[left][0] - 1) < 0.03
    assert CHANCES[found][:3].sum() + CHANCES[left][0] <= 1
    assert [x.tolist() for x in trie.find(np.array([5 << 28 | 3, 6 << 28 | 2], dtype=np.uint64))] == [[0, 0], [left[0], 1]]


@given(st.dictionaries(st.tuples(st.integers(0, 5), st.integers(0, 9)), st.integers(1, 1000), max_size=30))
def test_lookups_equal_a_plain_table(counts):
    """Codes are looked up only among the words of their context, and no context gives more than 1 in all."""
    pairs = sorted(counts)
    key = lambda pairs: np.array([c << 28 | w for c, w in pairs], dtype=np.uint64)
    trie = Trie(key(pairs), np.array([float(counts[x]) for x in pairs]))
    asked = [(c, w) for c in range(7) for w in range(11)]
    found, left = trie.find(key(asked))
    for context in range(7):
        total = sum(n for (c, _), n in counts.items() if c == context)
        chances = {w: CHANCES[code] for (c, w), code in zip(asked, found, strict=True) if c == context}
        for word, chance in chances.items():
            exact = (counts[context, word] - 0.75) / total if (context, word) in counts else 0
            assert exact / 1.09 <= chance <= exact * 1.0001
        assert sum(chances.values()) + CHANCES[left[asked.index((context, 0))]] <= 1.0001


def test_scores_equal_a_recount(spark):
    draw = random.Random(4)
    follow = {w: draw.sample(range(300), 3) for w in range(300)}

    def text():
        words = [draw.randrange(300)]
        while len(words) < 60:
            words.append(draw.choice(follow[words[-1]]))
        return " ".join(f"W{w}" for w in words)

    rows = [(i, text(), i % 10 == 0, 0.0) for i in range(400)]
    rows += [(500, None, False, None), (501, "", True, None), (502, "never\tseen w1", True, None), (None, "w1", False, None), (500, None, False, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, held_out boolean, score double")
    got = score_texts(docs, group_size=50).collect()
    tokens = lambda text: [*WORD.findall((text or "").lower()), None]
    known = Counter(token for _, text, held_out, _ in rows if not held_out for token in tokens(text))
    size = sum(known.values())
    base = lambda text: sum(math.log10((known[t] + 0.1) / (size + 0.1 * (len(known) + 1))) for t in tokens(text))
    wanted = sorted((str(i), h, len(tokens(t)), sum(known[x] > 0 for x in tokens(t)), size, round(base(t), 6)) for i, t, h, _ in rows)
    assert sorted((str(x.doc_id), *x[1:5], round(x.base_score, 6)) for x in got) == wanted
    held_out = [x for x in got if x.held_out and x.n_tokens > 50]
    assert sum(x.score for x in held_out) > 0.5 * sum(x.base_score for x in held_out) and all(x.score < 0 for x in got)
    assert score_texts(docs.limit(0)).count() == 0
