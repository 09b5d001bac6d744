"""Word hashes: equal words, and only they, have equal hashes, whatever stands around them."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.llm import words
from tidemark.llm.words import shingle_sets, word_hashes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SMALL = {code: code + 32 for code in range(65, 91)}
texts = st.lists(st.none() | st.text(alphabet="aAbB \t\n\x0b\x1cé Ü.", max_size=40), max_size=12)


@settings(max_examples=200, deadline=None)
@given(texts, st.sampled_from([4, 1 << 18]))
def test_hashes_tell_words_apart(texts, block):
    words.BLOCK, kept = block, words.BLOCK
    try:
        offsets, hashes = word_hashes(pa.array(["skip me", *texts], pa.string())[1:])
    finally:
        words.BLOCK = kept
    wanted = [WORD.findall((text or "").translate(SMALL)) for text in texts]
    assert [end - start for start, end in zip(offsets, offsets[1:], strict=False)] == list(map(len, wanted))
    pairs = set(zip(hashes.tolist(), [word for text in wanted for word in text], strict=True))
    assert len(pairs) == len({h for h, _ in pairs}) == len({w for _, w in pairs})


def test_shingles_count_different_windows():
    sets = shingle_sets(pa.array(["a b c d e f", "A b\nc d E", "a b", "b a", None, "x x x x x x x", "a b c d"]))
    assert [len(x) for x in sets] == [2, 1, 1, 1, 0, 1, 1]
    assert sets[1][0] in sets[0] and sets[2][0] != sets[3][0]
