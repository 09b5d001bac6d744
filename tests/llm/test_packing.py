"""Packing: every token lies in exactly one piece, sequences have no gaps, and hardly any padding."""

import os
from array import array
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from tidemark.llm.packing import WordEncoder, first_fit_decreasing, pack_documents, pack_group
from tidemark.llm.queries import word_tokenizer

TEXTS = [
    None, "", "  \t", "It's a Test, isn't it? Café café x y", "one two " * 5000, "a b c", "a b c",
    "<|endoftext|> inside<|endoftext|>text 123", "你好 \U0001f600!\x1cz İSTANBUL ΟΣ", "\x01 a\x01b !a! !",
    "Été, naïve-co_op №5 x²y ½ 3.14 ٣٤ ſt ŉa Дом(дом) e\u0301té, 'it's' <|startoftext|>a, ǅ ΣΑΣ, K Å",
]


def test_first_fit_decreasing_uses_the_first_bin_with_room():
    assert first_fit_decreasing([6, 5, 4, 3, 2], 10) == [[0, 2], [1, 3, 4]]


@pytest.mark.parametrize("lengths", [[], [1], [4096], [1] * 50, [4097, 9000, 3, 700, 700, 4095], [5, 3000, 3000, 3000]])
def test_group_covers_every_token_once_without_padding(lengths):
    seen = defaultdict(list)
    for sequence in pack_group(lengths, 4096):
        size = sum(length for _, _, length in sequence)
        assert size <= 4096 and size & (size - 1) == 0
        for doc, start, length in sequence:
            seen[doc].extend(range(start, start + length))
    assert {doc: sorted(at) for doc, at in seen.items()} == {doc: list(range(n)) for doc, n in enumerate(lengths)}


def test_word_encoder_equals_the_tokenizer_on_whole_texts():
    tokenizer = Tokenizer.from_str(word_tokenizer())
    for limit in (0, 1000):
        got = WordEncoder(word_tokenizer(), max_words=limit).encode(TEXTS)
        assert [list(array("I", x)) for x in got] == [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def test_word_encoder_encodes_a_word_once_whatever_signs_it_has():
    encoder = WordEncoder(word_tokenizer())
    encoder.encode(["word, Word. (word) été, <word"])
    assert set(encoder.known.recent) == {"word", ",", ".", "(", ")", "été", "<word"}
    assert encoder.encode([]) == [] and encoder.encode([None, ""]) == [b"", b""]


def test_round_trip_of_odd_rows(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(5, "a b c", "x"), (None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, length string")
    pieces = pack_documents(docs, word_tokenizer(), group_size=4).collect()
    tokenizer = Tokenizer.from_str(word_tokenizer())
    wanted = sorted((str(i), tokenizer.encode(t or "", add_special_tokens=False).ids + [2]) for i, t, _ in rows)
    whole, sequences = defaultdict(dict), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length
        sequences[p.sequence_id].append((p.offset, p.length))
        if p.doc_id != 5:
            whole[str(p.doc_id)][p.start] = list(array("I", p.ids))
    assert sorted((i, sum((x[s] for s in sorted(x)), [])) for i, x in whole.items()) == [x for x in wanted if x[0] != "5"]
    assert sum(p.length for p in pieces if p.doc_id == 5) == 2 * len(next(ids for i, ids in wanted if i == "5"))
    for placed in sequences.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
    assert pack_documents(docs.limit(0), word_tokenizer()).count() == 0


def test_queries_read_tokenizers_from_the_named_folder(tmp_path):
    (tmp_path / "word_bpe_49k.json").write_text("{}")
    assert word_tokenizer(str(tmp_path)) == "{}"
    assert word_tokenizer() == word_tokenizer(os.environ["TOKENIZER_DIR"])
