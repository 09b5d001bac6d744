"""Token alignment: groups and corpus-wide counts equal those of a plain pass over all pairs of tokens."""

import os
from collections import Counter
from pathlib import Path

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tidemark.llm.alignment import Aligner, align_documents, byte_letters, count_runs, packed

A, B = (str(Path(os.environ["TOKENIZER_DIR"], name)) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
TEXTS = [
    None, "", " ", "Hello, world! It's 12345 o'clock.", "two  spaces   and more ", "line\nbreak\n  indented\r\n\tx", "a\n \n b  \n", "你好 мир café",
    "\U0001f600 emoji  　 x", "odd ▁ mark", "<s> </s> <|endoftext|> <0x41> <unk>", "null\0byte", "the the the cat", "the the the cat",
    "é combining", "a" * 3000, "tidal waves " * 500, "   b \x1c  c\x85  d",
]


def plain(texts):
    """Ids, groups and links of every text, by comparing the ends of all tokens."""
    a, b, letters = Tokenizer.from_file(A), sentencepiece.SentencePieceProcessor(model_file=B), byte_letters()
    a.encode_special_tokens = True
    a_bytes = lambda i: bytes(letters[x] for x in a.id_to_token(i))
    b_bytes = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    for text in texts:
        ids_a, ids_b = a.encode(f" {text}", add_special_tokens=False).ids if text else [], b.encode(text or "")
        spelled = [b"".join(map(a_bytes, ids_a)), b"".join(map(b_bytes, ids_b))]
        if not text or spelled != [f" {text}".encode()] * 2:
            yield [], [], [], []
            continue
        ends = []
        for ids, size in ((ids_a, a_bytes), (ids_b, b_bytes)):
            at, places = 0, {}
            for k, i in enumerate(ids):
                at += len(size(i))
                places[at] = k
            ends.append(places)
        links, groups, last = [], [], (0, 0)
        for at in sorted(ends[0].keys() & ends[1].keys()):
            i, j = ends[0][at], ends[1][at]
            links.append((ids_a[i], ids_b[j]))
            groups.append(",".join(map(str, ids_a[last[0] : i + 1])) + "|" + ",".join(map(str, ids_b[last[1] : j + 1])))
            last = (i + 1, j + 1)
        yield ids_a, ids_b, groups, links


def test_documents_equal_a_plain_pass(spark):
    rows = [(i, text, "x") for i, text in enumerate(TEXTS)] + [(3, "the end", "x"), (None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, groups string").repartition(3)
    wanted = list(plain([text for _, text, _ in rows]))
    counts = Counter(link for *_, links in wanted for link in links)
    best = {b: max(k for (_, other), k in counts.items() if other == b) for _, b in counts}
    expected = sorted(
        (str(i), len(a), len(b), len(groups), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), ";".join(groups))
        for (i, _, _), (a, b, groups, links) in zip(rows, wanted, strict=True)
    )
    for sizes in ({}, {"docs_per_run": 2, "runs_per_merge": 2}):
        assert sorted((str(x[0]), *x[1:]) for x in align_documents(docs, A, B, **sizes).collect()) == expected
    assert align_documents(docs.limit(0), A, B).collect() == []


@pytest.mark.parametrize("limit", [0, 1000])
def test_forgotten_chunks_are_aligned_anew(limit):
    aligner = Aligner(A, B, max_chunks=limit)
    assert [x and x[0] for x in aligner.align_texts(TEXTS)] == [";".join(groups) or None for *_, groups, _ in plain(TEXTS)]


def test_runs_are_merged_in_order():
    assert list(count_runs([packed([1, 5], [2, 1]), packed([], []), packed([1, 2], [1, 1])])) == [(1, 3), (2, 1), (5, 1)]
