"""Align the tokens of two tokenizers over a corpus, and weigh each link by how often the corpus has it."""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.memo import Memo
from tidemark.session import new_run_dir

PARTS = 16  # parts of the B ids, by their last bits
ID_BITS = 24
CHUNK = re.compile(r" +[^ ]+(?: +\Z)?| +")
# White space that a byte-level tokenizer may join across the place where the next chunk begins.
JOINED = re.compile(r"[^\S ] (?!\S)")
BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")

Chunk = tuple[str, bytes, int, int] | None


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in byte-level vocabularies: printable ones for themselves, then from U+0100 up."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


class Aligner:
    """Links between the tokens of a byte-level tokenizer A and a piece tokenizer B over the same bytes.

    A text is cut before each run of spaces, where tokens of both end, and the results of chunks met
    lately are remembered.  Texts in which A may join white space across a cut are aligned whole.
    """

    _made: dict[tuple[str, str], Aligner] = {}

    def __init__(self, a_json: str, b_model: str, max_chunks: int = 300_000):
        import sentencepiece
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_file(a_json)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=b_model)
        letters = byte_letters()
        tokens = sorted(self.a.get_vocab().items(), key=itemgetter(1))
        self.a_bytes = {i: bytes(letters[x] for x in token if x in letters) for token, i in tokens}
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [self.piece_bytes(i, piece) for i, piece in enumerate(pieces)]
        self.cuts = not any("\u2581" in piece.lstrip("\u2581") for piece in pieces)
        self.known = Memo(self.align_chunks, max_chunks)

    @classmethod
    def shared(cls, a_json: str, b_model: str) -> Aligner:
        """The aligner of this Python process, so that later tasks find the chunks of earlier ones."""
        if (a_json, b_model) not in cls._made:
            cls._made[a_json, b_model] = cls(a_json, b_model)
        return cls._made[a_json, b_model]

    def piece_bytes(self, i: int, piece: str) -> bytes:
        return bytes([int(BYTE_PIECE.fullmatch(piece)[1], 16)]) if self.b.is_byte(i) else piece.replace("\u2581", " ").encode()

    def align_chunks(self, chunks: list[str]) -> Iterator[Chunk]:
        """For each chunk, which begins with a space: its groups, links, and numbers of A and B tokens.

        A chunk whose tokens don't spell it has None.
        """
        for at in range(0, len(chunks), 10_000):
            some = chunks[at : at + 10_000]
            of_a = self.a.encode_batch_fast(some, add_special_tokens=False)
            of_b = self.b.encode([chunk[1:] for chunk in some], num_threads=1)  # B puts a space in front itself
            for chunk, a, b in zip(some, of_a, of_b, strict=True):
                yield self.align(chunk.encode(), a.ids, b)

    def align(self, text: bytes, a: list[int], b: list[int]) -> Chunk:
        a_bytes, b_bytes = [self.a_bytes[i] for i in a], [self.b_bytes[i] for i in b]
        if b"".join(a_bytes) != text or b"".join(b_bytes) != text:
            return None
        groups, links = [], []
        i = j = first_a = first_b = end_a = end_b = 0
        while i < len(a):
            if end_a <= end_b:
                end_a += len(a_bytes[i])
                i += 1
            while end_b < end_a:
                end_b += len(b_bytes[j])
                j += 1
            if end_a == end_b:
                groups.append(f"{','.join(map(str, a[first_a:i]))}|{','.join(map(str, b[first_b:j]))}")
                links.append((b[j - 1] % PARTS) << 2 * ID_BITS | b[j - 1] << ID_BITS | a[i - 1])
                first_a, first_b = i, j
        return ";".join(groups), np.array(links, dtype=np.int64).tobytes(), len(a), len(b)

    def align_texts(self, texts: list[str | None]) -> Iterator[Chunk]:
        """The same for whole texts with a space in front; None too for a null or empty text."""
        split = [
            [] if not text else CHUNK.findall(f" {text}") if self.cuts and not JOINED.search(text) else [f" {text}"] for text in texts
        ]
        known = self.known.look_up(set().union(*split))
        for chunks in split:
            found = [known[chunk] for chunk in chunks]
            if not found or None in found:
                yield None
            else:
                groups, links, a, b = zip(*found, strict=True)
                yield ";".join(groups), b"".join(links), sum(a), sum(b)


def packed(*columns: np.ndarray) -> bytes:
    return zstandard.compress(b"".join(np.ascontiguousarray(x, dtype="<i8").tobytes() for x in columns), 3)


def unpacked(run: bytes, columns: int) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(run), "<i8").reshape(columns, -1)


def count_runs(runs: Iterable[bytes]) -> Iterator[tuple[int, int]]:
    """Each pair and its count over all sorted ``runs``, merged by a heap; pairs come in ascending order."""

    def read(run: bytes) -> Iterator[tuple[int, int]]:
        pairs, times = unpacked(run, 2)
        for at in range(0, len(pairs), 1000):
            yield from zip(pairs[at : at + 1000].tolist(), times[at : at + 1000].tolist(), strict=True)

    for pair, found in groupby(heapq.merge(*map(read, runs)), key=itemgetter(0)):
        yield pair, sum(times for _, times in found)


RUNS = """ids array<bigint>, n_a array<bigint>, n_b array<bigint>, n_groups array<bigint>, groups array<string>,
runs array<binary>, records binary"""
LINKS = """doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups string"""


def write_runs(aligner: Aligner, batch: pa.RecordBatch, keep_groups: Callable[[str], str]) -> pa.RecordBatch:
    """One row for all documents of ``batch``: their own columns, and their links as sorted runs.

    A link is a pair of ids, ordered by part, B id and A id.  ``runs`` has one run of pairs and
    their counts for each part.  ``records`` says which documents have each pair, and how often.
    """
    found = [x or ("", b"", 0, 0) for x in aligner.align_texts(batch.column(1).to_pylist())]
    sizes = [len(links) // 8 for _, links, _, _ in found]
    links = np.frombuffer(b"".join(links for _, links, _, _ in found), np.int64)
    pairs, place, times = np.unique(links, return_inverse=True, return_counts=True)
    records, repeats = np.unique(place * len(found) + np.repeat(np.arange(len(found)), sizes), return_counts=True)
    limits = np.searchsorted(pairs, np.arange(PARTS + 1) << 2 * ID_BITS).tolist()
    runs = [packed(pairs[a:b], times[a:b]) for a, b in zip(limits, limits[1:], strict=False)]
    numbers = [[a for _, _, a, _ in found], [b for _, _, _, b in found], sizes]
    groups = [keep_groups(text) if text else "" for text, _, _, _ in found]
    row = [batch.column(0).to_pylist(), *numbers, groups, runs, packed(records, repeats)]
    types = [*[pa.list_(pa.int64())] * 4, pa.list_(pa.string()), pa.list_(pa.binary()), pa.binary()]
    names = ["ids", "n_a", "n_b", "n_groups", "groups", "runs", "records"]
    return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types, strict=True)], names=names)


def align_documents(
    docs: DataFrame, a_json: str, b_model: str, keep_groups: Callable[[str], str] = str, docs_per_run: int = 2000, runs_per_merge: int = 256
) -> DataFrame:
    """Align the tokens of two tokenizers on each whole text of ``docs`` (``doc_id``, ``text``).

    Places where tokens of both end cut a text into ``groups``, written ``a1,a2|b1;a3|b2,b3``.  The last
    tokens of a group are linked, and a link counts as often as the corpus has its pair of ids:
    ``count_sum`` adds this up, and ``n_best`` are the links whose count is the highest of their B id.
    ``keep_groups`` may shorten the text of the groups, for example to a checksum.

    Tasks write sorted, compressed runs of their pairs, split by B id, to the shared folder.  Runs
    are merged in lots of about ``runs_per_merge`` and the lots added up, so no id is too frequent for a
    task.  Of two linked tokens one ends with the other, so the pairs are at most as many as the
    bytes of both vocabularies: their counts fit in memory whatever the corpus.

    Texts that are null, empty, or not spelled exactly by the tokens of both have no tokens: zeros and
    no groups.  Repeated rows count each for itself; other columns are ignored.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "alignment")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner.shared(a_json, b_model)
        for batch in batches:
            for at in range(0, batch.num_rows, docs_per_run):
                yield write_runs(aligner, batch.slice(at, docs_per_run), keep_groups)

    docs.select("doc_id", "text").mapInArrow(write, RUNS).write.parquet(folder)
    written = spark.read.parquet(folder)

    def merge(table: pa.Table) -> pa.Table:
        counted = list(count_runs(table["run"].to_pylist()))
        return pa.table([pa.array(x, pa.int64()) for x in zip(*counted, strict=True)] or [[], []], schema=counts_schema)

    counts_schema = pa.schema([("pair", pa.int64()), ("times", pa.int64())])
    lots = max(1, -(-written.count() // runs_per_merge))
    lot = F.pmod(F.xxhash64("records"), F.lit(lots)).alias("lot")
    runs = written.select(lot, F.posexplode("runs").alias("part", "run")).groupBy("part", "lot")
    counts = runs.applyInArrow(merge, "pair bigint, times bigint").groupBy("pair").agg(F.sum("times").alias("times"))
    table = counts.toArrow().sort_by("pair")  # bounded by the vocabularies
    pairs, times = table["pair"].to_numpy(), table["times"].to_numpy()
    firsts = np.flatnonzero(np.diff(pairs >> ID_BITS, prepend=-1))
    most = np.repeat(np.maximum.reduceat(times, firsts) if len(times) else times, np.diff(firsts, append=len(pairs)))
    shared = spark.sparkContext.broadcast((pairs, times, times == most))

    def give_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, times, best = shared.value
        for batch in batches:
            for row in batch.to_pylist():
                own = np.concatenate([unpacked(run, 2)[0] for run in row["runs"]])
                at = np.searchsorted(pairs, own)
                records, repeats = unpacked(row["records"], 2)
                place, doc = np.divmod(records, len(row["ids"]))
                sums, bests = np.zeros((2, len(row["ids"])), dtype=np.int64)
                np.add.at(sums, doc, repeats * times[at[place]])
                np.add.at(bests, doc, repeats * best[at[place]])
                columns = [row["ids"], row["n_a"], row["n_b"], row["n_groups"], row["n_groups"], bests, sums]
                names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
                yield pa.RecordBatch.from_arrays([*[pa.array(x, pa.int64()) for x in columns], pa.array(row["groups"], pa.string())], names=names)

    return written.mapInArrow(give_back, LINKS)
