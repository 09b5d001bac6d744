"""Pack tokenized documents into fixed-length training sequences."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.memo import Memo

PIECES = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"

# Printable ASCII but the apostrophe, and Latin, Greek and Cyrillic letters; and the runs they form in words.
COMMON = [x for x in range(0x21, 0x460) if x != ord("'") and (x < 0x7F or chr(x).isalpha())]
RUNS = re.compile(r"[^\W\d_]+|\d|(?:[^\w\n]|_)+")


class WordEncoder:
    """Token ids of whole texts, put together from the ids of their white-space separated words.

    It holds for tokenizers that never join characters across white space.  Most of them also cut a
    word where letters, digits and other signs meet, and encode each run by itself.  If this one does,
    words are put together from runs, so the ids of ``word`` serve for ``word,`` and ``(word)``, and runs skip
    the steps before BPE: what these make of each character is known.

    The ids of about ``max_words`` runs met lately are remembered; others are encoded anew, many in one call.
    """

    _made: dict[int, WordEncoder] = {}

    def __init__(self, tokenizer_json: str, max_words: int = 600_000):
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.bare = Tokenizer.from_str(tokenizer_json), Tokenizer.from_str(tokenizer_json)
        self.shapes = self.character_shapes()
        self.bare.normalizer, self.bare.pre_tokenizer = None, pre_tokenizers.WhitespaceSplit()
        self.lowers = self.shapes.get(ord("A")) == "a"
        simple = re.escape("".join(map(chr, self.shapes)))
        self.simple = re.compile(f"[{simple}]+" if simple else "(?!)")
        # Cuts lines of one word each into runs; words with other characters stay whole.
        self.cut = re.compile(rf"^[{simple}]*+[^{simple}\n][^\n]*|\n|{RUNS.pattern}" if simple else r"[^\n]+|\n", re.MULTILINE)
        self.known = Memo(self.encode_runs, max_words)

    @classmethod
    def shared(cls, tokenizer_json: str) -> WordEncoder:
        """The encoder of this Python process, so that later tasks find the words of earlier ones."""
        key = hash(tokenizer_json)
        if key not in cls._made:
            cls._made[key] = cls(tokenizer_json)
        return cls._made[key]

    def split(self, text: str) -> list[str]:
        """The parts that the tokenizer encodes one by one, in the form that BPE gets."""
        normal = self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text
        return [part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)] if self.tokenizer.pre_tokenizer else [normal]

    def character_shapes(self) -> dict[int, str]:
        """The form that BPE gets of each character of common words; none if the tokenizer doesn't cut words into ``RUNS``.

        The apostrophe is left out, as tokenizers cut ``it's`` in ways of their own, and so are
        characters that special tokens begin with.
        """
        special = {token.content[:1] for token in self.tokenizer.get_added_tokens_decoder().values()}
        shapes = {x: self.split(chr(x)) for x in COMMON if chr(x) not in special}
        shapes = {x: parts[0] for x, parts in shapes.items() if len(parts) == 1}
        letters, others = ([chr(x) for x in shapes if chr(x).isalpha() == wanted] for wanted in (True, False))
        sample = "".join([*letters, *others, *(f"{a}{b}{a}{a}" for a in letters[::9] for b in others), *(a + b for a in others for b in others)])
        return shapes if self.split(sample) == [run.translate(shapes) for run in RUNS.findall(sample)] else {}

    def encode_runs(self, runs: list[str]) -> list[bytes]:
        """The ids of each run, or of each word that is not cut into runs."""
        found: dict[str, bytes] = {}
        simple = [run for run in runs if self.simple.fullmatch(run)]
        other = [run for run in runs if not self.simple.fullmatch(run)]
        for tokenizer, mark, shapes, chosen in ((self.bare, "!", self.shapes, simple), (self.tokenizer, "\x01", {}, other)):
            end = tokenizer.encode(mark, add_special_tokens=False).ids
            joined = [run for run in chosen if len(end) == 1 and mark not in run]
            for at in range(0, len(joined), 1000):
                some = joined[at : at + 1000]
                text = f" {mark} ".join(some).translate(shapes)
                ids = np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")
                ends = [*(4 * np.flatnonzero(ids == end[0])).tolist(), 4 * len(ids)]
                data = ids.tobytes()
                found.update((run, data[a:b]) for run, a, b in zip(some, [0, *(x + 4 for x in ends)], ends, strict=False))
            for run in chosen:
                if run not in found:
                    ids = tokenizer.encode(run.translate(shapes), add_special_tokens=False).ids
                    found[run] = np.array(ids, dtype="<u4").tobytes()
        return [found[run] for run in runs]

    def encode_words(self, words: list[str]) -> pa.Array:
        """The ids of each word as little-endian 32-bit numbers."""
        runs = pa.array(self.cut.findall("\n".join([*words, ""])), pa.large_string()).dictionary_encode()
        different = runs.dictionary.to_numpy(zero_copy_only=False)
        known = self.known.look_up(different[different != "\n"].tolist())
        ids = pa.array([b"" if run == "\n" else known[run] for run in different.tolist()], pa.large_binary())
        _, ends, data = ids.take(runs.indices).buffers()
        last = np.flatnonzero((different == "\n")[runs.indices.to_numpy()])
        ends = np.frombuffer(ends, np.int64)[np.concatenate([[0], last + 1])]
        return pa.Array.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(ends), data])

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers; a null text has none."""
        whole = pa.array(texts, pa.large_string()).fill_null("")
        split = pc.ascii_split_whitespace(pc.ascii_lower(whole) if self.lowers else whole)
        words = split.flatten().dictionary_encode()
        _, ends, ids = self.encode_words(words.dictionary.to_numpy(zero_copy_only=False).tolist()).take(words.indices).buffers()
        ends = np.frombuffer(ends, np.int64)[split.offsets.to_numpy()].tolist()
        return [ids[a:b].to_pybytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]


class TournamentTree:
    """Free room of bins in a binary tree of maxima; finds the first bin with enough room in log time."""

    def __init__(self, bins: int, capacity: int):
        self.leaves = 1 << max(bins - 1, 0).bit_length()
        self.room = [capacity] * (2 * self.leaves)

    def place(self, size: int) -> int:
        """Put an item in the first bin that has room for it."""
        room, node = self.room, 1
        while node < self.leaves:
            node *= 2
            if room[node] < size:
                node += 1
        place = node - self.leaves
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
        return place


def first_fit_decreasing(sizes: list[int], capacity: int) -> list[list[int]]:
    """Bins of item numbers; ``sizes`` are in descending order and none is above ``capacity``."""
    tree, bins = TournamentTree(len(sizes), capacity), []
    for item, size in enumerate(sizes):
        place = tree.place(size)
        if place == len(bins):
            bins.append([])
        bins[place].append(item)
    return bins


def pack_group(lengths: list[int], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of ``(document number, start, length)`` that cover every token once, without padding.

    Whole sequences are cut off long documents first.  The rests are packed by first-fit decreasing.
    Then the emptiest bins are cut up to fill the gaps of the fullest, and what the last bin holds
    is cut into sequences whose lengths are powers of two.
    """
    full = [[(doc, at, capacity)] for doc, n in enumerate(lengths) for at in range(0, n - capacity + 1, capacity)]
    rests = sorted(((n % capacity, doc) for doc, n in enumerate(lengths) if n % capacity), key=lambda x: (-x[0], x[1]))
    bins = [
        [(rests[i][1], lengths[rests[i][1]] - rests[i][0], rests[i][0]) for i in items]
        for items in first_fit_decreasing([size for size, _ in rests], capacity)
    ]
    held = lambda pieces: sum(length for _, _, length in pieces)
    bins.sort(key=held, reverse=True)
    first, last = 0, len(bins) - 1
    while first < last:
        gap = capacity - held(bins[first])
        while gap and first < last:
            doc, start, length = bins[last].pop()
            moved = min(gap, length)
            bins[first].append((doc, start + length - moved, moved))
            gap -= moved
            if moved < length:
                bins[last].append((doc, start, length - moved))
            elif not bins[last]:
                last -= 1
        first += 1
    if not bins:
        return full
    packed, rest = bins[:last], bins[last]
    left = held(rest)
    while left:
        size = 1 << (left.bit_length() - 1)
        left -= size
        packed.append([])
        while size:
            doc, start, length = rest.pop(0)
            taken = min(size, length)
            packed[-1].append((doc, start, taken))
            size -= taken
            if taken < length:
                rest.insert(0, (doc, start + taken, length - taken))
    return full + packed


def pack_documents(
    docs: DataFrame, tokenizer_json: str, end_id: int = 2, sequence_length: int = 4096, group_size: int = 1000
) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``) and pack all tokens into training sequences.

    Each document ends with ``end_id``.  Documents are dealt by a hash of their id to random groups
    of about ``group_size``, and each group is packed by itself, so no task grows with the corpus
    and a rerun packs alike.  Returns one row per piece: ``start`` and ``length`` in its document's
    ``doc_tokens`` ids, the ``ids`` as little-endian 32-bit numbers, and the place of the piece,
    ``offset`` in ``sequence_id``.  A sequence has ``sequence_length`` tokens or a smaller power of two.

    A null text counts as empty: its document is the end id alone.  Repeated rows are packed each
    for itself, rows without a ``doc_id`` too.  Other columns are ignored; no rows give no pieces.
    """
    groups = max(1, -(-docs.count() // group_size))

    def pack(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        end = array("I", [end_id]).tobytes()
        ids = [x + end for x in WordEncoder.shared(tokenizer_json).encode(table["text"].to_pylist())]
        rows = list(zip(table["doc_id"].to_pylist(), ids, strict=True))
        rows.sort(key=lambda row: (row[0] is None, row[0] or 0, row[1]))
        pieces = [
            (rows[doc][0], start, length, rows[doc][1][4 * start : 4 * (start + length)], len(rows[doc][1]) // 4, number, offset)
            for number, sequence in enumerate(pack_group([len(x) // 4 for _, x in rows], sequence_length), key[0].as_py() << 32)
            for (doc, start, length), offset in zip(sequence, offsets(sequence), strict=True)
        ]
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        types = [pa.binary() if name == "ids" else pa.int64() for name in names]
        return pa.table([pa.array(x, t) for x, t in zip(zip(*pieces, strict=True), types, strict=True)], names)

    group = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("packing")), F.lit(groups))
    return docs.select("doc_id", "text", group.alias("group")).groupBy("group").applyInArrow(pack, PIECES)


def offsets(sequence: list[tuple[int, int, int]]) -> Iterator[int]:
    """Where each piece begins in its sequence."""
    at = 0
    for _, _, length in sequence:
        yield at
        at += length
