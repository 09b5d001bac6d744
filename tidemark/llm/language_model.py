"""Score texts by a smoothed n-gram model that is held as compact tries, spread over many tasks."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import checkpointed
from tidemark.llm.words import word_hashes

# Word hashes that stand for the beginning and the end of a text.
START, END = np.uint64(0x5BD1E995A7C3F1E1), np.uint64(0xC2B2AE3D27D4EB4F)
CONTEXT_BITS, WORD_BITS = np.uint64(36), np.uint64(28)
LAST_WORD = (np.uint64(1) << WORD_BITS) - np.uint64(1)
ABSENT, STEPS = 0, 28.0
DISCOUNT = 0.75
SMOOTHING = 0.1


def pack_sorted(values: np.ndarray) -> bytes:
    """Elias-Fano code of ascending 64-bit numbers.

    The low bytes are stored as they are, and the high parts as the distances between ones in a bit
    vector, which takes at most two bits each.
    """
    if not len(values):
        return b""
    above = values - values[0]
    low = -(-max(0, int(above[-1]) // len(values)).bit_length() // 8)
    high = (above >> np.uint64(8 * low)).astype(np.int64) if low < 8 else np.zeros(len(values), np.int64)
    ones = np.zeros(int(high[-1]) + len(values), dtype=np.uint8)
    ones[high + np.arange(len(values))] = 1
    lows = above.view(np.uint8).reshape(-1, 8)[:, :low]
    return np.array([len(values), low, values[0]], np.uint64).tobytes() + lows.tobytes() + np.packbits(ones).tobytes()


def unpack_sorted(code: bytes) -> np.ndarray:
    """The numbers of ``pack_sorted``."""
    if not code:
        return np.zeros(0, dtype=np.uint64)
    count, low, first = np.frombuffer(code, np.uint64, 3)
    count, low = int(count), int(low)
    above = np.zeros((count, 8), dtype=np.uint8)
    above[:, :low] = np.frombuffer(code, np.uint8, count * low, 24).reshape(count, low)
    ones = np.flatnonzero(np.unpackbits(np.frombuffer(code, np.uint8, offset=24 + count * low)))
    high = (ones - np.arange(count)).astype(np.uint64)
    return above.view(np.uint64).ravel() + (high << np.uint64(8 * low) if low < 8 else np.uint64(0)) + first


def pack_counts(counts: np.ndarray) -> bytes:
    """Small numbers in few bytes."""
    return zlib.compress(counts.astype(np.uint32).view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def unpack_counts(code: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(code), np.uint8).reshape(4, -1).T.copy().view(np.uint32).ravel()


def pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress the column ``text``, which is sent twice."""
    packer = zstandard.ZstdCompressor(level=3)
    for batch in batches:
        at = batch.schema.get_field_index("text")
        packed = [packer.compress((text or "").encode()) for text in batch.column(at).to_pylist()]
        yield batch.set_column(at, "text", pa.array(packed, pa.binary()))


def unpack_texts(table: pa.Table) -> pa.Array:
    unpacker = zstandard.ZstdDecompressor()
    return pa.array([unpacker.decompress(text) for text in table["text"].to_pylist()], pa.binary())


def quantised(chance: np.ndarray) -> np.ndarray:
    """Chances as codes of one byte, rounded down in equal steps of their logarithm to no less than 10**-9."""
    return np.clip(1 + np.ceil(-np.log10(chance) * STEPS - 1e-6), 1, 255).astype(np.uint8)


CHANCES = np.concatenate([[0.0], 10 ** (-np.arange(255) / STEPS)])


class Trie:
    """Word pairs of a model: contexts, pointers to their following words, and chances in one byte each.

    Contexts, pointers and following words are Elias-Fano coded.  The words of a context are sorted
    and stored relative to it: the number of the context stands in front of each.  What a context leaves
    to other words is what its rounded chances leave, so all chances add up to 1 at most.
    """

    def __init__(self, pairs: np.ndarray, counts: np.ndarray):
        contexts, starts = np.unique(pairs >> WORD_BITS, return_index=True)
        totals, types = np.add.reduceat(counts, starts) if len(starts) else counts, np.diff([*starts, len(pairs)])
        number = np.repeat(np.arange(len(contexts), dtype=np.uint64), types)
        self.contexts, self.pointers = pack_sorted(contexts), pack_sorted(starts.astype(np.uint64))
        self.words = pack_sorted(number << WORD_BITS | pairs & LAST_WORD)
        self.chances = quantised((counts - DISCOUNT) / np.repeat(totals, types))
        given = np.add.reduceat(CHANCES[self.chances], starts) if len(starts) else np.zeros(0)
        self.left_over = quantised(1 - given)

    def find(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each pair the code of its discounted chance, and that of what its context leaves to others."""
        contexts, words = unpack_sorted(self.contexts), unpack_sorted(self.words) & LAST_WORD
        if not len(contexts):
            return np.full(len(pairs), ABSENT, np.uint8), np.full(len(pairs), 1, np.uint8)
        number = np.minimum(np.searchsorted(contexts, pairs >> WORD_BITS), len(contexts) - 1)
        known = contexts[number] == pairs >> WORD_BITS
        limits = np.append(unpack_sorted(self.pointers), np.uint64(len(words))).astype(np.int64)
        place = successors(words, pairs & LAST_WORD, limits[number], limits[number + 1])
        inside = known & (place < limits[number + 1])
        place = np.where(inside, place, 0)
        found = np.where(inside & (words[place] == pairs & LAST_WORD), self.chances[place], ABSENT)
        return found.astype(np.uint8), np.where(known, self.left_over[number], 1).astype(np.uint8)


def successors(values: np.ndarray, wanted: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """For each wanted number the first place from ``low`` to ``high`` whose value is not below it, else ``high``.

    ``values`` ascend within each such range.
    """
    low, high = low.copy(), high.copy()
    left = np.flatnonzero(low < high)
    while len(left):
        middle = (low[left] + high[left]) // 2
        below = values[middle] < wanted[left]
        low[left[below]] = middle[below] + 1
        high[left[~below]] = middle[~below]
        left = left[low[left] < high[left]]
    return low


def token_pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each token's text number, its hash, and the number of the pair it makes with the token before it.

    A text's tokens are its words and one end.
    """
    offsets, words = word_hashes(texts)
    tokens = np.insert(words, offsets[1:], END)
    sizes = np.diff(offsets) + 1
    before = np.concatenate([[START], tokens[:-1]]) if len(tokens) else tokens
    before[np.cumsum(sizes) - sizes] = START
    pairs = before >> (np.uint64(64) - CONTEXT_BITS) << WORD_BITS | tokens >> (np.uint64(64) - WORD_BITS)
    return np.repeat(np.arange(len(sizes)), sizes), tokens, pairs


def by_shard(keys: np.ndarray, bits: int) -> np.ndarray:
    """Where the keys of each shard, told by the first bits, begin and end in the sorted ``keys``."""
    firsts = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
    return np.concatenate([[0], np.searchsorted(keys, firsts), [len(keys)]])


def score_texts(docs: DataFrame, group_size: int = 2000) -> DataFrame:
    """Log probabilities (base 10) of each whole ``text``, from a model of those that are not ``held_out``.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` from single tokens alone, and ``score``.  A pair's chance is its
    discounted share of what follows the token before it, plus what the discount leaves, times the
    token's own chance.

    No task holds the whole model.  Documents are dealt to groups by a hash of their id.  Each group
    sends the different tokens and pairs that it has, with their training counts, to the shards of
    the model.  A shard adds them up, builds its part of the trie, and answers the groups.

    A null text counts as empty: its only token is the end.  Repeated rows are scored, and counted,
    each for itself.  Without training texts, every token is unknown.
    """
    count = docs.count()
    groups, bits = max(1, count // group_size), max(4, (count // group_size).bit_length())
    texts = docs.select("doc_id", "text", "held_out", F.pmod(F.xxhash64("doc_id", F.lit("model")), F.lit(groups)).cast("int").alias("group"))
    texts = texts.mapInArrow(pack_texts, "doc_id bigint, text binary, held_out boolean, group int")

    def ask(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        doc, tokens, pairs = token_pairs(unpack_texts(table))
        train = ~table["held_out"].to_numpy()[doc]
        rows = []
        for level, all_keys in enumerate((tokens, pairs)):
            keys, place = np.unique(all_keys, return_inverse=True)
            counts = np.bincount(place, train, len(keys))
            limits = by_shard(keys, bits)
            for shard, (a, b) in enumerate(zip(limits[:-1], limits[1:], strict=True)):
                if a < b:
                    rows.append((shard, key[0].as_py(), level, pack_sorted(keys[a:b]), pack_counts(counts[a:b])))
        schema = pa.schema([("shard", pa.int32()), ("group", pa.int32()), ("level", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())])
        return pa.table([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)

    def answer(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        groups, level = table["group"].to_pylist(), key[1].as_py()
        asked = [unpack_sorted(x.as_py()) for x in table["keys"]]
        keys, place = np.unique(np.concatenate(asked), return_inverse=True)
        counts = np.bincount(place, np.concatenate([unpack_counts(x.as_py()) for x in table["counts"]]), len(keys))
        if level:
            seen = counts > 0
            found, left_over = Trie(keys[seen], counts[seen]).find(keys)
            replies = [(zlib.compress(found[i].tobytes(), 1), zlib.compress(left_over[i].tobytes(), 1)) for i in np.split(place, np.cumsum([len(x) for x in asked])[:-1])]
        else:
            replies = [(pack_counts(counts[i]), b"") for i in np.split(place, np.cumsum([len(x) for x in asked])[:-1])]
        columns = {
            "group": pa.array(groups, pa.int32()), "shard": pa.array([key[0].as_py()] * len(groups), pa.int32()),
            "level": pa.array([level] * len(groups), pa.int32()), "found": pa.array([x for x, _ in replies], pa.binary()),
            "left_over": pa.array([x for _, x in replies], pa.binary()),
            # totals of the shard stand in its first row
            "tokens": pa.array([int(counts.sum()) * (i == 0) for i in range(len(groups))], pa.int64()),
            "types": pa.array([int((counts > 0).sum()) * (i == 0) for i in range(len(groups))], pa.int64()),
        }
        return pa.table(columns)

    requests = texts.groupBy("group").applyInArrow(ask, "shard int, group int, level int, keys binary, counts binary")
    answers = requests.groupBy("shard", "level").applyInArrow(
        answer, "group int, shard int, level int, found binary, left_over binary, tokens bigint, types bigint"
    )
    answers = checkpointed(answers)
    total = answers.filter("level = 0").agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("types"), F.lit(0))).first()
    train_tokens, types = total

    def score(table: pa.Table, replies: pa.Table) -> pa.Table:
        doc, tokens, pairs = token_pairs(unpack_texts(table))
        replies = replies.sort_by([("level", "ascending"), ("shard", "ascending")])
        level = replies["level"].to_numpy()
        parts = lambda name, n: [x.as_py() for x, y in zip(replies[name], level, strict=True) if y == n]
        codes = lambda name: np.frombuffer(b"".join(map(zlib.decompress, parts(name, 1))), np.uint8)
        counts = np.concatenate([unpack_counts(x) for x in parts("found", 0)])[np.unique(tokens, return_inverse=True)[1]]
        place = np.unique(pairs, return_inverse=True)[1]
        chance = CHANCES[codes("found")[place]]
        left_over = CHANCES[codes("left_over")[place]]
        base = (counts + SMOOTHING) / (train_tokens + SMOOTHING * (types + 1))
        total = lambda values: np.bincount(doc, values, len(table))
        return pa.table({
            "doc_id": table["doc_id"], "held_out": table["held_out"], "n_tokens": total(None).astype(np.int64),
            "n_known": total(counts > 0).astype(np.int64), "train_tokens": np.full(len(table), train_tokens, np.int64),
            "base_score": total(np.log10(base)), "score": total(np.log10(chance + left_over * base)),
        })

    schema = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    return texts.groupBy("group").cogroup(answers.drop("tokens", "types").groupBy("group")).applyInArrow(score, schema)
