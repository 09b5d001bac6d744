"""Tell good texts from bad ones by learned vectors of words and parts of words."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.llm.words import BLOCK, FACTOR, PARTS, SPACE, powers, word_hashes

BITS = 17
SIZES = range(3, 6)
AGAIN = 0
LEAST = 100  # a text with fewer words and strings is averaged as if the others had zero vectors
# Each byte's part in the hash of a string, unlike in that of a word with capital letters as they are.
LETTERS = PARTS[::-1] ^ np.arange(256, dtype=np.uint64)
LETTERS[SPACE] = LETTERS[0x20]


def rows_of(text: bytes, words: np.ndarray) -> Iterator[np.ndarray]:
    """Rows of the vector table for a text's ``words`` (their hashes) and its strings of three to five bytes.

    A string lies in one word and may take in the white space on either side, which marks where the
    word begins or ends.  A word that repeats the one before it also counts as a word ``AGAIN``.
    Long texts come in several parts.
    """
    shift = np.uint64(64 - BITS)
    for at in range(0, len(words), BLOCK):
        part = words[max(at - 1, 0) : at + BLOCK]
        yield (words[at : at + BLOCK] * np.uint64(FACTOR)) >> shift
        yield np.full(np.count_nonzero(part[1:] == part[:-1]), AGAIN, dtype=np.uint64)
    padded = np.frombuffer(b" " + text + b" ", np.uint8)
    factors = powers(FACTOR, SIZES[-1])
    for at in range(0, len(padded), BLOCK):
        data = padded[at : at + BLOCK + SIZES[-1] - 1]
        letters, inner = LETTERS[data], ~SPACE[data]
        for size in SIZES:
            count = min(BLOCK, len(data) - size + 1)
            if count <= 0:
                continue
            strings, whole = letters[:count].copy(), inner[1 : count + 1]
            for k in range(1, size):
                strings += letters[k : k + count] * factors[k]
                if 1 < k < size - 1:
                    whole = whole & inner[k : k + count]
            yield (strings[whole] * np.uint64(FACTOR ^ size << 8)) >> shift


def text_rows(texts: pa.Array) -> Iterator[Iterator[np.ndarray]]:
    """``rows_of`` each text; a null text counts as empty."""
    offsets, words = word_hashes(texts)
    for text, start, end in zip(texts, offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        yield rows_of((text.as_py() or "").encode(), words[start:end])


class TextClassifier:
    """Vectors by hash for words and strings, averaged over a text, and a softmax over ``classes`` on top."""

    def __init__(self, classes: int = 2, dimensions: int = 16, seed: int = 0):
        draw = np.random.default_rng(seed)
        self.vectors = draw.uniform(-1 / dimensions, 1 / dimensions, (1 << BITS, dimensions)).astype(np.float32)
        self.output = np.zeros((dimensions, classes), dtype=np.float32)
        self.bias = np.zeros(classes, dtype=np.float32)

    def train(self, texts: list[str], labels: list[int], epochs: int = 5, rate: float = 0.2, seed: int = 0) -> None:
        """Stochastic gradient descent, a text a step, with a rate that falls to zero."""
        known = []
        for parts in text_rows(pa.array(texts, pa.string())):
            rows, times = np.unique(np.concatenate([*parts, np.zeros(0, np.uint64)]), return_counts=True)
            known.append((rows.astype(np.int32), (times / max(times.sum(), LEAST)).astype(np.float32)))
        draw, steps, step = np.random.default_rng(seed), epochs * len(texts), 0
        for _ in range(epochs):
            for i in draw.permutation(len(texts)).tolist():
                (rows, share), now, step = known[i], rate * (1 - step / steps), step + 1
                mean = share @ self.vectors[rows]
                missed = -softmax(mean @ self.output + self.bias)
                missed[labels[i]] += 1
                # scaled by the length of the shares, so texts with many different words teach as much as others
                scale = now / max(math.sqrt(share @ share), 1e-6)
                self.vectors[rows] += np.outer(scale * share, self.output @ missed)
                self.output += now * np.outer(mean, missed)
                self.bias += 0.1 * now * missed

    def votes(self) -> np.ndarray:
        """What each row of the table adds to every class; the mean of votes is the vote of the mean vector."""
        return self.vectors @ self.output


def softmax(x: np.ndarray) -> np.ndarray:
    exponents = np.exp(x - x.max())
    return exponents / exponents.sum()


def train_classifier(docs: DataFrame, labels: DataFrame, documents: int = 4000, characters: int = 10_000) -> TextClassifier:
    """Fit a classifier on a bounded sample of ``docs`` (``doc_id``, ``text``) with ``labels`` (``doc_id``, ``label``: 0 or 1).

    At most ``documents`` labelled ids are taken, by a hash, and of these the texts with at most
    ``characters`` characters, so the driver never holds more than the product of both.  Rows with a
    null id, label or text are left out.  Without any, all texts score one half.
    """
    order = F.xxhash64("doc_id", F.lit("quality"))
    chosen = labels.filter("doc_id is not null and label is not null").orderBy(order, "doc_id", "label").limit(documents)
    short = docs.filter(F.char_length("text") <= characters).select("doc_id", "text")
    rows = short.join(F.broadcast(chosen.select("doc_id", "label")), "doc_id").orderBy(order, "doc_id", "label", "text").collect()
    classifier = TextClassifier()
    classifier.train([row.text for row in rows], [int(row.label) for row in rows])
    return classifier


def score_quality(docs: DataFrame, classifier: TextClassifier, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Add ``score`` (0 to 1, higher: label 1 is likelier) of each whole ``text`` to the kept columns.

    Only the text is read.  A null text scores as an empty one, and repeated rows score alike.
    """
    schema = StructType([*docs.select(*keep).schema.fields, *StructType.fromDDL("score double").fields])
    votes, bias = classifier.votes(), classifier.bias
    votes, constant = (votes[:, 1] - votes[:, 0]).astype(np.float64), float(bias[1] - bias[0])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            for parts in text_rows(batch.column(len(keep))):
                total, count = 0.0, 0
                for rows in parts:
                    total, count = total + float(votes[rows].sum()), count + len(rows)
                scores.append(1 / (1 + math.exp(min(-constant - total / max(count, LEAST), 700.0))))
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], pa.array(scores, pa.float64())], names=schema.names)

    return docs.select(*keep, F.col("text").alias("text_to_score")).mapInArrow(score, schema)
