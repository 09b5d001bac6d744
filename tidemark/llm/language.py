"""Tell a text's language by the rank order of its most frequent letter n-grams."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

RANKS = 400
BORDER = 1
LETTER = np.array([chr(code).isalpha() for code in range(sys.maxunicode + 1)])
SHARPNESS = 30.0
PARTS = 64


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The different n-grams of one to three letters, as numbers, and how often each occurs.

    Letters are lower-cased; all else between them is one word border, which n-grams may begin or end with.
    """
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = np.where(LETTER[codes], codes, BORDER).astype(np.int64)
    letters = np.concatenate([[BORDER], letters, [BORDER]])
    letters = letters[np.concatenate([[True], (letters[1:] > BORDER) | (letters[:-1] > BORDER)])]
    pairs = letters[:-1] << 21 | letters[1:]
    triples = pairs[:-1] << 21 | letters[2:]
    return np.unique(np.concatenate([letters[letters > BORDER], pairs[pairs != (BORDER << 21 | BORDER)], triples[letters[1:-1] > BORDER]]), return_counts=True)


def ranked(text: str) -> np.ndarray:
    """The most frequent n-grams, most frequent first; equally frequent ones by their number."""
    grams, counts = ngram_counts(text)
    return grams[np.argsort(-counts, kind="stable")[:RANKS]]


@dataclass
class Profiles:
    """For each known n-gram its rank in every language's profile, ``RANKS`` where it has none."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple[str, int, int]]) -> Profiles:
        """Profiles from ``(language, n-gram, rank)``."""
        languages = sorted({language for language, _, _ in rows})
        grams = np.unique(np.array([gram for _, gram, _ in rows], dtype=np.int64))
        ranks = np.full((len(grams), len(languages)), RANKS, dtype=np.int64)
        for language, gram, rank in rows:
            ranks[np.searchsorted(grams, gram), languages.index(language)] = rank
        return cls(languages, grams, ranks)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest language by out-of-place distance, and its share of belief against the others.

        Each n-gram of the text adds how far its rank is from that in the profile, or the most
        possible if the profile lacks it.  Equal distances go to the first language by name.
        """
        found = ranked(text or "")
        if not len(found) or not self.languages:
            return "und", 0.0
        places = np.minimum(np.searchsorted(self.grams, found), len(self.grams) - 1)
        known = self.grams[places] == found
        own = np.arange(len(found))[:, None]
        apart = np.where(known[:, None] & (self.ranks[places] < RANKS), np.abs(self.ranks[places] - own), RANKS)
        distance = apart.mean(axis=0) / RANKS
        belief = np.exp(-SHARPNESS * (distance - distance.min()))
        best = int(np.argmin(distance))
        return self.languages[best], float(belief[best] / belief.sum())


def learn_profiles(docs: DataFrame, documents: int = 2000) -> Profiles:
    """Count the n-grams of at most ``documents`` texts of each ``lang`` and rank the most frequent.

    The texts are chosen by a hash of ``doc_id``.  A text counts each n-gram by its share, so that a
    few long ones do not rule a profile.  Rows without text or language are left out.

    Each language is first ranked in ``PARTS`` parts, so a language of most texts is not one task's work.
    The chosen ids, ``documents`` for each language at most, are sent to all tasks.
    """
    known = docs.filter("text is not null and lang is not null")
    chosen = known.select("doc_id", "lang", F.xxhash64("doc_id", F.lit("language")).alias("draw"))
    for group in (["lang", F.pmod("draw", F.lit(PARTS))], ["lang"]):
        place = F.row_number().over(W.partitionBy(*group).orderBy("draw", "doc_id"))
        chosen = chosen.withColumn("place", place).filter(F.col("place") <= documents)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, dict[int, float]] = {}
        for batch in batches:
            for text, lang in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                total, (grams, counts) = totals.setdefault(lang, {}), ngram_counts(text)
                for gram, share in zip(grams.tolist(), (counts / max(counts.sum(), 1)).tolist(), strict=True):
                    total[gram] = total.get(gram, 0.0) + share
        for lang, total in totals.items():
            columns = [pa.array([lang] * len(total)), pa.array(list(total), pa.int64()), pa.array(list(total.values()), pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "gram", "share"])

    texts = known.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi").select("text", "lang")
    counted = texts.mapInArrow(count, "lang string, gram bigint, share double")
    shares = counted.groupBy("lang", "gram").agg(F.round(F.sum("share"), 9).alias("share"))
    rank = F.row_number().over(W.partitionBy("lang").orderBy(F.desc("share"), "gram")) - 1
    rows = shares.withColumn("rank", rank).filter(F.col("rank") < RANKS).select("lang", "gram", "rank").collect()
    return Profiles.of([tuple(row) for row in rows])


def predict_language(docs: DataFrame, profiles: Profiles, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to the kept columns, from each whole ``text`` alone.

    A text that is null or has no letters is ``und`` with score 0.
    """
    schema = StructType([*docs.select(*keep).schema.fields, *StructType.fromDDL("lang_pred string, score double").fields])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [profiles.predict(text) for text in batch.column(len(keep)).to_pylist()]
            columns = [pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], *columns], names=schema.names)

    return docs.select(*keep, F.col("text").alias("text_to_tell")).mapInArrow(predict, schema)
