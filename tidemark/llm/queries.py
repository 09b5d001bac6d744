"""Corpus queries: each applies one operator of this package to a whole table below ``root``."""

from __future__ import annotations

import hashlib
import os
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    alignment, fingerprints, language, language_model, merkle, mixing, ngram_join, packing, quality, secrets, subwords, toxicity,
)
from tidemark.sources.tables import read_table


def word_tokenizer(folder: str | None = None) -> str:
    """The word-level BPE tokenizer's JSON from ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")


def fold(folds: int) -> Column:
    """The document's fold: the checksum of its id as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces in training sequences of at most 4096 tokens, with a checksum of their ids."""
    pieces = packing.pack_documents(read_table(spark, root, "documents", ["doc_id", "text"]), word_tokenizer())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes of every document; sources weigh 3, 1 and 2 in turn."""
    mix = mixing.mix_sources(read_table(spark, root, "documents", ["doc_id", "text", "source"]))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts of every document and whether its language's proven cutoffs keep it."""
    docs = read_table(spark, root, "documents", ["doc_id", "text", "lang"])
    verdicts = quality.quality_verdicts(docs, read_table(spark, root, "labels", ["doc_id", "quality"]))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return verdicts.select("doc_id", *counts, "base_failed", "kept")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity; the fifth of the labelled documents in fold 0 is held out from training."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    labels = read_table(spark, root, "labels", ["doc_id", "toxic"]).filter(fold(5) != 0)
    scores = toxicity.score_toxicity(docs, toxicity.train_tagger(docs, labels))
    held_out = F.coalesce(fold(5) == 0, F.lit(False)).alias("held_out")
    return scores.select("doc_id", held_out, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


def ngram_components(spark: SparkSession, root: str) -> DataFrame:
    """Every document's near-duplicate group: links are shared five-word shingles of 80 percent or more."""
    return ngram_join.ngram_components(read_table(spark, root, "documents", ["doc_id", "text"]))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts and a checksum of the pattern spans, and all spans as text."""
    found = secrets.find_secrets(read_table(spark, root, "documents", ["doc_id", "text"]))
    by_pattern = F.filter("spans", lambda span: span["kind"] != "literal")
    count = lambda kind: F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ","
    )
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(listed(by_pattern), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language; the quarter of them in fold 2 is held out from learning."""
    docs = read_table(spark, root, "documents", ["doc_id", "text", "lang"])
    profiles = language.learn_profiles(docs.filter(fold(4) != 2))
    held_out = F.coalesce(fold(4) == 2, F.lit(False)).alias("held_out")
    return language.predict_language(docs, profiles).select("doc_id", held_out, "lang_pred", "score")


def edited_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint, and how like it is to that of its edited text and of the next document."""
    found = fingerprints.edit_likeness(read_table(spark, root, "documents", ["doc_id", "text"]))
    digest = F.sha2("edited", 256).alias("edited_sha256")
    return found.select(
        "doc_id", "n_chars", digest, "fingerprint", "edited_fingerprint", "near_edited", "near_next"
    )


def scored_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every document's log probability; the tenth of them in fold 0 is held out from the model."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    held_out = F.coalesce(fold(10) == 0, F.lit(False))
    return language_model.score_texts(docs.withColumn("held_out", held_out))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality; the third of the labelled documents in fold 1 is held out from training."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    labels = read_table(spark, root, "labels", ["doc_id", F.col("quality").alias("label")]).filter(fold(3) != 1)
    scores = subwords.score_quality(docs, subwords.train_classifier(docs, labels))
    held_out = F.coalesce(fold(3) == 1, F.lit(False)).alias("held_out")
    return scores.select("doc_id", held_out, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def verified_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in a Merkle manifest, and whether its row still leads to the root.

    One document in five is tampered with: its capital letters A to Z are made small.
    """
    docs = read_table(spark, root, "documents", ["doc_id", "source", "lang", "n_chars", "text"])
    columns = [F.col(name) for name in docs.columns]
    small = F.translate("text", ascii_uppercase, ascii_lowercase)
    tampered = F.when(fold(5) == 0, merkle.row_digest(*columns[:-1], small))
    leaves = docs.select("doc_id", "source", merkle.row_digest(*columns).alias("digest"), tampered.alias("tampered"))
    proven = merkle.merkle_manifest(leaves, tree="source", order="doc_id")
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["after"])), "")
    folded = merkle.fold(F.coalesce("tampered", "digest"), F.col("proof")).alias("folded_root")
    found = proven.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), folded)
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in every document, with a checksum of the groups."""
    a_json, b_model = (str(Path(os.environ["TOKENIZER_DIR"], name)) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    checksum = lambda groups: hashlib.sha256(groups.encode()).hexdigest()
    found = alignment.align_documents(read_table(spark, root, "documents", ["doc_id", "text"]), a_json, b_model, checksum)
    return found.withColumnRenamed("groups", "groups_sha256")
