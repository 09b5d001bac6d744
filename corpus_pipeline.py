"""Prepare a corpus for training: drop toxic texts and near copies, mask secrets, mix sources, pack sequences.

Each stage takes the documents that the one before it kept, with the columns of ``documents``, and
the folder of the tables.  ``run`` writes what each stage returns before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.mixing import mix_sources
from tidemark.llm.ngram_join import ngram_components
from tidemark.llm.packing import pack_documents
from tidemark.llm.queries import word_tokenizer
from tidemark.llm.secrets import redact_secrets
from tidemark.llm.toxicity import score_toxicity, train_tagger
from tidemark.session import new_run_dir
from tidemark.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents that are more likely not toxic; rows without a text stay."""
    tagger = train_tagger(docs, read_table(spark, root, "labels", ["doc_id", "toxic"]))
    scored = score_toxicity(docs.select(F.struct("*").alias("doc"), "text"), tagger, keep=("doc",))
    return scored.filter("score < 0.5").select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and one of several equal rows; rows without an id stay."""
    groups = ngram_components(docs).filter("doc_id != component_id").select("doc_id").distinct()
    kept = docs.join(groups, "doc_id", "left_anti").select(docs.columns)
    repeated = docs.groupBy("doc_id").count().filter("count > 1 and doc_id is not null").select("doc_id")
    once = kept.join(repeated, "doc_id", "left_semi").select(docs.columns).distinct()
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(once)


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Put a mark in place of each secret and count the characters anew."""
    masked = redact_secrets(docs)
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that the sources come to their target sizes."""
    copies = mix_sources(docs.withColumn("doc", F.struct(*docs.columns)), keep=("doc",))
    return copies.filter("copies > 0").select("doc", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the token ids of all documents into training sequences."""
    return pack_documents(docs, word_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table below ``root``; returns the packed sequences."""
    docs, folder = read_table(spark, root, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
