"""Word embeddings: fit Word2Vec on token lists and return per-document mean vectors."""

from __future__ import annotations

from pyspark.ml.feature import Word2Vec, Word2VecModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_embeddings(docs: DataFrame, tokens: str = "tokens", vector_size: int = 3, min_count: int = 0,
                   seed: int = 0, num_partitions: int = 1, max_iter: int = 1) -> Word2VecModel:
    """Fit a skip-gram Word2Vec model on the token lists of ``docs``.

    Training is distributed over ``num_partitions``; the vocabulary (words seen at least
    ``min_count`` times) is held by the model, so raise ``min_count`` for very large corpora.
    """
    w2v = Word2Vec(
        vectorSize=vector_size, minCount=min_count, seed=seed, inputCol=tokens, outputCol="_vec",
        numPartitions=num_partitions, maxIter=max_iter,
    )
    return w2v.fit(docs.select(tokens))


def embed_documents(model: Word2VecModel, docs: DataFrame, key: str = "line_no", tokens: str = "tokens") -> DataFrame:
    """Each document's mean word vector (repeats counted; no tokens gives the zero vector)."""
    out = model.setInputCol(tokens).setOutputCol("_vec").transform(docs.select(key, tokens))
    return out.select(key, vector_to_array("_vec").alias("vector"))


def word_vectors(model: Word2VecModel) -> DataFrame:
    return model.getVectors().select("word", vector_to_array("vector").alias("vector"))


def token_lists(words: DataFrame) -> DataFrame:
    """Token rows ``(line_no, position, word)`` back into ordered lists per line."""
    return words.groupBy("line_no").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("position", "word"))), lambda x: x["word"]).alias("tokens")
    )
