"""Text-stream queries over the ``text_lines`` table: tokens, window counts, rankings, embeddings."""

from __future__ import annotations

from pyspark.ml.feature import Word2VecModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import ml as M
from tidemark.operators import sketches as K
from tidemark.operators import text as T
from tidemark.session import new_run_dir, work_root
from tidemark.sources.tables import read_table


def lines(spark: SparkSession, root: str, stream: str = "words") -> DataFrame:
    return T.stream_lines(read_table(spark, root, "text_lines"), stream)


def words(spark: SparkSession, root: str, drop_empty: bool = False) -> DataFrame:
    return T.tokenize_words(lines(spark, root, "words"), drop_empty)


def search_terms(spark: SparkSession, root: str) -> DataFrame:
    return T.tokenize_first_word(lines(spark, root, "search"))


def tokenize_words(spark: SparkSession, root: str) -> DataFrame:
    return words(spark, root)


def tokenize_first_word(spark: SparkSession, root: str) -> DataFrame:
    return search_terms(spark, root)


def tokenize_whole_line(spark: SparkSession, root: str, stream: str = "words") -> DataFrame:
    return T.tokenize_whole_line(lines(spark, root, stream))


def tumbling_counts(spark: SparkSession, root: str, size: str = "10 seconds") -> DataFrame:
    return T.tumbling_counts(words(spark, root), size)


def sliding_counts(spark: SparkSession, root: str, size: str = "60 seconds", slide: str = "10 seconds") -> DataFrame:
    return T.sliding_counts(words(spark, root), size, slide)


def hot_words(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    return T.hot_words(words(spark, root), "60 seconds", "10 seconds", k)


def hot_search_terms(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    return T.hot_search_terms(search_terms(spark, root), "60 seconds", "10 seconds", k)


def running_counts(spark: SparkSession, root: str) -> DataFrame:
    return T.running_counts(words(spark, root))


def cumulative_counts(spark: SparkSession, root: str, step: str = "10 seconds") -> DataFrame:
    return T.cumulative_counts(words(spark, root), step)


def approx_top_search_terms(spark: SparkSession, root: str, support: float = 0.01) -> DataFrame:
    return K.heavy_hitters(search_terms(spark, root), "term", support)


def _docs(spark: SparkSession, root: str) -> DataFrame:
    return M.token_lists(words(spark, root)).join(
        lines(spark, root, "words").select("line_no"), "line_no", "right"
    ).selectExpr("line_no", "coalesce(tokens, cast(array() as array<string>)) as tokens")


def _model(spark: SparkSession, docs: DataFrame, vector_size: int, min_count: int, seed: int) -> Word2VecModel:
    """The embedding model of these ``docs`` and settings: the saved one, or a new one that is saved for later use.

    Training on several partitions gives other vectors each time.  So all queries over the same lines
    share one model, kept in the work folder under a checksum of the lines.
    """
    lines, checksum = docs.agg(F.count("*"), F.expr("bit_xor(xxhash64(line_no, tokens))")).first()
    path = f"{work_root(spark)}/embedding-model-{lines}-{(checksum or 0) % 2**64:016x}-{vector_size}-{min_count}-{seed}"
    saved = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/data/_SUCCESS")
    if not saved.getFileSystem(spark._jsc.hadoopConfiguration()).exists(saved):
        model = M.fit_embeddings(docs, "tokens", vector_size, min_count, seed, num_partitions=spark.sparkContext.defaultParallelism)
        model.write().overwrite().save(path)
    return Word2VecModel.load(path)


def embed_documents(spark: SparkSession, root: str, vector_size: int = 3, min_count: int = 0, seed: int = 0) -> DataFrame:
    docs = _docs(spark, root)
    return M.embed_documents(_model(spark, docs, vector_size, min_count, seed), docs)


def word_vectors(spark: SparkSession, root: str, vector_size: int = 3, min_count: int = 0, seed: int = 0) -> DataFrame:
    return M.word_vectors(_model(spark, _docs(spark, root), vector_size, min_count, seed))


def document_embedding_job(spark: SparkSession, root: str, out_dir: str | None = None, vector_size: int = 3, min_count: int = 0,
                           seed: int = 0) -> DataFrame:
    """Fit on every line of the ``words`` stream, save the model and write one vector per line."""
    base = (out_dir or new_run_dir(spark, "embeddings")).rstrip("/")
    docs = _docs(spark, root)
    model = _model(spark, docs, vector_size, min_count, seed)
    model.write().overwrite().save(f"{base}/model")
    M.embed_documents(model, docs).write.mode("overwrite").parquet(f"{base}/line_vectors")
    return spark.read.parquet(f"{base}/line_vectors")


# Equivalent SQL (DuckDB dialect) over the raw ``text_lines`` table.
WORDS_CTE = """
words AS (
  SELECT line_no, ts, unnest(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                                  ELSE string_split(rtrim(value, ' '), ' ') END) AS word
  FROM text_lines WHERE stream = 'words'
)"""

RUNNING_COUNTS_SQL = "WITH " + WORDS_CTE + " SELECT word, count(*) AS count FROM words GROUP BY word"

TUMBLING_COUNTS_SQL = "WITH " + WORDS_CTE + """
SELECT time_bucket(INTERVAL 10 SECOND, ts::TIMESTAMP) AS window_start,
       time_bucket(INTERVAL 10 SECOND, ts::TIMESTAMP) + INTERVAL 10 SECOND AS window_end, word, count(*) AS count
FROM words GROUP BY ALL"""

HOT_WORDS_SQL = "WITH " + WORDS_CTE + """,
windows AS (
  SELECT time_bucket(INTERVAL 10 SECOND, ts::TIMESTAMP) - i * INTERVAL 10 SECOND AS window_start, word
  FROM words, range(0, 6) t(i)
),
counts AS (SELECT window_start, word, count(*) AS count FROM windows GROUP BY ALL)
SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end,
       row_number() OVER (PARTITION BY window_start ORDER BY count DESC, word) AS rank, word, count
FROM counts QUALIFY rank <= 3"""
