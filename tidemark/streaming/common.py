"""Stream sources and exactly-once batch sinks shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import SCHEMAS


def record_stream(spark: SparkSession, source: str, table: str, glob: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the parquet records of ``table`` landing in folder ``source``.

    ``glob`` picks the files (default: every parquet file); ``max_files_per_trigger`` caps how much
    one micro-batch takes.
    """
    reader = spark.readStream.schema(SCHEMAS[table]).option("pathGlobFilter", glob or "*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)


def topic_records(spark: SparkSession, source: str, glob: str | None = None, max_files_per_trigger: int | None = None,
                  max_offsets_per_trigger: int | None = None, brokers: str | None = None, topics: list[str] | None = None,
                  starting: str = "earliest") -> DataFrame:
    """Broker records ``topic, partition, offset, key, value, ts``, of all topics or the named ones.

    With ``brokers`` the records come from Kafka, from ``starting`` on (``earliest``, ``latest`` or JSON
    offsets) and at most ``max_offsets_per_trigger`` in a batch; partitions that appear later are read
    from their first offset.  Otherwise they come from parquet files of landed records in ``source``.
    """
    if brokers:
        reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", brokers).option("startingOffsets", starting)
        reader = reader.option("subscribe", ",".join(topics)) if topics else reader.option("subscribePattern", ".*")
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
        return reader.load().select(
            "topic", "partition", "offset", F.col("key").cast("string").alias("key"),
            F.col("value").cast("string").alias("value"), F.col("timestamp").alias("ts"),
        )
    records = record_stream(spark, source, "market_msgs", glob, max_files_per_trigger)
    return records.where(F.col("topic").isin(*topics)) if topics else records


def topic_stream(spark: SparkSession, source: str, topics: list[str], lateness: str = "5 minutes", glob: str | None = None,
                 max_files_per_trigger: int | None = None, brokers: str | None = None) -> DataFrame:
    """Records of ``topics`` with an event-time watermark, for state that waits until a time is over.

    The watermark is set before the topic filter, so every landed record moves event time forward.
    """
    raw = topic_records(spark, source, glob, max_files_per_trigger, brokers=brokers, topics=topics if brokers else None)
    return raw.withWatermark("ts", lateness).where(after_watermark(F.col("topic").isin(*topics)))


def after_watermark(predicate):
    """A filter Spark keeps above the watermark node, so filtered-out records still move event time.

    The optimizer pushes predicates that do not mention the event-time column below the watermark;
    tying the predicate to ``ts`` keeps it where it is written.
    """
    return F.when(F.col("ts").isNotNull(), predicate).otherwise(F.lit(False))


def line_stream(spark: SparkSession, source: str, stream: str, lateness: str = "10 minutes",
                glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines ``line_no, value, ts`` of one named text stream, watermarked before the stream filter."""
    raw = record_stream(spark, source, "text_lines", glob, max_files_per_trigger).withWatermark("ts", lateness)
    return raw.where(after_watermark(F.col("stream") == F.lit(stream))).select("line_no", "value", "ts")


@contextmanager
def timed_state(spark: SparkSession) -> Iterator[None]:
    """Streams started within keep their state in RocksDB, which lists and timers per key need.

    A stream that starts again uses the store named in its checkpoint, whatever the session says.
    """
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    spark.conf.set(name, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows under ``path/batch_id=N``, replacing what a failed try left there.

    Re-running a batch id overwrites the same folder, so retries and restarts never double rows.
    """
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All batch folders written by ``write_batch`` (empty with ``schema`` when none exist yet)."""
    try:
        return spark.read.parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema + ", batch_id int")
        raise


def run_to_end(df: DataFrame, checkpoint: str, on_batch: Callable[[DataFrame, int], None] | None = None,
               output_mode: str = "append", sink: str | None = None, sink_options: dict | None = None) -> None:
    """Process everything available now, from ``checkpoint`` on, then return.

    A stopped or failed run restarts from the checkpoint and continues where it left off.
    """
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if on_batch is not None:
        writer = writer.foreachBatch(on_batch)
    else:
        writer = writer.format(sink or "parquet")
        for key, value in (sink_options or {}).items():
            writer = writer.option(key, value)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
