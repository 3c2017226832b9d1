"""Relaying landed HTTP log batches to the log topic, and archiving their bodies.

Every event body of a batch becomes one message on the log topic. A retried
batch is relayed again: nothing is de-duplicated. Payloads that are not a
JSON array go to a rejects folder. The archive writes bodies as plain text,
starting a new file after every ``rows_per_file`` lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from langpulse.operators.logs import batch_events, batch_rejects, parse_batches
from langpulse.streaming.common import with_trigger

ARCHIVE_ROWS_PER_FILE = 10_000


def _write_batch(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_batches(batch).persist()
        events = batch_events(parsed)
        events.select(
            F.lit(None).cast("binary").alias("key"), F.col("body").cast("binary").alias("value"),
            F.current_timestamp().alias("timestamp"), "batch_id", "position", "host", "header_ts",
        ).write.mode("overwrite").parquet(f"{out}/log_topic/relay_batch={batch_id}")
        batch_rejects(parsed).write.mode("overwrite").parquet(f"{out}/rejects/relay_batch={batch_id}")
        parsed.unpersist()

    return write


def start_log_relay(spark: SparkSession, batches: DataFrame, out: str, checkpoint: str,
                    available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    writer = batches.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_write_batch(out))
    return with_trigger(writer, available_now, processing_time).start()


def relayed_events(spark: SparkSession, out: str) -> DataFrame:
    topic = spark.read.schema(
        "key BINARY, value BINARY, timestamp TIMESTAMP, batch_id BIGINT, position INT, host STRING, "
        "header_ts STRING, relay_batch BIGINT"
    ).parquet(f"{out}/log_topic")
    return topic.select("batch_id", "position", "host", "header_ts", F.col("value").cast("string").alias("body"))


def start_log_archive(spark: SparkSession, batches: DataFrame, folder: str, checkpoint: str,
                      rows_per_file: int = ARCHIVE_ROWS_PER_FILE, available_now: bool = True,
                      processing_time: str | None = None) -> StreamingQuery:
    """Bodies as text lines, at most ``rows_per_file`` per file; NULL bodies are left out."""
    bodies = batch_events(parse_batches(batches)).filter(F.col("body").isNotNull()).select(F.col("body").alias("value"))
    writer = (
        bodies.writeStream.format("text").option("path", folder).option("checkpointLocation", checkpoint)
        .option("maxRecordsPerFile", str(rows_per_file))
    )
    return with_trigger(writer, available_now, processing_time).start()
