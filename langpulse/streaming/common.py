"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from langpulse.session import ROCKSDB_PROVIDER
from langpulse.sources.topics import kafka_location

#: Files a stream takes into one micro-batch, so that a backlog is worked off in steps that survive a stop.
FILES_PER_TRIGGER = 200


def with_lateness(records: DataFrame, lateness_days: int | None, ts: str = "record_ts") -> DataFrame:
    """``records`` with a watermark, if a lateness is given.

    A watermark lets Spark drop old state, and with it every record that comes
    later than stated. Without one all records count, whatever their order.
    """
    return records if lateness_days is None else records.withWatermark(ts, f"{int(lateness_days)} days")


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large join and aggregation state in RocksDB rather than on the heap."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def with_trigger(writer: DataStreamWriter, available_now: bool, processing_time: str | None) -> DataStreamWriter:
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


def run_to_end(*queries: StreamingQuery) -> None:
    """Wait until every query has processed what it was started to process."""
    for q in queries:
        q.awaitTermination()
        if q.exception():
            raise q.exception()
        dropped = sum(s.numRowsDroppedByWatermark for p in q.recentProgress for s in p.stateOperators)
        if dropped:
            raise RuntimeError(f"{dropped} rows came later than the stated lateness and were left out")


def topic_writer(records: DataFrame, location: str, checkpoint: str) -> DataStreamWriter:
    """An append-mode writer of (key, value, ...) records to a topic location.

    ``kafka://servers/topic`` goes to Kafka; anything else is a folder of
    Parquet records written by the exactly-once file sink.
    """
    kafka = kafka_location(location)
    if kafka:
        return (
            records.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
            .writeStream.format("kafka").outputMode("append")
            .option("kafka.bootstrap.servers", kafka[0]).option("topic", kafka[1])
            .option("checkpointLocation", checkpoint)
        )
    return (
        records.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint).option("path", location)
    )


def start_query(spark: SparkSession, writer: DataStreamWriter, state_partitions: int | None = None) -> StreamingQuery:
    """Start a query; ``state_partitions`` sets its state and shuffle partitions.

    A stateful query keeps the partition count of its first start in its
    checkpoint, so size it for the data it will reach. The session's own
    setting is restored once the query has taken its copy.
    """
    if not state_partitions:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, before)
