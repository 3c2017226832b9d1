"""Ingesting dump lines as they land, each line's message published once.

Both dumps are read as streams of (line_id, line) rows. Progress lives in
the checkpoint, never in the input, which is left unchanged. Each
micro-batch writes its messages and rejects into folders named by batch
id, replacing them on a retry, so a restart neither repeats nor skips a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from langpulse.operators import posts as P
from langpulse.sources import xml_dump as X
from langpulse.streaming.common import with_trigger


def dump_outputs(post_lines: DataFrame, user_lines: DataFrame) -> DataFrame:
    """One row per non-wrapper line: a message (topic, value) or a reject (source, line)."""
    def shape(scanned: DataFrame, source: str, topic, message) -> DataFrame:
        is_row = F.col("kind") == "row"
        return scanned.filter(F.col("kind") != "wrapper").select(
            "kind", "line_id", F.when(is_row, topic).alias("topic"), F.when(is_row, message).alias("value"),
            F.lit(source).alias("source"), F.when(~is_row, F.col("line")).alias("line"),
        )

    posts = shape(X.scan_posts(post_lines), "posts", P.post_topic(F.col("PostTypeId")), P.post_message(with_tags=True))
    return posts.unionByName(shape(X.scan_users(user_lines), "users", F.lit(P.USERS_TOPIC), P.user_message()))


def _write_batch(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.filter(F.col("kind") == "row").select("topic", "line_id", "value").write.mode("overwrite").parquet(
            f"{out}/messages/batch_id={batch_id}"
        )
        batch.filter(F.col("kind") == "reject").select("source", "line_id", "line").write.mode("overwrite").parquet(
            f"{out}/rejects/batch_id={batch_id}"
        )
        batch.unpersist()

    return write


def start_dump_ingest(spark: SparkSession, post_lines: DataFrame, user_lines: DataFrame, out: str,
                      checkpoint: str, available_now: bool = True,
                      processing_time: str | None = None) -> StreamingQuery:
    writer = dump_outputs(post_lines, user_lines).writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        _write_batch(out)
    )
    return with_trigger(writer, available_now, processing_time).start()


def published_messages(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema("topic STRING, line_id BIGINT, value STRING, batch_id BIGINT").parquet(
        f"{out}/messages"
    ).select("topic", "line_id", "value")


def quarantined_lines(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema("source STRING, line_id BIGINT, line STRING, batch_id BIGINT").parquet(
        f"{out}/rejects"
    ).select("source", "line_id", "line")
