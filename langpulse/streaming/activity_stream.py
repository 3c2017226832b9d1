"""The continuous activity join: users and questions within 7 days, stored as a topic.

Both topics are read from their earliest record, and by default no record is
too late: the join keeps the few typed fields of every record in RocksDB. With
a stated lateness, state expires, and a run that had to leave out a later
record fails. The output is appended to the
activity topic (NULL keys) by the exactly-once file sink with a checkpoint,
so a restart neither repeats nor loses a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from langpulse.operators.activity import activity
from langpulse.schemas import ACTIVITY_COLUMNS
from langpulse.sources.topics import open_topic, typed_question_stream, typed_user_stream
from langpulse.streaming.common import (
    FILES_PER_TRIGGER, start_query, topic_writer, use_rocksdb_state, with_lateness, with_trigger,
)


def activity_records(users: DataFrame, questions: DataFrame, lateness_days: int | None = None,
                     within_days: int = 7) -> DataFrame:
    """Activity messages (key, value, timestamp) from typed user and question streams."""
    act = activity(with_lateness(users, lateness_days), with_lateness(questions, lateness_days), within_days)
    return act.select(
        F.lit(None).cast("binary").alias("key"),
        F.to_json(F.struct(*ACTIVITY_COLUMNS)).cast("binary").alias("value"),
        F.current_timestamp().alias("timestamp"),
    )


def start_activity_join(users: DataFrame, questions: DataFrame, activity_topic: str, checkpoint: str,
                        lateness_days: int | None = None, available_now: bool = True,
                        processing_time: str | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Start the join of two streams of topic records, stored at ``activity_topic``."""
    spark = users.sparkSession
    use_rocksdb_state(spark)
    records = activity_records(typed_user_stream(users), typed_question_stream(questions), lateness_days)
    writer = topic_writer(records, activity_topic, checkpoint)
    return start_query(spark, with_trigger(writer, available_now, processing_time), state_partitions)


def start_activity_stream(spark: SparkSession, users_topic: str, questions_topic: str, activity_topic: str,
                          checkpoint: str, lateness_days: int | None = None,
                          max_files_per_trigger: int | None = FILES_PER_TRIGGER, available_now: bool = True,
                          processing_time: str | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Start the join. Topic locations are folders or ``kafka://servers/topic``."""
    users, questions = (open_topic(spark, topic, stream=True, max_files_per_trigger=max_files_per_trigger)
                        for topic in (users_topic, questions_topic))
    return start_activity_join(users, questions, activity_topic, checkpoint, lateness_days, available_now,
                               processing_time, state_partitions)
