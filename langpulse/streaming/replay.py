"""Rebuilding the activity stream and both running counts from the earliest records.

A replay starts a new generation: a fresh output and checkpoint folder for
the activity topic and for each count, so nothing of an earlier generation
leaks in, and earlier outputs stay as they were. It processes every record
available when it starts, then stops.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from langpulse.streaming.activity_stream import start_activity_stream
from langpulse.streaming.common import run_to_end
from langpulse.streaming.running_counts import start_running_counts


@dataclass(frozen=True)
class Generation:
    root: str

    @property
    def activity_topic(self) -> str:
        return f"{self.root}/activity"

    @property
    def counts(self) -> str:
        return f"{self.root}/counts"

    @property
    def checkpoints(self) -> str:
        return f"{self.root}/checkpoints"


def replay(spark: SparkSession, users_topic: str, questions_topic: str, generation_root: str) -> Generation:
    gen = Generation(generation_root)
    run_to_end(start_activity_stream(spark, users_topic, questions_topic, gen.activity_topic,
                                     f"{gen.checkpoints}/activity", available_now=True))
    run_to_end(*start_running_counts(spark, gen.activity_topic, gen.counts, f"{gen.checkpoints}/counts",
                                     available_now=True))
    return gen
