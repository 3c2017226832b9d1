"""Session settings and the shared folders jobs write to.

Jobs take a SparkSession from the caller. Anything a job stores (topics,
checkpoints, exports) goes under the cluster's shared checkpoint folder,
``spark.checkpoint.dir``, in a fresh sub-folder per run. Only a local-mode
session without that setting gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(app: str = "langpulse", master: str | None = None, shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session configured for these jobs: UTC, AQE with skew handling, no UI."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
        "spark.ui.enabled": "false",
    }
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for stored outputs and checkpoints.

    Read from ``spark.checkpoint.dir``. A local-mode session that lacks it gets
    a private folder, which also becomes its RDD checkpoint folder. A cluster
    session without it is an error: a machine-local folder would not survive
    the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running these jobs")
    root = tempfile.mkdtemp(prefix="langpulse-")
    sc.setCheckpointDir(root)
    return root


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of a job."""
    return f"{shared_root(spark)}/langpulse/{job}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where)


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared folder and read it back.

    This cuts the lineage like a reliable checkpoint, but computes the rows
    once: a checkpoint of a frame that is not cached computes it a second
    time to write its files.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


class RoundTables:
    """Storage for the rounds of an iterative job.

    Rounds are written in turn to two folders of one run; each round reads
    the folder the round before wrote, so earlier rounds' files are replaced
    rather than kept, and a lost executor only recomputes one round.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = run_dir(spark, job)
        self.rounds = 0

    def store(self, df: DataFrame) -> DataFrame:
        path = f"{self.root}/round-{self.rounds % 2}"
        self.rounds += 1
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)
