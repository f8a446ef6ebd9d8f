"""Session settings the reports are tuned for."""

from __future__ import annotations

import math
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution re-plans joins and
# shuffle partition counts from runtime sizes and splits skewed partitions
# (one open online course holds about a tenth of all enrollment rows).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "campus") -> SparkSession:
    """Create (or reuse) a session with the settings above.

    On a cluster, pass the cluster's master and a shuffle partition count
    sized so one partition holds roughly 128-256 MB of shuffled data.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only when unset.

    A cluster names a shared folder in ``spark.checkpoint.dir``; it is used
    as given. Only a local session without one (as in tests) gets a fresh
    local folder; on a cluster, executors could not see it, so that raises.
    """
    current = (spark.conf.get("spark.checkpoint.dir", None)
               or spark.sparkContext.getConf().get("spark.checkpoint.dir"))
    if not current and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not current:
        current = tempfile.mkdtemp(prefix="campus-checkpoint-")
        spark.conf.set("spark.checkpoint.dir", current)
    spark.sparkContext.setCheckpointDir(current)
    return current


# A task that sorts or groups this many records needs roughly 100 to 200 MB of memory.
ROWS_PER_PARTITION = 500_000
# By default Spark splits a popular key's partition only from 256 MB, which can take gigabytes to sort.
SKEWED_PARTITION = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
                    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"}
# Spark broadcasts a table by its size in files. Millions of ids take a few MB there, but hundreds of MB
# in the hash table that every task then holds.
SIZE_IN_FILES = {"spark.sql.sources.fileCompressionFactor": "10"}


def cut_shuffles_for(spark: SparkSession, rows: int) -> None:
    """Let the session cut reads and shuffles into enough partitions for a log of ``rows`` records.

    By itself Spark merges partitions until each core has one, so the memory of a
    task would grow with the log. Higher numbers set for the session stay, and so do sizes. Joins
    also split the partition of a popular offering into parts of about that size, and
    tables that grow with the log, such as the students, are shuffled instead of broadcast.
    """
    needed = math.ceil(rows / ROWS_PER_PARTITION)
    if needed > spark.sparkContext.defaultParallelism:
        settings = SKEWED_PARTITION | SIZE_IN_FILES
        for key in settings.keys() - spark.conf.getAll.keys():
            spark.conf.set(key, settings[key])
    for key in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.minPartitionNum",
                "spark.sql.files.minPartitionNum"):
        if needed > max(int(spark.conf.get(key, None) or 0), spark.sparkContext.defaultParallelism):
            spark.conf.set(key, needed)


def stored_step(df: DataFrame, name: str) -> DataFrame:
    """Write one step of an iterative job to the shared checkpoint folder and read it back.

    The next step then starts from files, whose size Spark knows. A checkpointed
    frame keeps the size estimate of its whole plan instead, which multiplies
    with every join and after some rounds takes longer to compute than the step.
    """
    path = f"{ensure_checkpoint_dir(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
