"""Session settings the jobs rely on, and the shared folder they write working tables to."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Settings that change results rather than speed.

    * A repeated JSON object key keeps its last value, as JSON readers commonly do; without
      this, VARIANT parsing rejects the whole document.
    * A map built from JSON with a repeated key keeps the last value instead of failing.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.mapKeyDedupPolicy", "LAST_WIN")
    return spark


STATE_STORE = "spark.sql.streaming.stateStore"
STATE_ON_DISK = {
    f"{STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, so that it can outgrow the executors' heap.

    Settings that the session has itself stay, and a stream that restarts keeps the state store it began with.
    """
    added = [k for k in STATE_ON_DISK if spark.conf.get(k, None) is None]
    for k in added:
        spark.conf.set(k, STATE_ON_DISK[k])
    try:
        yield
    finally:
        for k in added:
            spark.conf.unset(k)


# Target bytes of one shuffle partition; with ~2-4 GB of execution memory per task this
# keeps sort and aggregation buffers in memory or spilling rarely.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024
MAX_SHUFFLE_PARTITIONS = 100_000


def cluster_settings(input_bytes: int, *, cores: int) -> dict[str, str]:
    """Settings for a batch run over ``input_bytes`` of Parquet on ``cores`` executor cores.

    * Shuffle partitions are sized so that one partition of the widest shuffle (the
      first-delivery dedup, about the pruned input size) is ~256 MB, at least two per core and
      at most ``MAX_SHUFFLE_PARTITIONS`` (past that the mapper x reducer block count, not the
      partition size, limits the shuffle); adaptive execution then coalesces small partitions
      and splits skewed ones.
    * Scan splits of 256 MB keep per-task input in line with the shuffle partitions.
    * Broadcasts are left to adaptive execution, which only broadcasts a side whose measured
      runtime size is under the threshold.
    * Streaming state uses RocksDB so event-id state can outgrow executor heap.
    """
    partitions = min(MAX_SHUFFLE_PARTITIONS, max(2 * cores, -(-input_bytes // TARGET_PARTITION_BYTES)))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        **STATE_ON_DISK,
    }


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to storage every executor can reach.  Only a local-mode
    session without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    value = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not value:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running jobs that write working tables")
        value = tempfile.mkdtemp(prefix="creditlens-")
        spark.conf.set(CHECKPOINT_CONF, value)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(value)
    return value


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder for one run of one job."""
    return os.path.join(checkpoint_dir(spark), "creditlens", f"{name}-{uuid.uuid4().hex}")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a working table under the shared checkpoint folder and read back.

    Later steps read the table instead of repeating the work, also after executors are lost.
    A join with a saved table also lets Spark split a hot key, which it can't while the other
    side of the join is being aggregated by that key.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_missing_table(error: AnalysisException) -> bool:
    """Whether reading failed only because nothing has been written to the folder yet."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")
