"""Session settings and shared-storage helpers.

Jobs never write to a machine-local temporary folder: scratch output and
lineage cuts go under the cluster's ``spark.checkpoint.dir``, which every
executor can reach and which survives the loss of any one executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for. AQE re-plans joins from measured shuffle
# sizes (turning a small side into a broadcast, splitting skewed partitions and
# coalescing tiny ones toward the advisory size); the UTC zone makes
# timestamps print as UTC; RocksDB keeps streaming state off the JVM heap so
# it can grow past executor memory.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # Start shuffles and sorts with many partitions; small ones are merged from their measured sizes.
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "10000",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def shuffle_partitions_for(shuffle_bytes: int, target_bytes: int = 128 * 1024 * 1024, floor: int = 200) -> int:
    """A ``spark.sql.shuffle.partitions`` value that keeps shuffle partitions near ``target_bytes``.

    Size it from the bytes the largest shuffle writes (after map-side partial
    aggregation, usually far less than the input): AQE merges small
    partitions but never splits a hash partition except in skewed joins.
    A 10 TB shuffle gives about 80,000 partitions of 128 MiB.
    """
    return max(floor, -(-shuffle_bytes // target_bytes))


def build_session(app_name: str = "millrace", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF`; ``master`` only for local runs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    On a local master with no folder configured, one is created under the
    system temporary folder; on a cluster a missing setting is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="millrace-checkpoints-")
    sc.setCheckpointDir(local)
    return local


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/millrace/{purpose}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder so later stages read it back.

    A reliable checkpoint survives executor loss, unlike a local one, and fixes
    the values of non-deterministic expressions for every later use.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
