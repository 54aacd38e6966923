"""Session settings and the shared folder that jobs write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for. Adaptive execution re-plans joins and
# shuffle partition counts at run time and splits skewed join partitions;
# the rest keep the knowledge-graph text exact (binary string order, UTC).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "zstd",
    # Streaming state (the names dictionary, running counts) can be far
    # larger than memory; RocksDB keeps it on local disk, backed up to the
    # checkpoint folder.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

_local_dirs: dict[str, str] = {}


def build_session(
    master: str = "local[*]", app_name: str = "quarry", shuffle_partitions: int = 8, driver_memory: str = "8g"
) -> SparkSession:
    """A session with the recommended settings, for local runs and tests.

    On a cluster, create the session with the cluster's own launcher and set
    `spark.checkpoint.dir` to a folder every executor can reach.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = (
        builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", driver_memory)
    )
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder for checkpoints and written tables.

    It is the session's `spark.checkpoint.dir`. Only a local session without
    that setting gets a fresh private folder, so tests can run anywhere; a
    cluster session without it is an error, because a machine-local folder
    would not survive the loss of the machine.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    app_id = spark.sparkContext.applicationId
    if app_id in _local_dirs:
        return _local_dirs[app_id]
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="quarry-")
    spark.sparkContext.setCheckpointDir(folder)
    _local_dirs[app_id] = folder
    return folder


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, empty folder for one run of one job, under the shared folder."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


# Beyond this many shuffle partitions, the scheduler's own bookkeeping of map
# outputs times reducers costs more than smaller partitions gain.
MAX_SHUFFLE_PARTITIONS = 40_000


def cluster_conf(input_bytes: int, executor_cores: int, partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Settings for a dump of `input_bytes` (compressed Parquet lines) on a
    cluster with `executor_cores` task slots in total.

    The largest shuffle sorts the lines that pass the exclusion list, in
    compressed form about as large as the dump's Parquet files. Partitions
    hold `partition_bytes` of it each; past MAX_SHUFFLE_PARTITIONS they grow
    instead, and their sorts spill. There are at least two waves of tasks.
    Adaptive execution then merges small partitions and splits skewed ones.
    """
    partitions = max(2 * executor_cores, min(MAX_SHUFFLE_PARTITIONS, -(-input_bytes // partition_bytes)))
    shuffle_bytes = max(partition_bytes, -(-input_bytes // partitions))
    return {
        **RECOMMENDED_CONF,
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(shuffle_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * shuffle_bytes),
    }
