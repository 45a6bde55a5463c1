"""Session construction and the shared working folder.

Every write that a job makes for its own bookkeeping (staging tables, stream
checkpoints, run outputs) goes below the folder the cluster names in
``spark.checkpoint.dir``: it is shared by all executors, so a lost executor
never takes written state with it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that every job relies on: wall-clock calendar parts (pinned zone),
# adaptive execution for skewed or small shuffles, RocksDB for large
# streaming state.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "civicpulse", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def partition_settings(input_bytes: int, cores: int,
                       target_partition_bytes: int = 256 * 1024 * 1024,
                       max_partitions: int = 100_000) -> dict[str, str]:
    """Shuffle and scan sizing for a job reading about ``input_bytes``.

    Scans split files into ``target_partition_bytes`` pieces. The initial
    shuffle width gives each partition about that much input, at least two
    waves of the cluster's cores and at most ``max_partitions`` (the driver
    tracks every map output per partition). Shuffled bytes are far below the
    input after column pruning and map-side combining, and adaptive
    execution coalesces small partitions and splits skewed ones at runtime.
    For 100 TB this gives 100,000 partitions: at most about 1 GB of input
    each, which a full-row de-duplication spills comfortably.
    """
    width = min(max_partitions, max(2 * cores, -(-input_bytes // target_partition_bytes)))
    return {
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(width),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes":
            str(4 * target_partition_bytes),
    }


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a local master with the setting absent, a fresh folder is created and
    made the checkpoint folder (one machine is the whole cluster there).
    On a real cluster the setting is required.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="civicpulse-")
    spark.sparkContext.setCheckpointDir(path)
    return path


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the shared folder for one run's outputs."""
    return f"{shared_dir(spark)}/civicpulse/{label}-{uuid.uuid4().hex[:12]}"
