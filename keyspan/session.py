"""Session settings for running the jobs on a cluster."""

from __future__ import annotations

PARTITION_BYTES = 128 * 1024 * 1024
MAX_TASKS = 50_000


def cluster_conf(input_bytes: int, cores: int, checkpoint_dir: str) -> dict[str, str]:
    """Spark settings sized for an input of ``input_bytes`` on ``cores`` executor cores.

    Scans and shuffles work on about 128 MiB a task. Beyond 50,000 tasks a
    stage (6 TB) the tasks grow instead, to 2 GB at 100 TB: Spark's driver
    tracks a block for each pair of map and reduce tasks, and tasks spill what
    exceeds their memory. Adaptive execution coalesces small partitions,
    splits skewed ones and broadcasts small sides only after measuring them.
    """
    task_bytes = max(PARTITION_BYTES, -(-int(input_bytes) // MAX_TASKS))
    shuffle_partitions = max(2 * cores, -(-int(input_bytes) // task_bytes))
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.checkpoint.dir": checkpoint_dir,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(task_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": str(task_bytes),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.ui.enabled": "false",
    }
