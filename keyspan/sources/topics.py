"""Topic folders: all-or-nothing publishing and idempotent batch writes.

A topic folder is a directory of committed batches, ``<folder>/batch=<n>``,
read back as one table (Spark's partition discovery adds ``batch``).

Publishing writes the batch into a hidden staging directory inside the folder
(Spark's file index skips names starting with ``_``) and commits it with one
directory rename. Readers therefore see the whole batch or none of it; an
abort or an error removes only the staging directory this call created. A
retried publish of a batch id that is already committed writes nothing, so a
retry never adds a second copy.

The rename is atomic on HDFS and local disks, not on object stores without
atomic directory rename; on those, run the sinks on a store that has it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
#: Records are mostly text, which takes about half the space that Spark's default codec leaves it.
COMPRESSION = "zstd"


class PublishAborted(RuntimeError):
    """A publish was aborted on request; nothing became visible."""


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder: ``spark.checkpoint.dir``, or the folder
    set with ``SparkContext.setCheckpointDir``.

    Only a local-mode session without either gets a fresh local folder of its
    own; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR_CONF} to a folder shared by the cluster")
    import tempfile
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="keyspan-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared checkpoint folder."""
    return "/".join([shared_dir(spark).rstrip("/"), "keyspan", *parts])


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``."""
    return work_dir(spark, job, f"run-{uuid.uuid4().hex[:12]}")


class _Fs:
    """Directory operations through the cluster's Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._path_cls = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path_cls(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._path_cls(path)))

    def mkdirs(self, path: str) -> None:
        self._fs.mkdirs(self._path_cls(path))

    def rename(self, src: str, dst: str) -> bool:
        return bool(self._fs.rename(self._path_cls(src), self._path_cls(dst)))

    def delete_own(self, path: str) -> None:
        self._fs.delete(self._path_cls(path), True)

    def children(self, path: str) -> list[str]:
        p = self._path_cls(path)
        if not self._fs.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(p)]


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create a topic folder if it does not exist yet, so a stream can follow it from the start."""
    fs = _Fs(spark, path)
    if not fs.exists(path):
        fs.mkdirs(path)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder; none if it does not exist."""
    return _Fs(spark, path).children(path)


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Remove a scratch folder that the caller created earlier in the same run."""
    fs = _Fs(spark, path)
    if fs.exists(path):
        fs.delete_own(path)


def batch_dir(folder: str, batch_id: int) -> str:
    return f"{folder.rstrip('/')}/batch={int(batch_id)}"


def is_committed(spark: SparkSession, folder: str, batch_id: int) -> bool:
    return _Fs(spark, folder).exists(batch_dir(folder, batch_id))


def publish_atomic(df: DataFrame, folder: str, batch_id: int = 0, abort: bool = False,
                   partition_by: list[str] | None = None) -> bool:
    """Publish ``df`` as batch ``batch_id`` of ``folder``, all or nothing.

    Returns True when this call committed the batch and False when the batch
    was already committed (a retry, or another writer that was faster). ``abort=True`` stages the rows and then
    discards them, raising :class:`PublishAborted`. Any error while writing
    leaves nothing visible.
    """
    spark = df.sparkSession
    fs = _Fs(spark, folder)
    final = batch_dir(folder, batch_id)
    if fs.exists(final):
        return False
    # Renamed onto a folder that another writer has just committed, the staged one lands inside it. Its name keeps
    # it hidden from readers there.
    name = f"_{int(batch_id)}-{uuid.uuid4().hex}"
    staging, inside = f"{folder.rstrip('/')}/_staging/{name}", f"{final}/{name}"
    try:
        writer = df.write.mode("errorifexists").option("compression", COMPRESSION)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(staging)
        if abort:
            raise PublishAborted(f"publish of batch {batch_id} to {folder} aborted")
        fs.mkdirs(folder)
        if fs.rename(staging, final):
            if not fs.exists(inside):
                return True
            fs.delete_own(inside)
            return False
        if fs.exists(final):
            return False
        raise RuntimeError(f"could not commit {staging} as {final}")
    finally:
        if fs.exists(staging):
            fs.delete_own(staging)


def publish_once(spark: SparkSession, folder: str, make: Callable[[], DataFrame],
                 partition_by: list[str] | None = None) -> None:
    """Publish ``make()`` as the only batch of ``folder``; where it is committed already, nothing is computed."""
    if not is_committed(spark, folder, 0):
        publish_atomic(make(), folder, partition_by=partition_by)


def write_idempotent(df: DataFrame, folder: str, batch_id: int,
                     partition_by: list[str] | None = None) -> bool:
    """Write a batch so that a retry under the same batch id adds no second copy."""
    return publish_atomic(df, folder, batch_id, partition_by=partition_by)


def next_batch(spark: SparkSession, folder: str) -> int:
    """One more than the largest committed batch id of a topic folder; 0 for a new one."""
    ids = [int(name.removeprefix("batch=")) for name in _Fs(spark, folder).children(folder)
           if name.startswith("batch=")]
    return max(ids, default=-1) + 1


def append(df: DataFrame, folder: str) -> int:
    """Add ``df`` to a topic folder as its next batch and return that batch's id.

    When another writer takes the id first, the rows go under the one after it.
    """
    while True:
        batch_id = next_batch(df.sparkSession, folder)
        if publish_atomic(df, folder, batch_id):
            return batch_id


def read_topic_folder(spark: SparkSession, folder: str, schema: StructType,
                      with_batch_id: bool = False) -> DataFrame:
    """Committed batches of a topic folder (empty when nothing is committed yet)."""
    from pyspark.sql.types import LongType, StructField
    full = StructType(list(schema.fields) + [StructField("batch", LongType())])
    if not _Fs(spark, folder).exists(folder):
        df = spark.createDataFrame([], full)
    else:
        df = spark.read.schema(full).parquet(folder)
    return df if with_batch_id else df.drop("batch")


def fan_out(df: DataFrame, folders: list[str], batch_id: int = 0,
            partition_by: dict[str, list[str]] | None = None) -> None:
    """Publish the same rows to several topic folders.

    The rows are computed once, into the first folder; the others are copied
    from that committed batch, so the upstream plan is not re-run and the
    copies survive lost executors without recomputation.
    """
    partition_by = partition_by or {}
    first = folders[0]
    publish_atomic(df, first, batch_id, partition_by=partition_by.get(first))
    committed = df.sparkSession.read.schema(df.schema).parquet(batch_dir(first, batch_id))
    for folder in folders[1:]:
        publish_atomic(committed, folder, batch_id, partition_by=partition_by.get(folder))
