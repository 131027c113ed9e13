"""Session settings and the shared working folder.

Jobs that must cut lineage, keep streaming progress or write intermediate tables
use the folder named by ``spark.checkpoint.dir``. On a cluster that setting must
point at shared storage; only a local-mode session gets a private fallback.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job here relies on: adaptive execution re-plans joins and
# coalesces partitions at run time, skew-join splitting handles the hot
# pharmacy, and UTC keeps dates and timestamps stable across machines.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "officina",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings above.

    ``shuffle_partitions`` should be sized so that one shuffle partition holds a
    few hundred megabytes at the target scale; adaptive execution coalesces the
    small ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``. A local-mode session without it gets a
    private temporary folder; a cluster session without it is an error, because
    a machine-local folder would not survive the loss of an executor.
    """
    location = spark.conf.get("spark.checkpoint.dir", None)
    if not location:
        location = spark.sparkContext.getCheckpointDir()
    if not location:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        location = tempfile.mkdtemp(prefix="officina-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(location)
    return location.rstrip("/")


class WorkingTables:
    """Owns the folders that jobs make under :func:`work_dir` while it is open.

    A job's result may read its working tables until it has been consumed, so the caller
    decides when they go. As a context manager it removes them at the end::

        with WorkingTables(spark):
            some_job(spark, location).write.parquet(target)
    """

    _open: list[WorkingTables] = []

    def __init__(self, spark: SparkSession):
        self.spark, self.folders = spark, []

    @contextmanager
    def collect(self) -> Iterator[WorkingTables]:
        """Own what is made inside the block, without removing it at its end."""
        WorkingTables._open.append(self)
        try:
            yield self
        finally:
            WorkingTables._open.remove(self)

    def __enter__(self) -> WorkingTables:
        WorkingTables._open.append(self)
        return self

    def __exit__(self, *error) -> None:
        WorkingTables._open.remove(self)
        self.release()

    def release(self) -> None:
        """Remove the owned folders, all of which this process has made."""
        jvm, conf = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        while self.folders:
            path = jvm.org.apache.hadoop.fs.Path(self.folders.pop())
            path.getFileSystem(conf).delete(path, True)


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing folder under :func:`work_dir` for one run of a job.

    It belongs to the innermost open :class:`WorkingTables`, if there is one.
    """
    folder = f"{work_dir(spark)}/{purpose}/run-{uuid.uuid4().hex}"
    if WorkingTables._open:
        WorkingTables._open[-1].folders.append(folder)
    return folder


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as a Parquet table in a new folder under :func:`work_dir`
    and return the table read back.

    This cuts lineage like a checkpoint, survives the loss of executors, costs a
    single job, and later scans read only the columns they need.
    """
    path = fresh_dir(df.sparkSession, purpose)
    # Zstandard keeps tables that hold texts much smaller than the default codec.
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.parquet(path)
