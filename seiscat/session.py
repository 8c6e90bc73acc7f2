"""Session settings, shared work folders and small file-system helpers.

Every job that writes (snapshots, staging, the catalog, stream checkpoints)
writes below one shared root: the folder the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting gets a
fresh temporary folder, so tests run anywhere; a cluster session without it is
refused rather than writing to one machine's disk.
"""

from __future__ import annotations

import tempfile
import uuid
from functools import cache

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20


def build_session(master: str | None = None, app_name: str = "seiscat", shuffle_partitions: int | None = None) -> SparkSession:
    """A session configured for these jobs: UTC wall clock, adaptive execution, no UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        # A batch of rows sent to Python holds whole pages or texts.
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "256")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ensure_utc(spark)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Bulletin times are wall-clock text read as UTC; pin the session zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def bound_python_batches(spark: SparkSession) -> None:
    """Hand whole pages and texts to Python workers a few megabytes at a time.

    Spark's own bound is 64 MB, which a worker holds several times over while
    it reads a batch. A bound set by the caller stays.
    """
    if BATCH_CONF not in spark.conf.getAll:
        spark.conf.set(BATCH_CONF, str(BATCH_BYTES))


@cache
def _local_root(application: str) -> str:
    """The temporary folder of a local application."""
    return tempfile.mkdtemp(prefix="seiscat-")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Read from ``spark.checkpoint.dir``. When it is unset and the session runs
    in local mode, the application gets a temporary folder of its own; on a
    cluster an unset value is an error.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster (master={master})")
        root = _local_root(spark.sparkContext.applicationId)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd-checkpoints")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A folder no other run uses: ``{shared root}/seiscat/{name}-{uuid}``."""
    return f"{shared_root(spark)}/seiscat/{name}-{uuid.uuid4().hex[:12]}"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def child_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below ``path``; none if it does not exist."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(f.getPath().getName() for f in fs.listStatus(hpath) if f.isDirectory())


def data_file_sizes(spark: SparkSession, path: str) -> list[int]:
    """Sizes in bytes of the data files directly in ``path``; none if it does not exist."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [f.getLen() for f in fs.listStatus(hpath) if f.isFile() and f.getPath().getName()[0] not in "_."]


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file, to note that a step is complete."""
    fs, hpath = _fs_and_path(spark, path)
    fs.create(hpath, True).close()


class ScratchFolders:
    """Folders of intermediate tables, removed once they have been used.

    Only folders that this object named itself can be removed.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.named: set[str] = set()

    def new(self, root: str, name: str) -> str:
        """A path below ``root`` that no other run uses."""
        path = f"{root}/{name}-{uuid.uuid4().hex}"
        self.named.add(path)
        return path

    def remove(self, path: str) -> None:
        """Delete a folder named here; others are left alone."""
        if path in self.named:
            fs, hpath = _fs_and_path(self.spark, path)
            fs.delete(hpath, True)
            self.named.discard(path)
