"""Session helpers: where jobs may write, and the settings they rely on.

Jobs that write (exports, dumps, the deduplicated table, stream sinks) put
their output under the shared folder the cluster names in
``spark.checkpoint.dir``; a machine-local folder would vanish with the
executor that wrote it.  Every run takes a fresh sub-folder, so nothing is
ever overwritten, and only a run's own scratch tables are removed.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for job output.

    ``spark.checkpoint.dir`` (or the context's checkpoint folder) when set;
    otherwise a folder under the session's warehouse, which a cluster keeps
    on shared storage as well.
    """
    value = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not value:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise RuntimeError(f"{CHECKPOINT_KEY} is not set: jobs that write need a folder every executor shares")
        value = f"{warehouse.rstrip('/')}/_filmlytics"
    return value.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` use the shared folder named in the session."""
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


_RUN_DIRS: set[str] = set()


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unused output folder for one run of ``job``."""
    folder = f"{shared_dir(spark)}/filmlytics/{job}/{uuid.uuid4().hex}"
    _RUN_DIRS.add(folder)
    return folder


def delete_run_dir(spark: SparkSession, folder: str) -> None:
    """Delete a folder that :func:`new_run_dir` named in this process; any other raises ``ValueError``."""
    if folder not in _RUN_DIRS:
        raise ValueError(f"{folder} is not a run folder of this process")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    _RUN_DIRS.remove(folder)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function that writes rows to the shared folder, compressed, and reads them back; they are deleted when the block ends.

    What is still to be read after the block must be written elsewhere inside it.
    """
    folder, numbers = new_run_dir(spark, "scratch"), count()

    def kept(df: DataFrame) -> DataFrame:
        path = f"{folder}/{next(numbers)}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield kept
    finally:
        delete_run_dir(spark, folder)


_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers.

    Grouped-map and Pandas functions are pickled by reference to their
    module, so the executors need the package; it is zipped once per
    application and handed to ``addPyFile``, which distributes it.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(package_dir)
    fd, archive = tempfile.mkstemp(prefix="filmlytics-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names a single file on the session's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def scale_settings(input_bytes: int, cores: int, target_partition_bytes: int = 128 * 1024 * 1024) -> dict[str, str]:
    """Session settings sized for an input of ``input_bytes`` on ``cores`` task slots.

    Scans split files into ``target_partition_bytes`` pieces (twice that above
    a terabyte, to keep the task count manageable).  Jobs read a few nested
    leaves and shuffle aggregated or pruned rows, so shuffle partitions are
    sized for about a tenth of the input at the target size, and at least two
    waves of the available cores; adaptive execution then
    merges small partitions, splits skewed join partitions and turns small
    joins into broadcasts at run time.
    """
    split = target_partition_bytes * (2 if input_bytes > 1024**4 else 1)
    shuffled = input_bytes // 10
    partitions = max(2 * cores, -(-shuffled // target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(split),
        "spark.sql.session.timeZone": "UTC",
    }


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path`` on the session's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hpath).getLength())


def apply_scale_settings(spark: SparkSession, tables_dir: str) -> dict[str, str]:
    """Size the session's shuffle and scan settings for the tables in ``tables_dir``."""
    settings = scale_settings(folder_bytes(spark, tables_dir), spark.sparkContext.defaultParallelism)
    for key, value in settings.items():
        spark.conf.set(key, value)
    return settings
