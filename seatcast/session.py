"""Spark session setup, checkpointing, and concurrent execution of independent jobs."""

import io
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from importlib import resources
from importlib.resources.abc import Traversable
from typing import Any

from pyspark import SparkContext, SparkFiles, StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from seatcast.sources import files

# Static settings, which Spark reads only at startup.
_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A cohort plan has more stages than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Over TCP, every Python task waits 40 ms for an ACK, which dominates the runtime of short jobs.
# Clusters must opt in explicitly, because Unix domain sockets need a directory with a short path.
_LOCAL_MODE_CONFIG = {"spark.python.unix.domain.socket.enabled": "true"}

# Defaults that apply only if the cluster has not set its own values.
_DEFAULT_RUNTIME_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.useIdInClassName": "false",
    # Streaming day counts hold state for every student, so use RocksDB to keep it off the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_MAX_CONCURRENT_JOBS = 12
_setup_lock = threading.RLock()
_contexts_with_package: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the configuration that the jobs are tuned for."""
    startup_config = _STARTUP_CONFIG | (
        _LOCAL_MODE_CONFIG if master and _is_local(master) else {}
    )
    builder = SparkSession.builder.appName("seatcast").config(
        map={**startup_config, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in _DEFAULT_RUNTIME_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def _is_local(master: str) -> bool:
    return master.split("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return this application's checkpoint directory under ``spark.checkpoint.dir``.

    On a cluster, that setting must point to shared storage. Only a local session, whose executors
    share its disk, falls back to a temporary directory.
    """
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            shared_dir = spark.conf.get("spark.checkpoint.dir", None)
            if shared_dir is None and not _is_local(sc.master):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(shared_dir or tempfile.mkdtemp(prefix="seatcast-"))
        return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage, for output with no caller-specified location."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage, so that it survives executor loss."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize_as_parquet(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as Parquet, for tables with many readers that each need a few columns.

    Checkpoints are row-oriented and do not support column pruning. Unlike checkpoints, these files
    are not cleaned up by Spark.
    """
    path = new_work_dir(frame.sparkSession, "columns")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def kept_on_disk(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` on executor disks for the duration of the ``with`` block.

    The first job populates the cache. It takes no memory from tasks, and partitions lost with an
    executor are recomputed.
    """
    try:
        yield frame.persist(StorageLevel.DISK_ONLY)
    finally:
        frame.unpersist()


def _add_to_archive(archive: zipfile.ZipFile, entry: Traversable, path: str) -> None:
    if entry.is_file():
        archive.writestr(path, entry.read_bytes())
    elif entry.name != "__pycache__":
        for child in entry.iterdir():
            _add_to_archive(archive, child, f"{path}/{child.name}")


def ship_package(spark: SparkSession) -> None:
    """Zip this package and distribute it to executors, so they do not need it installed."""
    with _setup_lock:
        if spark.sparkContext in _contexts_with_package:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            _add_to_archive(archive, resources.files(__package__), __package__)
        # A local checkpoint directory may be cleaned up at any time; the SparkFiles root persists.
        if _is_local(spark.sparkContext.master):
            path = f"file://{SparkFiles.getRootDirectory()}/{__package__}-tasks.zip"
        else:
            path = f"{new_work_dir(spark, __package__)}.zip"
        files.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _contexts_with_package.add(spark.sparkContext)


def run_concurrently(spark: SparkSession, *funcs: Callable[[], Any]) -> list:
    """Run ``funcs`` in threads so that their Spark jobs overlap, and return results in order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func)) for func in funcs
        ]
        return [future.result() for future in futures]
