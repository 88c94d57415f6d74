"""File helpers for any Hadoop file system that Spark can resolve. None of them deletes data."""

import contextlib
import posixpath
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

from pyspark.sql import SparkSession

STAGING = "_staging"
COMMITTED = "_committed"
SUPERSEDED = "_superseded"


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` qualified with the scheme and host that Spark uses, for non-Spark readers.

    Mount points are resolved, so the result refers to the underlying file system.
    """
    fs, hadoop_path = _resolve(spark, path)
    ancestor = fs.makeQualified(hadoop_path)
    missing_segments = []
    while not fs.exists(ancestor):
        ancestor, missing_segments = ancestor.getParent(), [
            ancestor.getName(),
            *missing_segments,
        ]
    return posixpath.join(fs.resolvePath(ancestor).toString(), *missing_segments)


def read_first_bytes(spark: SparkSession, path: str, n_bytes: int) -> bytes:
    fs, hadoop_path = _resolve(spark, path)
    with contextlib.closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readNBytes(n_bytes))


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve(spark, resolve_published_path(spark, path))
    with contextlib.closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode("utf-8")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a new file, failing if the file already exists."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode("utf-8"))


def _path_in_sibling_dir(spark: SparkSession, path: str, folder: str) -> str:
    """Map the ``path`` ``<parent>/<name>`` to ``<parent>/<folder>/<name>``."""
    fs, hadoop_path = _resolve(spark, path)
    return f"{fs.makeQualified(hadoop_path).getParent().toString()}/{folder}/{hadoop_path.getName()}"


def _add_unique_suffix(path: str) -> str:
    return f"{path}-{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def move(spark: SparkSession, source: str, target: str) -> None:
    (fs, source_path), (_, target_path) = _resolve(spark, source), _resolve(
        spark, target
    )
    if not (
        fs.mkdirs(fs.makeQualified(target_path).getParent())
        and fs.rename(source_path, target_path)
    ):
        raise OSError(f"could not move {source} to {target}")


def resolve_published_path(spark: SparkSession, path: str) -> str:
    """Locate the latest committed output for ``path``, even if its writer was interrupted."""
    committed_path = _path_in_sibling_dir(spark, path, COMMITTED)
    return committed_path if exists(spark, committed_path) else path


def recover(spark: SparkSession, path: str) -> None:
    """Move any pending committed output to ``path``. Idempotent and safe to interrupt."""
    if (committed_path := resolve_published_path(spark, path)) != path:
        if exists(spark, path):
            move(
                spark,
                path,
                _add_unique_suffix(_path_in_sibling_dir(spark, path, SUPERSEDED)),
            )
        move(spark, committed_path, path)


@contextlib.contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path whose contents replace ``path`` if the block completes without error.

    The commit point is a single rename into the ``_committed`` directory. Until then, or if the
    write fails, readers see the previous output. After it, ``resolve_published_path`` returns the
    new output, and if the writer stops before the final move, the next writer completes it.
    Previous output is archived in a ``_superseded`` directory, which Spark's readers skip.
    """
    recover(spark, path)
    staging_path = _add_unique_suffix(_path_in_sibling_dir(spark, path, STAGING))
    yield staging_path
    move(spark, staging_path, _path_in_sibling_dir(spark, path, COMMITTED))
    recover(spark, path)


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Publish a text file, replacing any previous version."""
    with publishing(spark, path) as staging_path:
        write_text(spark, staging_path, text)
