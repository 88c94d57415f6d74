"""Dated CSV exports that round-trip losslessly, except that empty strings become null."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from seatcast.sources import files

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable and are read by one task each, so limit their size.
_ROWS_PER_FILE = 1_000_000


def dated_path(base_dir: str, name: str, day: date) -> str:
    return f"{base_dir}/{name}_{day.isoformat()}"


def write_csv(
    df: DataFrame, path: str, sidecar_files: Mapping[str, str] | None = None
) -> None:
    """Publish ``df`` as a directory of CSV files, replacing any previous export at ``path``.

    ``sidecar_files`` maps names to text, written next to the data as ``_<name>``. The directory is
    published atomically, and a failed write leaves the previous export intact.
    """
    spark = df.sparkSession
    with files.publishing(spark, path) as staging_path:
        writer = df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).csv(
            staging_path
        )
        for name, text in (sidecar_files or {}).items():
            files.write_text(spark, f"{staging_path}/_{name}", text)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the export at ``path`` has a ``_SUCCESS`` marker."""
    return files.exists(spark, f"{files.resolve_published_path(spark, path)}/_SUCCESS")


def read_csv(
    spark: SparkSession, paths: str | Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read exports with an explicit schema. A header mismatch or malformed value fails the job."""
    reader = spark.read.schema(schema)
    reader = reader.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    path_list = [paths] if isinstance(paths, str) else paths
    return reader.csv([files.resolve_published_path(spark, path) for path in path_list])
