"""Import of a user-supplied CSV as a typed table, with column profiling."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatcast.jobs.reporting import log
from seatcast.operators.profile import profile_columns
from seatcast.sources import files
from seatcast.sources.csv_types import read_with_inferred_schema

# Grades are categorical, but would be inferred as numeric in any file without kindergarten rows.
STRING_COLUMNS = ("grade",)


def import_csv(
    spark: SparkSession,
    path: str,
    output_dir: str,
    string_cols: Collection[str] = STRING_COLUMNS,
) -> DataFrame:
    """Write all records of a CSV file or directory to ``<output_dir>/<file_name>.parquet``.

    ``file_name`` is the base name without its extension. The schema is inferred from all records.
    A previous import is replaced only once the write completes, so a malformed file leaves it
    intact. Returns the ``profile_columns`` result for the stored table.
    """
    file_name = path.rstrip("/").rpartition("/")[2].partition(".csv")[0]
    table_path = f"{output_dir}/{file_name}.parquet"
    with files.publishing(spark, table_path) as staging_path:
        read_with_inferred_schema(spark, path, string_cols).write.parquet(staging_path)
    log.info("imported %s as %s", path, table_path)
    profile = profile_columns(spark.read.parquet(table_path)).withColumnRenamed(
        "type", "inferred_type"
    )
    return profile.select(F.lit(file_name).alias("file_name"), "*")
