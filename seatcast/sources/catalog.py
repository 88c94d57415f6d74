"""Source tables for a run, validated against their declared schemas before processing starts."""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from seatcast.session import run_concurrently
from seatcast.sources.schemas import TABLES


class Sources:
    """Schema-validated source tables, accessed by name: ``sources["offers"]``."""

    def __init__(self, spark: SparkSession, tables: Mapping[str, DataFrame]):
        self.spark = spark
        self.tables = {name: TABLES[name].conform(df) for name, df in tables.items()}

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    @classmethod
    def from_parquet(
        cls, spark: SparkSession, data_dir: str, names: Iterable[str] = TABLES
    ) -> "Sources":
        """Load each table from ``<data_dir>/<name>.parquet``, a file or a directory of files."""

        def read_table(name: str) -> tuple[str, DataFrame]:
            return name, spark.read.parquet(f"{data_dir}/{name}.parquet")

        return cls(
            spark,
            dict(
                run_concurrently(spark, *(partial(read_table, name) for name in names))
            ),
        )

    @classmethod
    def from_catalog(
        cls, spark: SparkSession, namespace: str, names: Iterable[str] = TABLES
    ) -> "Sources":
        """Load tables registered as ``<namespace>.<name>`` in any of the session's catalogs."""
        return cls(
            spark, {name: spark.read.table(f"{namespace}.{name}") for name in names}
        )
