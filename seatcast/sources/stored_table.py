"""A keyed, merge-on-read Parquet table of running totals, with exactly-once loads."""

import json
import uuid
from collections.abc import Collection, Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seatcast.sources import files

_COMPACTED = "compacted"
_DAY_COLUMN = "stored_day"
_PAGE_ROWS = 1000


class _TablePart(NamedTuple):
    """A data directory holding either one load's delta or a compacted snapshot of the table."""

    sequence: str
    attempt: str
    load: str

    @property
    def name(self) -> str:
        return "-".join(self)


def _read_part_metadata(spark: SparkSession, folder: str, part_name: str) -> dict:
    return json.loads(files.read_text(spark, f"{folder}/rows/{part_name}/_table.json"))


class StoredTable:
    """A table with one row per key. ``merge`` maps each non-key column to sum, min or max.

    A load upserts by writing only its own delta, which is merged on read. Earlier deltas are
    periodically compacted into one row per key. A load is committed when its empty marker file
    appears in ``applied/``, after its data is fully written, so an interrupted load leaves the
    table unchanged and retries are idempotent. Only a single writer is supported.

    If ``merge`` is empty, the table is append-only. If ``by_day`` names a date column, data is
    partitioned by it so that days can be read selectively. If ``sorted_by`` is also set, each day's
    files are sorted by that column, which lets filters on it skip Parquet pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        merge: Mapping[str, str],
        compact_every: int | None = 16,
        by_day: str | None = None,
        sorted_by: str | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self._sorted_by = sorted_by
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._merge = dict(merge)
        self._compact_every = compact_every
        self._by_day = by_day

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "StoredTable":
        """Open the existing table in ``folder`` using the metadata of its latest commit."""
        markers = files.list_names(spark, f"{folder}/applied")
        if not markers:
            raise FileNotFoundError(f"no load has been applied in {folder}")
        metadata = _read_part_metadata(spark, folder, markers[-1])
        schema = StructType.fromJson(metadata["schema"])
        return cls(
            spark, folder, schema, metadata["merge"], by_day=metadata.get("by_day")
        )

    def _parts(self) -> list[_TablePart]:
        markers = files.list_names(self.spark, f"{self.folder}/applied")
        return [_TablePart(*marker.split("-", 2)) for marker in markers]

    def _live_parts(self) -> list[_TablePart]:
        """Return the latest compacted part and the latest revision of each subsequent load."""
        parts = self._parts()
        start = max(
            (i for i, part in enumerate(parts) if part.load == _COMPACTED), default=0
        )
        return list({part.load: part for part in parts[start:]}.values())

    def _commit(
        self, load_id: str, rows: DataFrame, edition: str | None = None
    ) -> None:
        last_sequence = max((int(part.sequence) for part in self._parts()), default=0)
        part = _TablePart(f"{last_sequence + 1:010d}", uuid.uuid4().hex[:12], load_id)
        path = f"{self.folder}/rows/{part.name}"
        if self._by_day:
            with_day_df = rows.withColumn(_DAY_COLUMN, F.col(self._by_day))
            sorted_df = with_day_df.sortWithinPartitions(
                _DAY_COLUMN, self._sorted_by or _DAY_COLUMN
            )
            writer = sorted_df.write.option("parquet.page.row.count.limit", _PAGE_ROWS)
            writer.partitionBy(_DAY_COLUMN).parquet(path)
        else:
            rows.write.parquet(path)
        metadata = {"schema": self._schema.jsonValue(), "merge": self._merge}
        metadata |= {"by_day": self._by_day, "edition": edition}
        files.write_text(self.spark, f"{path}/_table.json", json.dumps(metadata))
        files.write_bytes(self.spark, f"{self.folder}/applied/{part.name}", b"")

    def applied(self) -> list[str]:
        """Return the IDs of the applied loads, in the order they were first committed."""
        return list(
            dict.fromkeys(
                part.load for part in self._parts() if part.load != _COMPACTED
            )
        )

    def edition(self, load_id: str) -> str | None:
        """Return the version tag stored with a load, or None if the load is absent or compacted."""
        part_name = next(
            (part.name for part in self._live_parts() if part.load == load_id), None
        )
        return part_name and _read_part_metadata(
            self.spark, self.folder, part_name
        ).get("edition")

    def apply(
        self, load_id: str, changes: DataFrame, edition: str | None = None
    ) -> bool:
        """Merge ``changes`` (one row per key). Return False if the load was already applied."""
        if load_id == _COMPACTED or not load_id.replace("-", "").isalnum():
            raise ValueError(
                f"{load_id!r} cannot name a load: use letters, digits and dashes"
            )
        if load_id in self.applied():
            return False
        if self._compact_every and len(self._live_parts()) >= self._compact_every:
            self.compact()
        self._commit(load_id, changes, edition)
        return True

    def revise(
        self, load_id: str, changes: DataFrame, edition: str | None = None
    ) -> bool:
        """Overwrite an applied load with ``changes``. Return False if it is absent or compacted.

        The latest load is compacted only by an explicit call to ``compact``.
        """
        if is_revisable := any(part.load == load_id for part in self._live_parts()):
            self._commit(load_id, changes, edition)
        return is_revisable

    def replace(
        self, load_id: str, rows: DataFrame, edition: str | None = None
    ) -> None:
        """Apply ``rows`` as a new load, or overwrite the load if it already exists."""
        if not (
            self.apply(load_id, rows, edition) or self.revise(load_id, rows, edition)
        ):
            raise ValueError(
                f"load {load_id} is compacted, so its rows can no longer be told apart"
            )

    def compact(self) -> None:
        """Write a merged snapshot of the table, so that reads can skip all earlier parts."""
        if len(self._live_parts()) > 1:
            self._commit(_COMPACTED, self.read())

    def read(
        self, days: Collection[date] | None = None, without: str | None = None
    ) -> DataFrame:
        """Read a snapshot of the table, optionally limited to the partitions for ``days``.

        Pass the ID of the latest load as ``without`` to read the table as it was before that load.
        Loads committed after this call are not visible in the result.
        """
        parts = [part for part in self._live_parts() if part.load != without]
        paths = [f"{self.folder}/rows/{part.name}" for part in parts]
        if days is not None:
            partition_dirs = {f"{_DAY_COLUMN}={day}" for day in days}
            listings = ((path, files.list_names(self.spark, path)) for path in paths)
            paths = [
                f"{path}/{name}"
                for path, names in listings
                for name in names
                if name in partition_dirs
            ]
        if not paths:
            return self.spark.createDataFrame([], self._schema)
        df = self.spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )
        if len(parts) == 1 or not self._merge:
            return df
        key_columns = [name for name in df.columns if name not in self._merge]
        agg_exprs = (
            F.expr(f"{agg_func}(`{name}`)").alias(name)
            for name, agg_func in self._merge.items()
        )
        return df.groupBy(*key_columns).agg(*agg_exprs).select(*df.columns)
