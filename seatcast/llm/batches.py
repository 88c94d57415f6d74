"""Helpers for running vectorised functions over text columns in size-bounded slices."""

import string
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from seatcast.session import ship_package

SLICE_BYTES = 1 << 20


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters A to Z, leaving all other characters unchanged."""
    # translate() does a lookup per character, so use lower() as a fast path for ASCII-only text.
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def slice_by_bytes(texts: pa.Array, n_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive row slices of about ``n_bytes`` each. A longer text is never split."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64)
    split_indices = (np.flatnonzero(np.diff(end_offsets // n_bytes)) + 1).tolist()
    return map(slice, [0, *split_indices], [*split_indices, len(texts)])


def apply_text_udf(
    func: Callable[..., pa.Array], return_type: str, *extra_columns: Column
) -> Column:
    """Apply ``func`` as an Arrow UDF to slices of the sanitized text and any ``extra_columns``."""
    ship_package(SparkSession.active())

    def apply(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[rows] for column in columns))
            for rows in slice_by_bytes(columns[0])
        )
        return pa.concat_arrays(list(results))

    return F.arrow_udf(apply, return_type)(sanitize_text(), *extra_columns)


def to_list_array(
    values: np.ndarray | pa.Array, row_indices: np.ndarray, n_rows: int
) -> pa.ListArray:
    """Group ``values`` into one list per row. ``row_indices`` must be in ascending order."""
    offsets = np.searchsorted(row_indices, np.arange(n_rows + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def list_column(rows: Sequence[np.ndarray], dtype: type | None = None) -> pa.ListArray:
    """Build an Arrow list array from one NumPy array per row."""
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(rows, dtype=dtype))


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
