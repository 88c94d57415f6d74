"""Helpers for passing input rows through an operator without column name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def document_key() -> Column:
    """Return a key that distinguishes documents with null or duplicate IDs.

    The key is a struct, so joins on it are null-safe.
    """
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))


def pack_row(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Pack all columns of ``df`` into a struct named ``row`` and add ``extra_cols`` next to it."""
    aliased_cols = (column.alias(name) for name, column in extra_cols.items())
    return df.select(F.struct("*").alias("row"), *aliased_cols)


def unpack_row(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Expand the ``row`` struct and append ``extra_cols``, which replace same-named columns."""
    original_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(
        *(F.col("row").getField(name).alias(name) for name in original_cols),
        *extra_cols
    )


def row_hash() -> Column:
    """Hash the packed row for use as a final tie-breaker. Supports columns of any type."""
    return F.xxhash64(F.col("row").cast("string"))
