"""Read arbitrary CSV files with column types that are explicit or inferred from all records."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatcast.functions.columns import DECIMAL_PATTERN, quoted_col
from seatcast.sources.csv_records import read_as_strings
from seatcast.sources.schemas import SchemaError

# Regex for each type, in order of inference precedence. Anything else is a string.
_TYPE_PATTERNS = {
    "bigint": "[+-]?[0-9]+",
    "double": f"{DECIMAL_PATTERN}|-?Infinity",
    "boolean": "(?i)true|false",
}
_ALL_NULL_COLUMN_TYPE = "double"

# Integers are often exported with a decimal point.
_WHOLE_NUMBER_PATTERN = r"\A\s*([+-]?[0-9]+)(?:\.0*)?\s*\z"


def _nan_to_null(name: str) -> Column:
    return F.nullif(quoted_col(name), F.lit("NaN"))


def _matching_types_mask(value: Column) -> Column:
    """Return a bitmask of the ``_TYPE_PATTERNS`` that ``value`` matches, or null if it is null."""
    is_integer, is_decimal, is_boolean = (
        value.rlike(rf"\A(?:{pattern})\z") for pattern in _TYPE_PATTERNS.values()
    )
    is_bigint = is_integer & value.try_cast("bigint").isNotNull()
    mask = F.when(is_bigint, 0b011).when(is_decimal, 0b010).when(is_boolean, 0b100)
    return mask.when(value.isNotNull(), 0)


def infer_types(raw_df: DataFrame, always_text: Collection[str] = ()) -> dict[str, str]:
    """Infer each column's type in one pass, as the first that matches all its untrimmed values."""
    masks = raw_df.agg(
        *(
            F.bit_and(_matching_types_mask(_nan_to_null(name)))
            for name in raw_df.columns
        )
    ).first()

    def mask_to_type(mask: int | None) -> str:
        if mask is None:
            return _ALL_NULL_COLUMN_TYPE
        return next(
            (dtype for bit, dtype in enumerate(_TYPE_PATTERNS) if mask >> bit & 1),
            "string",
        )

    column_masks = zip(raw_df.columns, masks)
    return {
        name: "string" if name in always_text else mask_to_type(mask)
        for name, mask in column_masks
    }


def read_with_inferred_schema(
    spark: SparkSession, path: str, always_text: Collection[str] = ()
) -> DataFrame:
    """Read all columns, inferring each as bigint, double, boolean or string.

    Empty fields and NaN become null. Dates and the columns in ``always_text`` remain strings. An
    all-null column is inferred as double.
    """
    raw_df = read_as_strings(spark, path)
    types = infer_types(raw_df, always_text)
    return raw_df.select(
        *(_nan_to_null(name).cast(dtype).alias(name) for name, dtype in types.items())
    )


def _cast_or_raise(name: str, dtype: str, path: str) -> Column:
    if dtype == "string":
        return quoted_col(name)
    raw_value = _nan_to_null(name)
    normalized = (
        F.regexp_extract(raw_value, _WHOLE_NUMBER_PATTERN, 1)
        if dtype in ("int", "bigint")
        else raw_value
    )
    error_message = F.concat(
        F.lit(f"{path}: {name} must be of type {dtype}, but holds "), raw_value
    )
    return F.when(
        raw_value.isNotNull(),
        F.coalesce(normalized.try_cast(dtype), F.raise_error(error_message)),
    )


def read_columns(spark: SparkSession, path: str, types: Mapping[str, str]) -> DataFrame:
    """Read and cast the columns in ``types``, matched by header name. Other columns are ignored.

    No types are inferred, so a string such as ``07`` is preserved. A missing column fails
    immediately; a malformed value, such as a fraction in an integer column, fails when evaluated.
    """
    raw_df = read_as_strings(spark, path)
    if missing := [name for name in types if name not in raw_df.columns]:
        raise SchemaError(f"{path} lacks the columns: {', '.join(missing)}")
    return raw_df.select(
        *(
            _cast_or_raise(name, dtype, path).alias(name)
            for name, dtype in types.items()
        )
    )
