"""Column-level data profiling for any DataFrame."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType, StringType, StructField

from seatcast.functions.columns import quoted_col
from seatcast.operators.joins import fill_missing_groups


def _normalize_value(ordinal: int, field: StructField) -> Column:
    """Convert a value of any type to a common struct schema that keeps distinct values distinct."""
    value = quoted_col(field.name)
    dtype = field.dataType
    is_numeric = isinstance(dtype, NumericType)
    casts = {
        "whole": ("bigint", isinstance(dtype, IntegralType)),
        "number": ("double", is_numeric),
        "text": ("string", isinstance(dtype, StringType)),
        "other": ("string", not is_numeric and not isinstance(dtype, StringType)),
    }
    typed_cols = (
        (value if applies else F.lit(None)).cast(to_type).alias(name)
        for name, (to_type, applies) in casts.items()
    )
    return F.struct(
        F.lit(ordinal).alias("place"), value.isNull().alias("missing"), *typed_cols
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return ``type``, ``n_rows``, ``n_missing`` and exact ``n_distinct`` per ``column_name``.

    Numeric columns also get ``min_value`` and ``max_value``, and string columns get ``n_chars``,
    their total length in code points. All columns are profiled in one scan, and duplicate values
    are partially aggregated before the shuffle.
    """
    fields = df.schema.fields
    unpivoted_df = df.select(
        F.inline(F.array(*(_normalize_value(*item) for item in enumerate(fields))))
    )
    value_counts_df = unpivoted_df.groupBy(*unpivoted_df.columns).count()
    stats_df = value_counts_df.groupBy("place").agg(
        F.expr("sum(count) AS n_rows"),
        F.expr("sum(if(missing, count, 0)) AS n_missing"),
        F.expr("count_if(NOT missing) AS n_distinct"),
        F.expr("min(number) AS min_value"),
        F.expr("max(number) AS max_value"),
        F.expr("sum(count * length(text)) AS n_chars"),
    )
    schema_df = df.sparkSession.createDataFrame(
        [(ordinal, *name_and_type) for ordinal, name_and_type in enumerate(df.dtypes)],
        "place int, column_name string, type string",
    )
    count_cols = ["n_rows", "n_missing", "n_distinct"]
    filled_df = fill_missing_groups(stats_df, schema_df.select("place"), count_cols)
    return schema_df.join(filled_df, "place").orderBy("place").drop("place")
