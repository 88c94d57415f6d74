"""Data-quality audits for dropped rows, duplicates and imputed values."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatcast.config import Season
from seatcast.operators.joins import ROWS_PER_TASK, lookup_join, choose_partition_count
from seatcast.plans.cohorts import offers_as_of, season_history, trainable_offers
from seatcast.plans.engagement import EVENT_ROW_COUNT_EXPR, engagement_patterns
from seatcast.plans.geography import (
    HOME_LATITUDE,
    HOME_LONGITUDE,
    TRACT_KEYS,
    Geography,
    site_commute_times,
)
from seatcast.plans.offers import eligible_applications, is_accepted, labelled_offers
from seatcast.session import run_concurrently, materialize
from seatcast.sources.catalog import Sources
from seatcast.sources.schemas import TABLES

FUNNEL_STAGES = (
    "all",
    "accepted",
    "eligible",
    "linked",
    "offered",
    "in_cohort",
    "attended",
)

# Sources that generate their own record ids, so duplicate keys are rare.
_RECORD_TABLES = frozenset({"applicants", "applications", "offers", "sites"})

_KEY_BUCKETS = 4096

# A key is hot if it accounts for more than this fraction of one task's rows.
_HOT_SHARE = 0.1


def _count_rows_by_key(
    table: DataFrame, key: Sequence[str], rows: int | None = None
) -> DataFrame:
    """Count the total rows (``n``) and distinct rows (``variants``) per key.

    Nearly all rows and keys are unique, so map-side aggregation would hold entire input splits in
    memory. Large tables are therefore repartitioned into bounded-size partitions first. Keys are
    salted with a row hash (``_lot``), so a hot key reaches its final task as one row per salt.
    """
    agg_exprs = (F.expr("sum(count) AS n"), F.expr("count(*) AS variants"))
    rows = table.count() if rows is None else rows
    if rows <= ROWS_PER_TASK:
        return table.groupBy(*table.columns).count().groupBy(*key).agg(*agg_exprs)
    num_partitions = choose_partition_count(table.sparkSession, rows)
    salted_df = table.withColumn(
        "_lot", F.pmod(F.xxhash64(*table.columns), num_partitions)
    )
    distinct_df = (
        salted_df.repartition(num_partitions, *key, "_lot")
        .groupBy(*salted_df.columns)
        .count()
    )
    partial_df = (
        distinct_df.groupBy(*key, "_lot")
        .agg(*agg_exprs)
        .repartition(num_partitions, *key)
    )
    return partial_df.groupBy(*key).agg(
        F.expr("sum(n) AS n"), F.expr("sum(variants) AS variants")
    )


def _flag_first_occurrences(
    table: DataFrame, key: Sequence[str], rows: int
) -> DataFrame:
    """Flag the first occurrence of each key (``keys``) and of each distinct row (``variants``).

    Every row gets ``n`` = 1. Duplicate rows share a key, so one shuffle by key is enough for both
    flags. The input must not contain hot keys.
    """
    window = Window.partitionBy(*key).orderBy(*table.columns)
    row_number = F.row_number().over(window)
    rank = F.rank().over(window)
    return table.repartition(
        choose_partition_count(table.sparkSession, rows), *key
    ).select(
        *key,
        F.lit(1).alias("n"),
        (row_number == 1).cast("int").alias("keys"),
        (row_number == rank).cast("int").alias("variants"),
    )


def _skew_aware_row_counts(table: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return partial counts of rows (``n``), distinct rows (``variants``) and ``keys`` by key.

    Summing the partial counts for a key gives its totals, with ``keys`` equal to 1. Only hot keys
    need the second shuffle in ``_count_rows_by_key``. They are detected by counting rows in a fixed
    number of hash buckets: other keys are spread evenly, so a hot key's bucket is an outlier.
    """
    bucket = F.pmod(F.xxhash64(*key), _KEY_BUCKETS)
    bucket_sizes = dict(table.groupBy(bucket).count().collect())
    rows = sum(bucket_sizes.values())
    min_size = min(bucket_sizes.get(i, 0) for i in range(_KEY_BUCKETS))
    threshold = min_size + _HOT_SHARE * rows / choose_partition_count(
        table.sparkSession, rows
    )
    hot_buckets = {i: size for i, size in bucket_sizes.items() if size > threshold}
    is_hot = bucket.isin(*hot_buckets)
    hot_rows = sum(hot_buckets.values())
    hot_df = _count_rows_by_key(table.filter(is_hot), key, hot_rows).withColumn(
        "keys", F.lit(1)
    )
    non_hot_df = _flag_first_occurrences(table.filter(~is_hot), key, rows - hot_rows)
    return non_hot_df.unionByName(hot_df)


def _key_findings(name: str, table: DataFrame) -> DataFrame:
    key = TABLES[name].key
    has_null_key = " OR ".join(f"{column} IS NULL" for column in key)
    return _skew_aware_row_counts(table, key).selectExpr(
        f"'{name}' AS table_name",
        "coalesce(sum(n), 0) AS n_rows",
        f"coalesce(sum(if({has_null_key}, n, 0)), 0) AS null_keys",
        f"coalesce(sum(if({has_null_key}, 0, n - keys)), 0) AS repeated_keys",
        "coalesce(sum(n - variants), 0) AS repeated_rows",
    )


def _audit_table(name: str, table: DataFrame) -> DataFrame:
    """Audit one source table, trying a key-only scan first for ``_RECORD_TABLES``.

    If all keys are unique, including null keys, there can be no duplicate rows, so the other
    columns need not be read.
    """
    if name in _RECORD_TABLES:
        key_audit = _key_findings(name, table.select(*TABLES[name].key)).toArrow()
        if key_audit["repeated_rows"].to_pylist() == [0]:
            return table.sparkSession.createDataFrame(key_audit)
    return _key_findings(name, table)


def audit_sources(sources: Sources) -> DataFrame:
    """Count the rows, null keys, duplicate keys and duplicate rows in each source table."""
    audits = (
        partial(_audit_table, name, table) for name, table in sources.tables.items()
    )
    return reduce(DataFrame.unionByName, run_concurrently(sources.spark, *audits))


def cohort_funnel(sources: Sources, season: Season) -> DataFrame:
    """Count the distinct applicants remaining after each training cohort filter."""
    eligible_df = eligible_applications(sources["applications"], season).select(
        "applicant_id"
    )
    applicants_df = sources["applicants"].join(
        eligible_df.distinct().withColumn("has_eligible", F.lit(True)),
        "applicant_id",
        "left",
    )
    labelled_df = materialize(labelled_offers(sources, season))
    linked_df = labelled_df.select("applicant_id", "first_offer_date").distinct()
    history_df = trainable_offers(
        labelled_df, engagement_patterns(sources, season), sources, season
    )
    cohort = offers_as_of(history_df, season.as_of)
    count_dfs = (
        applicants_df.agg(
            F.count("*").alias("all"),
            F.count_if(is_accepted()).alias("accepted"),
            F.count_if(is_accepted() & F.col("has_eligible")).alias("eligible"),
        ),
        linked_df.agg(
            F.count("*").alias("linked"),
            F.count_if(F.col("first_offer_date") <= F.lit(season.as_of)).alias(
                "offered"
            ),
        ),
        cohort.groupBy("id")
        .agg(F.expr("max(yield) = 1 AS came"))
        .agg(F.count("*").alias("in_cohort"), F.count_if("came").alias("attended")),
    )
    stages_df = reduce(
        DataFrame.unionByName,
        (df.unpivot([], None, "stage", "n_applicants") for df in count_dfs),
    )
    step = F.array_position(F.lit(list(FUNNEL_STAGES)), F.col("stage")).cast("int")
    return stages_df.select(step.alias("step"), "stage", "n_applicants")


def audit_duplicate_offers(
    sources: Sources, geography: Geography, season: Season
) -> DataFrame:
    """Return applicants with multiple enriched training rows, and the four join fan-out factors.

    An applicant's rows are the cross product of their labelled offers, referral sheet rows, event
    rows and routes, so each factor can be computed from the cohort before duplicates are expanded.
    """
    cohort = offers_as_of(season_history(sources, season), season.as_of)
    route_keys = [*TRACT_KEYS, "accepted_school"]
    by_pattern = (
        geography.with_commutes(cohort)
        .groupBy("id", *route_keys, "pattern")
        .agg(
            F.expr("sum(copies) AS n_rows"),
            F.expr("count(DISTINCT struct(enrollee_id, priority_group)) AS n_labelled"),
            F.expr(
                """max(if(referred, referral_lines, 0)) + max(if(referred, 0, referral_lines))
            AS n_channels"""
            ),
            F.expr(f"max({EVENT_ROW_COUNT_EXPR}) AS n_event_rows"),
        )
    )
    agg_fns = {
        "n_rows": F.sum,
        "n_labelled": F.max,
        "n_channels": F.max,
        "n_event_rows": F.sum,
    }
    totals_df = by_pattern.groupBy("id", *route_keys).agg(
        *(fn(c).alias(c) for c, fn in agg_fns.items())
    )
    commutes_df = site_commute_times(sources).withColumnRenamed(
        "site_name", "accepted_school"
    )
    route_counts_df = commutes_df.groupBy(*route_keys).count()
    duplicates_df = lookup_join(
        totals_df.filter("n_rows > 1"), route_counts_df, route_keys
    )
    return duplicates_df.selectExpr("id", *agg_fns, "coalesce(count, 1) AS n_commutes")


def commute_coverage(
    cohort: DataFrame, geography: Geography, season: Season
) -> DataFrame:
    """Count offers per school with a measured commute, and break down the rest by reason."""
    listed_commute = F.col("listed_commute")
    is_measured = listed_commute <= season.commute_limit
    return (
        geography.with_commutes(cohort)
        .groupBy("accepted_school")
        .agg(
            F.count("*").alias("n_rows"),
            F.expr("count_if(has_route IS NULL) AS n_no_match"),
            F.expr("count_if(has_route AND listed_commute IS NULL) AS n_unreadable"),
            F.count_if(~is_measured).alias("n_over_limit"),
            F.count_if(is_measured).alias("n_measured"),
            F.count_if(F.isnull(HOME_LATITUDE) | F.isnull(HOME_LONGITUDE)).alias(
                "n_default_point"
            ),
            F.avg(F.when(is_measured, listed_commute)).alias("mean_measured"),
        )
    )
