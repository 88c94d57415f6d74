"""Queries for home locations, census tracts and commute times."""

from pyspark.sql import DataFrame, SparkSession

from seatcast.config import SEASON, Season
from seatcast.plans import geography, reports
from seatcast.queries.support import load_enriched_scoring
from seatcast.sources.catalog import Sources


def nearest_tract(
    spark: SparkSession, data_dir: str, season: Season = SEASON
) -> DataFrame:
    """Find the census tract whose reference point is nearest to each applicant's home."""
    sources = Sources.from_parquet(spark, data_dir, ["applicants", "tracts"])
    tract_index = geography.build_tract_index(sources["tracts"])
    matched_df = geography.with_tract(
        sources["applicants"], "home_lat", "home_lon", tract_index, season
    )
    return matched_df.select(
        "applicant_id", "latitude", "longitude", *geography.TRACT_KEYS, "distance"
    )


def site_commute_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parsed travel times and the fastest option for each tract and school name."""
    sources = Sources.from_parquet(spark, data_dir, ["sites", "commutes"])
    return geography.site_commute_times(sources)


def approx_commute_quantiles(
    spark: SparkSession, data_dir: str, season: Season = SEASON
) -> DataFrame:
    """Approximate the p50, p90 and p99 commute time for each school's open offers."""
    return reports.commute_quantiles(load_enriched_scoring(spark, data_dir, season))
