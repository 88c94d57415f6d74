"""Map home coordinates to census tracts and look up commute times to school."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatcast.config import Season
from seatcast.functions.columns import coerce_numeric, fill_missing, replace_outliers
from seatcast.operators.joins import broadcast_if_small, lookup_join
from seatcast.operators.nearest import NearestPointIndex
from seatcast.session import run_concurrently, materialize
from seatcast.sources.catalog import Sources

GEOGRAPHY_TABLES = frozenset({"sites", "tracts", "commutes"})

TRACT_KEYS = ("boro_int", "census_tract_int")
HOME_LATITUDE = "students_home__latitude__s"
HOME_LONGITUDE = "students_home__longitude__s"
ENRICHED_COLUMNS = (
    "school",
    "scholar_grade",
    "latitude",
    "longitude",
    *TRACT_KEYS,
    "commute_time",
)


def site_commute_times(sources: Sources) -> DataFrame:
    """Return commute minutes per tract and site name, using the faster of walking and transit."""
    site_names_df = sources["sites"].select("site_code", "site_name")
    modes = ("walking_min", "transit_min", "driving_min")
    return (
        sources["commutes"]
        .join(site_names_df, "site_code")
        .select(
            *TRACT_KEYS,
            "site_name",
            *(coerce_numeric(f"time_{m}").alias(m) for m in modes),
        )
        .withColumn("commute_time", F.least("walking_min", "transit_min"))
    )


def build_tract_index(tracts: DataFrame) -> NearestPointIndex:
    return NearestPointIndex(tracts, "lat", "lon", TRACT_KEYS)


def with_tract(
    df: DataFrame,
    lat_col: str,
    lon_col: str,
    tract_index: NearestPointIndex,
    season: Season,
) -> DataFrame:
    """Add imputed ``latitude`` and ``longitude``, the nearest tract and the ``distance`` to it."""
    imputed_df = df.withColumns(
        {
            "latitude": fill_missing(lat_col, season.default_latitude),
            "longitude": fill_missing(lon_col, season.default_longitude),
        }
    )
    return tract_index.attach(imputed_df, "latitude", "longitude")


def _build_commute_lookup(sources: Sources) -> DataFrame:
    routes_df = site_commute_times(sources).selectExpr(
        *TRACT_KEYS,
        "site_name AS accepted_school",
        "commute_time AS listed_commute",
        "true AS has_route",
    )
    return broadcast_if_small(
        materialize(routes_df), F.octet_length("accepted_school") + 56
    )


class Geography:
    """Tract, commute and school lookup tables, built once and reused across cohorts.

    This is city-level reference data, so it does not grow with the number of applicants. As long
    as it is small enough to broadcast, a cohort or stream can be enriched without being shuffled.
    """

    def __init__(self, sources: Sources, season: Season):
        self._season = season
        self._points, self._commutes = run_concurrently(
            sources.spark,
            lambda: build_tract_index(sources["tracts"]),
            lambda: _build_commute_lookup(sources),
        )
        pooled_df = sources["sites"].filter("pooled")
        self._pooled = pooled_df.selectExpr(
            "site_name AS accepted_school", "pooled"
        ).distinct()

    def with_commutes(self, cohort: DataFrame) -> DataFrame:
        """Add the tract and left join its routes to ``accepted_school``, one row per route.

        ``listed_commute`` is the source value. ``commute_time`` has outliers replaced with the
        default, and stays null where the time is unknown.
        """
        season = self._season
        located_df = with_tract(
            cohort, HOME_LATITUDE, HOME_LONGITUDE, self._points, season
        )
        joined_df = located_df.join(
            self._commutes, [*TRACT_KEYS, "accepted_school"], "left"
        )
        listed_commute = F.col("listed_commute")
        commute_time = replace_outliers(
            listed_commute, season.commute_limit, season.default_commute
        )
        return joined_df.withColumn("commute_time", commute_time)

    def with_tree_inputs(self, df: DataFrame) -> DataFrame:
        """Prepare ``with_commutes`` output for tree models: impute commutes and pool schools."""
        season = self._season
        school = F.when(F.col("pooled"), season.pooled_school).otherwise(
            F.col("accepted_school")
        )
        return lookup_join(df, self._pooled, ["accepted_school"]).withColumns(
            {
                "school": school,
                "scholar_grade": F.col("grade"),
                "commute_time": fill_missing("commute_time", season.default_commute),
            }
        )

    def enrich(self, cohort: DataFrame) -> DataFrame:
        """Return ``cohort`` with ``ENRICHED_COLUMNS`` appended."""
        enriched_df = self.with_tree_inputs(self.with_commutes(cohort))
        return enriched_df.select(*cohort.columns, *ENRICHED_COLUMNS)
