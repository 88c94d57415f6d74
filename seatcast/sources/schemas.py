"""Schemas and expected primary keys of the twelve source tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame


class SchemaError(ValueError):
    """Raised when a declared column is missing from a source or has the wrong type."""


@dataclass(frozen=True)
class TableSpec:
    """Required schema of a source table. ``key`` should be unique, but this is not enforced."""

    name: str
    key: tuple[str, ...]
    ddl: str

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split() for column in self.ddl.split(","))

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns of ``df``, or raise a ``SchemaError`` listing mismatches."""
        actual_types = dict(df.dtypes)
        errors = [
            f"column {column} is {actual_types.get(column, 'missing')}, expected {expected_type}"
            for column, expected_type in self.types.items()
            if actual_types.get(column) != expected_type
        ]
        if errors:
            raise SchemaError(f"table {self.name}: {'; '.join(errors)}")
        return df if list(actual_types) == list(self.types) else df.select(*self.types)


_TABLE_SPECS = (
    TableSpec(
        "applicants",
        ("applicant_id",),
        """applicant_id string, home_lat double, home_lon double, best_offer_id string,
        best_offer_rank int, offer_status string, uniform_ordered_date date, ell string,
        homeless boolean, recruiter_first string, recruiter_last string, archived boolean""",
    ),
    TableSpec(
        "contacts",
        ("contact_id",),
        """contact_id string, enrollee_id bigint, applicant_id string, utm_source string,
        utm_medium string, utm_campaign string""",
    ),
    TableSpec(
        "applications",
        ("application_id",),
        """application_id string, application_name string, applicant_id string, parent_id string,
        grade string, status string, ineligibility_reason string, record_type string,
        archived boolean""",
    ),
    TableSpec(
        "offers",
        ("offer_id",),
        """offer_id string, application_id string, site_id string, offer_date date,
        program_rank int, priority_group string""",
    ),
    TableSpec(
        "staff_sheets",
        ("sheet", "record_key"),
        "sheet string, record_key string, verified_parent string",
    ),
    TableSpec(
        "daily_status",
        ("enrollee_id", "status_date"),
        """enrollee_id bigint, status_date date, attendance_status string, excused boolean,
        in_session boolean, loaded_at timestamp_ntz""",
    ),
    TableSpec(
        "enrollee_info",
        ("enrollee_id",),
        "enrollee_id bigint, preregistered string, exit_reason_id int",
    ),
    TableSpec(
        "event_log",
        ("contact_ref", "event_name"),
        """contact_ref string, event_name string, event_type string, status string,
        checked_in timestamp_ntz, date_rsvped string""",
    ),
    TableSpec(
        "current_offers",
        ("application_id",),
        """application_id string, application_name string, application_date date,
        site_short_name string, grade string, home_lat double, home_lon double, parent_id string,
        priority_group string, best_offer_rank int, has_current_offer boolean""",
    ),
    TableSpec(
        "sites",
        ("site_id",),
        "site_id string, site_name string, site_code string, pooled boolean, late_opening boolean",
    ),
    TableSpec(
        "tracts",
        ("boro_int", "census_tract_int"),
        "boro_int bigint, census_tract_int bigint, lat double, lon double",
    ),
    TableSpec(
        "commutes",
        ("boro_int", "census_tract_int", "site_code"),
        """boro_int bigint, census_tract_int bigint, site_code string, time_walking_min string,
        time_transit_min string, time_driving_min string""",
    ),
)

TABLES = {spec.name: spec for spec in _TABLE_SPECS}
