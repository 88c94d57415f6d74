"""Column expressions that derive family engagement features from event log rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from seatcast.config import Season
from seatcast.functions.columns import date_prefix, to_flag, id_after_delimiter

VIRTUAL = "Virtual Event"
IN_PERSON = "In-Person Event"


def event_contact_id() -> Column:
    """Extract the contact id from a registration's ``Contact:<id>`` reference."""
    return id_after_delimiter("contact_ref")


def is_checkin() -> Column:
    return F.col("status") == "checkin_yes"


def event_bucket(season: Season) -> Column:
    """Categorise an event by its free-text name and type, ignoring case. The first match wins."""
    name = F.lower("event_name")
    is_virtual = F.lower("event_type").endswith("webinars") | (
        name == season.welcome_title.lower()
    )
    return (
        F.when(name.contains("uniform"), "Uniform Fitting")
        .when(name.contains("orientation"), "Orientation")
        .when(is_virtual, VIRTUAL)
        .when(name == "summer intensive", "Summer Intensive")
        .otherwise(IN_PERSON)
    )


def event_signals(season: Season) -> dict[str, Column]:
    """Return a registration's engagement flags and orientation times. Matching is case-sensitive."""
    name = F.col("event_name")
    status = F.col("status")
    checked_in = is_checkin()
    rsvped = status == "rsvp_yes"
    attended = checked_in | (status == "checkin_no")
    is_orientation = (name == season.orientation_title) & (
        F.col("event_type") == season.orientation_type
    )
    is_new_family_event = name.contains("New Family") | name.startswith(
        season.network_name
    )
    return {
        "rsvp": to_flag(attended | rsvped),
        "attended": to_flag(attended),
        "orientation_checkin": to_flag(is_orientation & checked_in),
        "orientation_check_in_time": F.when(
            is_orientation & checked_in, F.col("checked_in")
        ),
        "orientation_rsvp": to_flag(is_orientation & rsvped),
        "orientation_rsvp_date": F.when(
            is_orientation & rsvped, date_prefix("date_rsvped")
        ),
        "community_support_day": to_flag(
            checked_in & name.startswith("Community Support Day")
        ),
        "new_family_day": to_flag(
            checked_in & is_new_family_event & ~name.contains("Orientation")
        ),
    }
