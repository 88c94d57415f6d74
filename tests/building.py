"""Builders for small source tables used in tests. All people, schools and IDs are synthetic."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from seatcast.sources.catalog import Sources
from seatcast.sources.schemas import TABLES

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Default column values, which tests can override. All other columns default to null.
_DEFAULT_ROW_VALUES = {
    "applicants": {"offer_status": "Accepted", "archived": False, "best_offer_rank": 1},
    "applications": {
        "status": "Submitted",
        "record_type": "STANDARD",
        "archived": False,
    },
    "offers": {"site_id": "elm", "offer_date": date(2023, 4, 1), "program_rank": 1},
    "daily_status": {
        "status_date": date(2023, 8, 14),
        "attendance_status": "P",
        "excused": False,
        "in_session": True,
        "loaded_at": datetime(2023, 8, 15, 2),
    },
    "enrollee_info": {"preregistered": "No"},
    "current_offers": {
        "has_current_offer": True,
        "site_short_name": "Elm",
        "grade": "K",
    },
    "sites": {"pooled": False, "late_opening": False},
    "commutes": {"boro_int": 1, "census_tract_int": 100, "site_code": "ELM"},
}

ORIENTATION_EVENT = {
    "event_name": "Org Orientation",
    "event_type": "Prospective Family In-Person Events",
}


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in TABLES[name].types.items()}
    )
    assert all(row.keys() <= set(schema.names) for row in rows)
    return pa.Table.from_pylist(
        [{**_DEFAULT_ROW_VALUES.get(name, {}), **row} for row in rows], schema
    )


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    values = [tuple(row.values()) for row in make_arrow_table(name, rows).to_pylist()]
    return spark.createDataFrame(values, TABLES[name].ddl).coalesce(1)


def make_attendance_rows(
    pupil_id: int | None, num_days: int, **overrides
) -> list[dict]:
    days = [date(2023, 8, 14) + timedelta(days=n) for n in range(num_days)]
    return [{"enrollee_id": pupil_id, "status_date": day, **overrides} for day in days]


class Town:
    """Test data builder for all twelve source tables, seeded with one school and one tract."""

    def __init__(self):
        self.rows = {name: [] for name in TABLES}
        self.add("sites", site_id="elm", site_name="Org Elm", site_code="ELM")
        self.add("tracts", boro_int=1, census_tract_int=100, lat=40.78, lon=-73.97)
        self.add("commutes", time_walking_min="25", time_transit_min="18")

    def add(self, name: str, **row) -> "Town":
        self.rows[name].append(row)
        return self

    def family(
        self, n: int, days=0, child=(), application=(), offer=(), parent=()
    ) -> "Town":
        """Add child ``S<n>`` (enrollee n), accepted on application ``A<n>`` of parent ``P<n>``."""
        ids = {"application_id": f"A{n}", "applicant_id": f"S{n}"}
        application_fields = {
            "application_name": f"N{n}",
            "parent_id": f"P{n}",
            "grade": "K",
        }
        self.add(
            "applicants",
            **{"applicant_id": f"S{n}", "best_offer_id": f"O{n}", **dict(child)},
        )
        self.add("applications", **{**ids, **application_fields, **dict(application)})
        self.add(
            "offers", **{"offer_id": f"O{n}", "application_id": f"A{n}", **dict(offer)}
        )
        self.add("contacts", contact_id=f"C{n}", applicant_id=f"S{n}", enrollee_id=n)
        self.add("contacts", contact_id=f"P{n}", **dict(parent))
        self.add("enrollee_info", enrollee_id=n)
        self.rows["daily_status"] += make_attendance_rows(n, days)
        return self

    def write(self, folder: Path) -> str:
        for name, rows in self.rows.items():
            pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")
        return str(folder)

    def sources(self, spark: SparkSession, folder: Path) -> Sources:
        return Sources.from_parquet(spark, self.write(folder))


def make_edge_case_town() -> Town:
    """Build a dataset where each family covers one edge case. The corrupt values are deliberate."""
    town = Town()
    nan = float("nan")
    infinity = float("inf")
    town.add("sites", site_id="oak", site_name="Org Oak", site_code="ELM", pooled=True)
    town.add("sites", site_id="oak2", site_name="Org Oak", site_code="OAK")
    town.add("sites", site_id="new", site_name="Org New", late_opening=True)
    town.add("sites", site_id="new2", site_name="Org New")
    town.add("tracts", boro_int=2, census_tract_int=7, lat=41.0, lon=-73.0)
    town.add("tracts", boro_int=2, census_tract_int=5, lat=41.0, lon=-73.0)
    town.add("tracts", boro_int=0, census_tract_int=1, lat=nan, lon=-73.0)
    town.add(
        "commutes",
        site_code="OAK",
        time_walking_min="12d",
        time_transit_min="\t1.5e1\n",
    )
    for minutes in ("0", "-1", "120", "120.5", "NaN", ".5", "7."):
        town.add("commutes", boro_int=2, census_tract_int=5, time_transit_min=minutes)

    distant_home = {"home_lat": 41.0, "home_lon": -73.1}
    may_first = date(2023, 5, 1)
    town.family(
        1,
        5,
        child={"uniform_ordered_date": date(2023, 4, 11), "ell": "Yes", **distant_home},
    )
    town.family(
        2, 4, child={"home_lat": nan, "home_lon": -73.0}, application={"grade": "5"}
    )
    town.family(3, 9, offer={"site_id": "oak2"}, application={"grade": "5\n"})
    town.family(4, 5, offer={"site_id": "new2"}).family(5, 5, offer={"site_id": "gone"})
    town.family(6, 5, offer={"site_id": None, "offer_date": may_first})
    town.family(7, offer={"offer_date": None})
    town.family(8, 5, child={"best_offer_id": "O1"}).family(
        9, child={"best_offer_rank": None}
    )
    town.family(
        10, 5, child={"recruiter_first": "QUICK", "recruiter_last": ' "a",\\\n é '}
    )
    town.family(11, 5, application={"application_name": "N10", "grade": ""})
    town.family(12, 6, application={"parent_id": "stranger", "grade": "07"})
    town.family(
        13, application={"parent_id": None, "grade": None}, child={"homeless": True}
    )
    town.family(14, 5, parent={"utm_source": "google", "utm_medium": "cpc"})

    town.add("contacts", contact_id="C10b", applicant_id="S10")
    town.add("contacts", contact_id="P10").add(
        "enrollee_info", enrollee_id=3, exit_reason_id=78
    )
    town.add(
        "offers", offer_id="O10b", application_id="A10", priority_group="Child of Staff"
    )
    town.add("offers", offer_id="lost1", offer_date=may_first).add(
        "offers", offer_id="lost2"
    )
    for verification_status in ("Verified", "Verified", "Pending", None):
        town.add(
            "staff_sheets",
            sheet="referral",
            record_key="N10",
            verified_parent=verification_status,
        )
    for key in ("P10", "P10", "stranger", "P2", None):
        town.add("staff_sheets", sheet="checkin", record_key=key)

    checkin_fields = {
        "status": "checkin_yes",
        "checked_in": datetime(2023, 4, 11, 23, 59),
    }
    town.add(
        "event_log", contact_ref="Contact:P10", **ORIENTATION_EVENT, **checkin_fields
    )
    town.add("event_log", contact_ref="P1", event_name="Org Tour", status="checkin_yes")
    town.add(
        "event_log",
        contact_ref="P1",
        **ORIENTATION_EVENT,
        status="rsvp_yes",
        date_rsvped="",
    )
    town.add(
        "event_log", contact_ref="a:b:P3", event_type="WEBINARS", status="checkin_no"
    )
    town.add("event_log", **checkin_fields).add("event_log")
    town.rows["daily_status"] += make_attendance_rows(None, 6) + make_attendance_rows(
        2, 3, attendance_status="p"
    )

    for n, (school, grade) in enumerate(
        [("Oak", "4"), ("Elm", None), (None, "10"), ("", "")]
    ):
        offer = {"site_short_name": school, "grade": grade, "best_offer_rank": n}
        town.add(
            "current_offers", application_id="B1", application_name=' x,"y" ', **offer
        )
    town.add(
        "current_offers",
        application_id="B2",
        priority_group="Child of Staff",
        **distant_home,
    )
    town.add("current_offers", application_id="B3", home_lat=infinity, home_lon=nan)
    town.add("current_offers", application_id="B4", has_current_offer=None)
    return town


def make_key_collision_town(seed: int, num_families: int = 150) -> Town:
    """Build a dataset that samples names and IDs from small pools, so all join keys collide."""
    town, rng = Town(), random.Random(seed)
    family_ids = range(100, 100 + num_families)

    def choice_or_null(*values):
        return None if rng.random() < 0.1 else rng.choice(values)

    def random_key(prefix: str) -> str | None:
        return choice_or_null(
            *(f"{prefix}{n}" for n in family_ids[: num_families // 2]), ""
        )

    def random_date() -> date | None:
        return choice_or_null(
            *(
                date(2023, 4, 11) + timedelta(days=d)
                for d in (-40, -7, -1, 0, 1, 19, 20)
            )
        )

    def random_offer() -> dict:
        priority = choice_or_null("Child of Staff", "In District", "child of staff")
        placement = {
            "site_id": choice_or_null("elm", "elm", "oak", "new"),
            "program_rank": choice_or_null(1, 2),
        }
        return {"offer_date": random_date(), "priority_group": priority, **placement}

    def random_home() -> dict:
        return {
            "home_lat": choice_or_null(41.0, 40.78, -0.0),
            "home_lon": choice_or_null(-73.0, -73.97, 0.0),
        }

    town.rows["sites"].clear()
    for n in family_ids:
        grade = choice_or_null("K", "4", "5", "6", "PK", "k")
        event_date = random_date()
        recruiter = {
            "recruiter_first": choice_or_null("Odalie", "quick", ""),
            "recruiter_last": "Vantrek",
        }
        child = {
            "best_offer_rank": choice_or_null(1, 2),
            "uniform_ordered_date": random_date(),
            **recruiter,
        }
        application_fields = {
            "application_name": random_key("N") or "N",
            "parent_id": random_key("P"),
        }
        town.family(
            n,
            rng.randint(3, 6),
            child | random_home(),
            application_fields | {"grade": grade},
            random_offer(),
        )
        town.add(
            "offers",
            offer_id=f"again{n}",
            application_id=random_key("A"),
            **random_offer(),
        )
        pupil_keys = {
            "applicant_id": random_key("S"),
            "enrollee_id": choice_or_null(*family_ids),
        }
        town.add("contacts", contact_id=f"twin{n}", **pupil_keys)
        town.add(
            "staff_sheets",
            sheet=rng.choice(["referral", "checkin"]),
            record_key=random_key(rng.choice("NP")),
            verified_parent=choice_or_null("Verified", "Pending"),
        )
        town.add(
            "event_log",
            contact_ref=random_key(rng.choice(["P", "Contact:P"])),
            event_name=choice_or_null(
                "Org Orientation", "New Family Day", "Community Support Day 1"
            ),
            event_type=choice_or_null(ORIENTATION_EVENT["event_type"], "Webinars"),
            status=choice_or_null("rsvp_yes", "checkin_yes", "checkin_no"),
            checked_in=event_date
            and datetime(event_date.year, event_date.month, event_date.day, 12),
            date_rsvped=choice_or_null("2023-06-16 15:39:47", "06/01/2023 09:00"),
        )
        school = {
            "site_short_name": choice_or_null("Elm", "Oak", "New"),
            "grade": grade,
        }
        town.add(
            "current_offers", application_id=f"B{n % 40}", **school, **random_home()
        )
    return town
