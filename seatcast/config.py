"""Per-season admissions configuration: dates, value lists and thresholds."""

import json
from dataclasses import dataclass, fields, replace
from datetime import date, timedelta


@dataclass(frozen=True)
class Season:
    """Business rules and run date for an admissions season."""

    run_date: date = date(2024, 4, 10)
    lookback_days: int = 365
    lottery_date: date = date(2024, 4, 4)
    network_name: str = "Org"

    # Filters that select applications and offers for training.
    ineligible_reasons: tuple[str, ...] = (
        "Age - Too Old",
        "Age - Too Young",
        "Test Application",
        "Ineligible",
        "Duplicate",
        "No Proof",
    )
    excluded_record_type: str = "EXCLUDED"
    late_opening_cutoff: date = date(2023, 5, 1)

    # Criteria for counting a pupil as having attended.
    school_start: date = date(2023, 8, 14)
    min_days: int = 5
    void_exit_reason: int = 78

    # Lottery priorities that indicate an existing family connection to the school, and the
    # grades with a summer programme last season and this season.
    sibling_priorities: tuple[str, ...] = (
        "Sibling Attending Same School",
        "Sibling Attending Co-Located School",
        "Child of Staff",
    )
    last_summer_grades: tuple[str, ...] = ("5", "6")
    summer_grades: tuple[str, ...] = ("4", "5", "6")

    # Inclusive grade ranges used by the numeric models.
    elementary_grades: tuple[int, int] = (0, 4)
    middle_grades: tuple[int, int] = (5, 5)

    # Field team recruiter names, including spelling variants families use, and key event titles.
    recruiters: tuple[str, ...] = (
        "Odalie Vantreck",
        "Odalie Vantrek",
        "Brannoch Yelverby",
        "Zéphira Oskandar",
    )
    orientation_title: str = "Org Orientation"
    orientation_type: str = "Prospective Family In-Person Events"
    welcome_title: str = "Welcome Broadcast"

    # Defaults for missing home coordinates and for missing or outlier commute times (minutes).
    default_latitude: float = 40.776676
    default_longitude: float = -73.971321
    commute_limit: float = 120.0
    default_commute: float = 30.0
    pooled_school: str = "Pooled MS"

    # Published probabilities for this grade are scaled down by this factor.
    discounted_grade: str = "4"
    grade_discount: float = 0.5

    @property
    def as_of(self) -> date:
        """Return the equivalent date last season, using a fixed day offset, not a calendar year."""
        return self.run_date - timedelta(days=self.lookback_days)

    def on(self, run_date: date) -> "Season":
        """Return a copy with the given run date."""
        return replace(self, run_date=run_date)

    @classmethod
    def from_json(cls, text: str) -> "Season":
        """Build a season from a JSON object of overrides to the defaults. Dates are ISO strings."""
        defaults = {field.name: field.default for field in fields(cls)}
        overrides = json.loads(text)
        if unknown_keys := sorted(overrides.keys() - defaults.keys()):
            raise ValueError(f"unknown season settings: {', '.join(unknown_keys)}")
        parsers = {
            date: date.fromisoformat,
            tuple: tuple,
            float: float,
            int: int,
            str: str,
        }
        return cls(
            **{k: parsers[type(defaults[k])](value) for k, value in overrides.items()}
        )


SEASON = Season()
