"""Predictors and hyperparameters for each model family."""

import json
from collections.abc import Iterable
from dataclasses import asdict, dataclass, fields, replace

from seatcast.models.growth import BoostingSettings
from seatcast.models.network import NetworkSettings


class RecipeError(ValueError):
    """Raised when a recipe has an invalid setting or predictor."""


def _build_from_fields(config_cls: type, values: dict):
    if unknown_keys := sorted(
        values.keys() - {field.name for field in fields(config_cls)}
    ):
        raise RecipeError(f"the recipe has unknown settings: {', '.join(unknown_keys)}")
    try:
        return config_cls(**values)
    except (TypeError, ValueError) as error:
        raise RecipeError(f"the recipe is not valid: {error}") from error


@dataclass(frozen=True)
class Holdout:
    fraction: float = 0.25
    seed: int = 0


@dataclass(frozen=True)
class BoostingRecipe:
    """Training configuration for a boosted model.

    Predictor order breaks ties between splits and between feature contributions.
    """

    predictors: tuple[str, ...]
    settings: BoostingSettings
    holdout: Holdout = Holdout()

    def __post_init__(self) -> None:
        if not self.predictors or len(set(self.predictors)) < len(self.predictors):
            raise RecipeError("predictors must be listed, each of them once")

    def require_in(self, columns: Iterable[str], cohort_name: str) -> None:
        if missing := [name for name in self.predictors if name not in columns]:
            raise RecipeError(
                f"the {cohort_name} cohort lacks the predictors: {', '.join(missing)}"
            )

    def to_json(self) -> str:
        return json.dumps(asdict(self), indent=1)

    @classmethod
    def from_json(cls, text: str) -> "BoostingRecipe":
        """Parse a recipe from JSON, defaulting omitted values to those of ``PRODUCTION``."""
        overrides = json.loads(text)
        defaults = asdict(PRODUCTION)
        sections = {
            name: _build_from_fields(
                config_cls, defaults[name] | overrides.get(name, {})
            )
            for name, config_cls in (
                ("settings", BoostingSettings),
                ("holdout", Holdout),
            )
        }
        predictors = tuple(overrides.get("predictors", PRODUCTION.predictors))
        return _build_from_fields(
            cls, overrides | sections | {"predictors": predictors}
        )


# The tuned daily forecast model. It uses only predictors that are available for open offers.
PRODUCTION = BoostingRecipe(
    (
        "scholar_grade",
        "school",
        "days_since_offer",
        "accepted_first_rank",
        "had_enrolled_sib",
        "commute_time",
        "summer_intensive",
    ),
    BoostingSettings(
        num_leaves=2,
        min_leaf_rows=100,
        lambda_l1=4.1741221405371745,
        lambda_l2=5.786942563087464,
        feature_fraction=0.4,
        bagging_fraction=0.9907131764658781,
        bagging_freq=3,
    ),
)

# The production settings with random subsampling and binning disabled.
EXACT_STUMPS = replace(
    PRODUCTION.settings,
    feature_fraction=1.0,
    bagging_freq=0,
    max_bins=None,
    group_levels=False,
)

# 31-leaf trees of unlimited depth, with no regularization, random subsampling or binning.
EXACT_LEAFWISE = BoostingSettings(
    max_bins=None,
    group_levels=False,
    min_gain=1e-9,
    min_curvature=1e-100,
    step_without_split=True,
)
LEAFWISE = replace(PRODUCTION, settings=EXACT_LEAFWISE)

EVENT_FLAGS = ("orientation_rsvp", "virtual_event_attended", "in_person_event_attended")

# The tuned model with the full predictor set. Event flags cover the whole season, so it is better
# suited to retrospective analysis than to forecasting.
ALL_PREDICTORS = BoostingRecipe(
    (*PRODUCTION.predictors, "uniform_ordered", *EVENT_FLAGS, "utm_source_bucketing"),
    BoostingSettings(
        num_leaves=8,
        min_leaf_rows=25,
        lambda_l1=9.750895762102681,
        lambda_l2=8.658575746243313,
        feature_fraction=0.9,
        bagging_fraction=0.9325400996589253,
        bagging_freq=1,
    ),
)

SIX_FLAGS = ("uniform_ordered", "accepted_first_rank", "had_enrolled_sib", *EVENT_FLAGS)

LOGISTIC_NUMERIC_PREDICTORS = ("scholar_grade", "commute_time", *SIX_FLAGS)
LOGISTIC_CATEGORICAL_PREDICTORS = ("utm_source_bucketing", "school")

WIDE_NUMERIC_PREDICTORS = (
    "accepted_first_rank",
    "had_enrolled_sib",
    "scholar_grade",
    "commute_time",
)
WIDE_CATEGORICAL_PREDICTORS = ("school",)
WIDE_PREDICTORS = (*WIDE_NUMERIC_PREDICTORS, *WIDE_CATEGORICAL_PREDICTORS)
WIDE_NETWORK = NetworkSettings(
    (64, 128, 128, 128),
    epochs=100,
    batch_size=32,
    learning_rate=0.001,
    epochs_per_average=4,
)
WIDE_HOLDOUT = Holdout(fraction=0.2, seed=42)

NARROW_NETWORK = NetworkSettings(
    (6, 6, 6),
    epochs=250,
    batch_size=10,
    learning_rate=0.0001,
    adam=True,
    epochs_per_average=10,
)
