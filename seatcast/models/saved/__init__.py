"""Pretrained models bundled with the package, for scoring and evaluation without training."""

from dataclasses import dataclass
from importlib.resources import files

from pyspark.sql import Column
from pyspark.sql import functions as F

from seatcast.config import Season
from seatcast.functions.columns import fill_missing, to_flag
from seatcast.functions.scores import sigmoid
from seatcast.models.trees import TreeEnsemble


def _load_ensemble(name: str) -> TreeEnsemble:
    return TreeEnsemble.from_json((files(__name__) / f"{name}.json").read_text("utf-8"))


STUMPS = _load_ensemble("stumps")
INTERACTION_TREE = _load_ensemble("interaction_tree")


@dataclass(frozen=True)
class Scorecard:
    """A logistic model that needs only the applicant's own record. Weights are in log-odds."""

    bias: float = -0.8
    first_choice: float = 1.5
    uniform_ordered: float = 1.2
    per_degree_from_centre: float = -3.0

    def probability(self, season: Season) -> Column:
        lat_offset = (
            fill_missing("home_lat", season.default_latitude) - season.default_latitude
        )
        lon_offset = (
            fill_missing("home_lon", season.default_longitude)
            - season.default_longitude
        )
        return sigmoid(
            self.bias
            + self.first_choice * to_flag(F.col("best_offer_rank") == 1)
            + self.uniform_ordered * to_flag(F.col("uniform_ordered_date").isNotNull())
            + self.per_degree_from_centre
            * F.sqrt(lat_offset * lat_offset + lon_offset * lon_offset)
        )


SCORECARD = Scorecard()
