"""Streaming jobs for event registrations and offers.

Results are merged per micro-batch, so all state lives in the stored table. No state store or
watermark is needed, and late rows are never dropped.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from seatcast.config import SEASON, Season
from seatcast.models.trees import TreeEnsemble
from seatcast.plans.cohorts import scoring_table
from seatcast.plans.engagement import SIGNAL_AGGREGATIONS, parent_event_flags
from seatcast.plans.forecast import TOP_PREDICTORS, score_offers
from seatcast.plans.geography import TRACT_KEYS, Geography
from seatcast.plans.offers import offer_totals
from seatcast.sources.stored_table import StoredTable
from seatcast.streaming.feeds import LiveTable, append_stream, merge_stream


def _start_running_totals(
    stream: DataFrame,
    aggregate_batch: Callable[[DataFrame], DataFrame],
    merge: Mapping[str, str],
    folder: str,
    interval: str | None,
) -> LiveTable:
    table = StoredTable(
        stream.sparkSession, folder, aggregate_batch(stream).schema, merge
    )
    return merge_stream(
        stream, lambda batch, _load_id: aggregate_batch(batch), table, interval
    )


def track_event_flags(
    registrations: DataFrame,
    folder: str,
    season: Season = SEASON,
    interval: str | None = None,
) -> LiveTable:
    """Maintain each parent's flags and earliest timestamps per event type."""
    compute_flags = partial(parent_event_flags, season=season)
    return _start_running_totals(
        registrations, compute_flags, SIGNAL_AGGREGATIONS, folder, interval
    )


def track_first_offers(
    offers: DataFrame, folder: str, interval: str | None = None
) -> LiveTable:
    """Maintain each application's first offer date and its counts of ranked and offered schools."""
    valid_offers = offers.filter("application_id IS NOT NULL")
    merge = {"first_offer_date": "min", "n_ranked": "sum", "n_offered": "sum"}
    return _start_running_totals(valid_offers, offer_totals, merge, folder, interval)


def score_arriving_offers(
    current_offers: DataFrame,
    geography: Geography,
    model: TreeEnsemble,
    folder: str,
    season: Season = SEASON,
    interval: str | None = None,
) -> LiveTable:
    """Enrich and score incoming open offers with a saved model.

    Each offer is appended with its probability, yield bucket and top predictors.
    """
    scored = score_offers(
        geography.enrich(scoring_table(current_offers, season)), model, season
    )
    offer_columns = ("round_app_id", "school", "grade", *TRACT_KEYS, "commute_time")
    forecast = scored.select(
        *offer_columns, "probability", "yield_bucket", *TOP_PREDICTORS
    )
    return append_stream(forecast, folder, interval)
