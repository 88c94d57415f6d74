"""End-to-end tests for the daily forecast job and its backfill."""

import json
from dataclasses import replace
from datetime import date

import pandas as pd
import pytest
from seatcast.jobs.recipes import PRODUCTION, BoostingRecipe
from seatcast.plans.cohorts import scoring_table
from seatcast.sources.catalog import Sources

DAYS = [date(2024, 4, 10), date(2024, 4, 17), date(2024, 4, 24)]
FAST_MODEL_SPEC = replace(
    PRODUCTION, settings=replace(PRODUCTION.settings, n_rounds=8, min_leaf_rows=20)
)


@pytest.fixture(scope="module")
def tiny(spark, tiny_dir):
    return Sources.from_parquet(spark, tiny_dir)


def test_recipe_round_trips_through_json_and_defaults_to_production():
    assert BoostingRecipe.from_json(FAST_MODEL_SPEC.to_json()) == FAST_MODEL_SPEC
    assert BoostingRecipe.from_json("{}") == PRODUCTION
