"""Gradient-boosted trees for binary classification, trained by distributed histogram aggregation.

A single ``groupBy`` aggregates the training rows into cells, one per distinct (bins, label) pair.
The cell count is bounded by the number of bin combinations, regardless of row count or skew. Cells
are sharded and cached, and each keeps its margin, gradient and node assignment between passes. In
each pass, every shard applies the latest splits and builds histograms for the new nodes; these are
summed across shards to choose the next splits. An ensemble of stumps (two-leaf trees) reduces to one
lookup table per feature, so its cells are read-only and need no state between passes.

Each pass trains many models. Models in a *group* share the same cells but hold out different rows,
and every group is trained with every *candidate* set of hyperparameters.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatcast.models.binning import Binning, FeatureBins, bin_column
from seatcast.models.cells import Cells, Standing, with_cell_hash
from seatcast.models.growth import BoostingSettings, Grove
from seatcast.models.trees import Leaf, TreeEnsemble
from seatcast.operators.metrics import LABEL
from seatcast.operators.shards import (
    MAX_ROWS_PER_SHARD,
    Shards,
    Sums,
    as_matrix,
    shard_count,
)
from seatcast.session import materialize

_RATE_CLIP = 1e-12

# Histograms are aggregated on the driver if the model count and the total bytes sent by all shards
# are within these limits. Otherwise the executors aggregate them and choose the splits.
_FEW_MODELS, _FEW_BYTES = 16, 1 << 20
_BYTES_PER_BIN = 24

_TREES_PER_REPORT = 5

# Batch shards into tasks: one model's step on one shard takes less time than launching a task.
_SHARDS_PER_TASK = 8

# Fixed costs of persisting a shard and of starting a step, in units of cells processed.
_STORE_COST, _STEP_COST = 2_500_000, 12_000


def _log_odds(totals: Sums) -> np.ndarray:
    positives, rows = totals
    rate = np.where(rows > 0, positives / np.maximum(rows, 1), 0.5).clip(
        _RATE_CLIP, 1 - _RATE_CLIP
    )
    return np.log(rate / (1 - rate))


@lru_cache(maxsize=1024)
def _feature_order(seed: int, tree_number: int, features: int) -> tuple[int, ...]:
    return tuple(
        np.random.default_rng([seed, tree_number]).permutation(features).tolist()
    )


class ModelKey(NamedTuple):
    candidate: int
    group: int


class TrainingProgress(NamedTuple):
    """Validation metrics (``figures``) after ``n_trees``, and the ``next_trees`` (None at the end)."""

    n_trees: int
    figures: np.ndarray
    next_trees: Grove | None


@dataclass(frozen=True)
class _Models:
    """Training state of the models for one (candidate, group) pair.

    ``n_trees`` counts the completed trees and ``grove`` holds the most recently grown ones. Completed
    stumps are accumulated in ``effects``, one lookup table of shape (model, bin) per feature.
    """

    settings: BoostingSettings
    bins: Sequence[FeatureBins]
    base: np.ndarray
    n_trees: int = 0
    grove: Grove | None = None
    figures: np.ndarray | None = None
    effects: Mapping[int, np.ndarray] = field(default_factory=dict)

    @property
    def _at_roots(self) -> bool:
        return self.grove is None or len(self.grove.frontier) == 0

    def _feature_sizes(self) -> dict[int, int]:
        """Return the bin count of each feature sampled for the current trees."""
        count = self.settings.features_per_tree(len(self.bins))
        sampled = sorted(
            _feature_order(self.settings.seed, self.n_trees, len(self.bins))[:count]
        )
        return {feature: self.bins[feature].size for feature in sampled}

    def histogram_bytes(self) -> int:
        """Return the size in bytes of one shard's histograms for the next step."""
        n_nodes = len(self.base if self._at_roots else self.grove.frontier)
        return n_nodes * sum(self._feature_sizes().values()) * _BYTES_PER_BIN

    def move(self, cells: Cells, state: Standing | None) -> Standing:
        """Return the cell state after the latest step, or the initial state before the first."""
        if self.grove is None or self.settings.grows_stumps:
            return Standing.of_effects(cells, self.base, self.effects)
        return state.after(cells, self.grove)

    def measure(self, cells: Cells, state: Standing) -> Standing:
        """Add the histograms needed for the next step to a state returned by ``move``."""
        if self.n_trees == self.settings.n_rounds:
            return state
        if self._at_roots:
            bag = cells.bag(self.settings, self.n_trees)
            return state.at_roots(cells, bag, self._feature_sizes())
        return state.at_frontier(cells, self.grove, self._feature_sizes())

    def step(self, sums: Sums) -> tuple["_Models | None", list[TrainingProgress]]:
        """Advance training by one step, given ``_sums`` aggregated over all shards.

        Returns the updated models and any progress. The step after the last tree returns None for
        the models.
        """
        metrics, *histograms = sums
        if self.n_trees == self.settings.n_rounds:
            return None, [TrainingProgress(self.n_trees, metrics, None)]
        if self._at_roots:
            current = Grove.of_roots(len(self.base), self.bins)
        else:
            current, metrics = self.grove, self.figures
        by_feature = dict(zip(self._feature_sizes(), histograms))
        trees = current.grown(by_feature, self.bins, self.settings)
        if len(trees.frontier):
            return replace(self, grove=trees, figures=metrics), []
        effects = (
            trees.added_to(self.effects, self.bins)
            if self.settings.grows_stumps
            else {}
        )
        updated = replace(self, n_trees=self.n_trees + 1, grove=trees, effects=effects)
        return updated, [TrainingProgress(self.n_trees, metrics, trees)]


_ActiveModels = Mapping[ModelKey, _Models]
_BoostingResult = tuple[_Models | None, list[TrainingProgress]]


def _sums(cells: Cells, state: Standing) -> Sums:
    """Return the validation metrics, which only change between trees, followed by the histograms."""
    metrics = np.zeros(0) if state.members else cells.held_out_figures(state.margins)
    return [metrics, *state.histograms]


def _grow_trees_locally(
    models: _Models, cells: Cells, state: Standing, max_trees: int
) -> tuple[Standing, _BoostingResult]:
    """Grow up to ``max_trees`` more trees. All cells are local, so no aggregation is needed."""
    progress = []
    while models and len(progress) < max_trees:
        state = models.measure(cells, state)
        models, updates = models.step(_sums(cells, state))
        state = models.move(cells, state) if models else state
        progress += updates
    return state, (models, progress)


def boost_in_memory(
    cells: Cells, bins: Sequence[FeatureBins], settings: BoostingSettings
) -> list[Grove]:
    """Train all trees locally on a sample of cells that is small enough to fit in memory."""
    models = _Models(settings, bins, _log_odds(cells.label_totals()))
    _, (_, progress) = _grow_trees_locally(
        models, cells, models.move(cells, None), settings.n_rounds
    )
    return [update.next_trees for update in progress]


@dataclass(frozen=True)
class Shard:
    """One task's ``cells``, keyed by group, and their training state for each candidate."""

    cells: Mapping[int, Cells]
    standings: Mapping[ModelKey, Standing] = field(default_factory=dict)
    outcomes: Mapping[ModelKey, _BoostingResult] = field(default_factory=dict)

    def label_totals(self) -> list[tuple[int, Sums]]:
        return [(group, cells.label_totals()) for group, cells in self.cells.items()]

    def measured(self, running: _ActiveModels) -> "Shard":
        states = {
            key: models.measure(cells, models.move(cells, self.standings.get(key)))
            for key, models in running.items()
            if (cells := self.cells.get(key.group))
        }
        return Shard(self.cells, states)

    def sums(self, places: Mapping[ModelKey, int]) -> Iterator[tuple[int, Sums]]:
        for key, state in self.standings.items():
            yield places[key], _sums(self.cells[key.group], state)

    def stump_sums(
        self, running: _ActiveModels, places: Mapping[ModelKey, int]
    ) -> Iterator[tuple[int, Sums]]:
        """Yield ``sums`` for models that need no prior state, holding one state at a time."""
        for key, models in running.items():
            yield from self.measured({key: models}).sums(places)

    def grown_on(self, running: _ActiveModels) -> "Shard":
        states, results = {}, {}
        for key, models in running.items():
            if cells := self.cells.get(key.group):
                state = (
                    self.standings[key] if models.grove else models.move(cells, None)
                )
                states[key], results[key] = _grow_trees_locally(
                    models, cells, state, _TREES_PER_REPORT
                )
        return Shard(self.cells, states, results)

    def report(
        self, places: Mapping[ModelKey, int]
    ) -> list[tuple[int, _BoostingResult]]:
        return [(places[key], result) for key, result in self.outcomes.items()]


class Booster:
    """Trains every candidate on every group in ``shards``, sharing the passes over the data.

    ``bins`` describes each group's features, and ``n_cells`` is the cell count across all groups.
    ``bases`` holds each group's initial log-odds, one per model.
    """

    def __init__(
        self,
        shards: Shards,
        bins: Sequence[Sequence[FeatureBins]],
        candidates: Sequence[BoostingSettings],
        n_cells: int,
    ):
        self._shards = shards
        self._cells_of_a_group = n_cells / len(bins) / shards.count
        self.bases = shards.settle(
            Shard.label_totals,
            lambda _, totals: _log_odds(totals),
            len(bins),
            small=True,
        )
        self._running = {
            ModelKey(candidate, group): _Models(settings, bins[group], base)
            for candidate, settings in enumerate(candidates)
            for group, base in sorted(self.bases.items())
        }

    def stop(self, candidate: int) -> None:
        self._running = {
            key: m for key, m in self._running.items() if key.candidate != candidate
        }

    def _one_step(self, places: Mapping[ModelKey, int]) -> dict[int, _BoostingResult]:
        running = list(self._running.values())
        n_models = sum(len(models.base) for models in running)
        if all(models.settings.grows_stumps for models in running):
            compute_sums = partial(
                Shard.stump_sums, running=self._running, places=places
            )
        else:
            step_cost = n_models * self._cells_of_a_group + len(running) * _STEP_COST
            # Recomputing a few steps is cheaper than persisting a small shard. That cost is quadratic
            # in the step count, so the best interval is a square root. Large shards persist every pass.
            persist_interval = int(
                math.sqrt(2 * _STORE_COST * self._shards.groups / step_cost)
            )
            self._shards.update(
                partial(Shard.measured, running=self._running), persist_interval
            )
            compute_sums = partial(Shard.sums, places=places)
        total_bytes = self._shards.count * sum(
            models.histogram_bytes() for models in running
        )
        return self._shards.settle(
            compute_sums,
            lambda index, sums: running[index].step(sums),
            len(places),
            small=n_models <= _FEW_MODELS and total_bytes <= _FEW_BYTES,
        )

    def _many_steps(self, places: Mapping[ModelKey, int]) -> dict[int, _BoostingResult]:
        self._shards.update(partial(Shard.grown_on, running=self._running))
        get_results = partial(Shard.report, places=places)
        return self._shards.settle(get_results, lambda _, result: result, len(places))

    def passes(self) -> Iterator[list[tuple[ModelKey, TrainingProgress]]]:
        """Run training, yielding the progress made in each pass.

        A pass ends when a group's sums must be aggregated across its shards. With one shard per
        group there is nothing to aggregate, so each pass runs the same steps for several trees.
        """
        run_pass = self._one_step if self._shards.count > 1 else self._many_steps
        while self._running:
            places = {key: index for index, key in enumerate(self._running)}
            by_index = run_pass(places)
            results = {key: by_index[index] for key, index in places.items()}
            self._running = {
                key: models for key, (models, _) in results.items() if models
            }
            yield [
                (key, update)
                for key, (_, progress) in results.items()
                for update in progress
            ]


class ModelVariant(NamedTuple):
    """A model specification: its ``predictors`` and a filter (``rows``) on the training data."""

    predictors: Sequence[str]
    rows: Column | bool = True


def _build_variant_cells(
    binned_df: DataFrame, variants: Sequence[ModelVariant], label: str
) -> DataFrame:
    """Aggregate rows into one ``group`` of cells per variant, using only that variant's predictors."""
    structs = [
        F.struct(
            F.lit(index).alias("group"),
            F.array(*map(bin_column, variant.predictors)).alias("bins"),
            F.lit(variant.rows).alias("learns"),
        )
        for index, variant in enumerate(variants)
    ]
    exploded_df = binned_df.select(
        F.col(label).alias("label"), F.inline(F.array(*structs))
    ).filter("learns")
    cells_df = exploded_df.groupBy("group", "bins", "label").agg(
        F.count("*").alias("rows")
    )
    return materialize(with_cell_hash(cells_df))


def _pack_variant_shard(_number: int, table: pa.Table) -> Shard:
    """Build a shard sorted by bins and label. NumPy sorts by an array much faster than Spark."""
    bins = as_matrix(table["bins"], len(table["bins"][0]))
    order = np.lexsort([table["label"].to_numpy(), *bins.T[::-1]])
    return Shard({table["group"][0].as_py(): Cells.pack(table.take(order))})


def _build_variant_shards(
    cells_df: DataFrame, sizes: Sequence[int], n_variants: int
) -> Shards:
    """Build single-variant shards, so a shard's histograms do not grow with the variant count."""
    n_shards = math.ceil(
        max(shard_count(sum(sizes)) / n_variants, max(sizes) / MAX_ROWS_PER_SHARD)
    )
    key_cols = ["bins", "label"]
    return Shards(
        cells_df,
        key_cols,
        n_shards,
        _pack_variant_shard,
        n_variants,
        _SHARDS_PER_TASK,
        ordered=False,
    )


def fit_variants(
    train_df: DataFrame,
    variants: Sequence[ModelVariant],
    settings: BoostingSettings,
    label: str = LABEL,
) -> list[TreeEnsemble]:
    """Fit one model per variant, sharing the binning, the shuffle and all training passes.

    ``train_df`` is read three times, so materialize it first if it is expensive to compute.
    """
    predictors = list(
        dict.fromkeys(name for variant in variants for name in variant.predictors)
    )
    binning = Binning.learn(
        train_df, predictors, settings.max_bins, settings.min_level_rows
    )
    cells_df = _build_variant_cells(binning.with_bins(train_df), variants, label)
    base_margins, trees_by_variant = {}, [[] for _ in variants]
    if sizes := [size for _, size in cells_df.groupBy("group").count().collect()]:
        with _build_variant_shards(cells_df, sizes, len(variants)) as shards:
            bins = [binning.bins(variant.predictors) for variant in variants]
            booster = Booster(shards, bins, [settings], sum(sizes))
            base_margins = {
                variant: float(base) for variant, [base] in booster.bases.items()
            }
            for updates in booster.passes():
                for key, progress in updates:
                    trees_by_variant[key.group] += (
                        [progress.next_trees] if progress.next_trees else []
                    )

    fitted = [
        (tuple(variant.predictors), trees)
        for variant, trees in zip(variants, trees_by_variant)
    ]
    splits = [
        split
        for names, trees in fitted
        for tree in trees
        for split in tree.tests(names)
    ]
    conditions = iter(binning.describe(splits))
    default_trees = (Leaf(0.0, 0),) * settings.n_rounds
    return [
        TreeEnsemble(
            names,
            base_margins.get(i, 0.0),
            tuple(t.decode(conditions) for t in trees) or default_trees,
        )
        for i, (names, trees) in enumerate(fitted)
    ]


def fit_boosted_trees(
    train_df: DataFrame,
    predictors: Sequence[str],
    settings: BoostingSettings,
    label: str = LABEL,
) -> TreeEnsemble:
    """Fit gradient-boosted trees with log loss. String predictors are unordered categoricals.

    ``train_df`` is read three times, so materialize it first if it is expensive to compute.
    """
    return fit_variants(train_df, [ModelVariant(predictors)], settings, label)[0]
