"""Per-shard boosting computations: cell storage, training state and gradient histograms.

A cell is a distinct combination of feature bins and label, together with its row count.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatcast.models.growth import BoostingSettings, Grove
from seatcast.operators.shards import Sums, as_matrix

# Size limits that keep intermediate arrays (elements) and joint tables (bins) in the CPU cache.
_TILE, _MAX_JOINT_BINS = 1 << 15, 1 << 12

# A joint table is only worthwhile if it has fewer bins than the cells aggregated into it.
_CELLS_PER_JOINT_BIN = 6

# If at least this fraction of cells is in the bag, adding zeros is faster than filtering out the rest.
_DENSE_BAG_FRACTION = 0.8


def narrowest_int_type(max_value: int) -> np.dtype:
    """Return the smallest signed integer dtype that holds values from 0 to ``max_value``."""
    return np.min_scalar_type(-1 - int(max_value))


def with_cell_hash(cells_df: DataFrame) -> DataFrame:
    return cells_df.withColumn("hash", F.xxhash64("bins", "label"))


@dataclass(frozen=True)
class Cells:
    """A batch of cells shared by several models.

    ``rows`` is each cell's row count, of which model f excludes ``held_out[f]`` from training.
    ``bins`` has shape (feature, cell).
    """

    bins: np.ndarray
    label: np.ndarray
    hash: np.ndarray
    rows: np.ndarray
    held_out: np.ndarray

    @classmethod
    def pack(cls, table: pa.Table) -> "Cells":
        """Build cells from an Arrow table, for a single model with no held-out rows."""
        bins = as_matrix(table["bins"], len(table["bins"][0])).T
        label, hashes, rows = (
            table[name].to_numpy() for name in ("label", "hash", "rows")
        )
        bins, rows = (
            np.ascontiguousarray(arr, narrowest_int_type(arr.max()))
            for arr in (bins, rows)
        )
        held_out = np.zeros((1, len(rows)), rows.dtype)
        return cls(bins, label.astype(np.int8), hashes.view(np.uint64), rows, held_out)

    def label_totals(self) -> Sums:
        """Return the positive and total training row counts for each model."""
        train_rows = (self.rows - self.held_out).astype(np.int64)
        return [train_rows @ self.label, train_rows.sum(axis=1)]

    def bag(self, settings: BoostingSettings, tree_number: int) -> np.ndarray:
        """Return the number of rows sampled for a tree, with shape (model, cell).

        Each cell contributes the bagging fraction of its rows, with stochastic rounding. The random
        draw depends only on the seed and the cell, so it is independent of sharding and held-out rows.
        """
        train_rows = self.rows - self.held_out
        if settings.bagging_freq == 0 or settings.bagging_fraction == 1:
            return train_rows
        rng = np.random.default_rng(
            [settings.seed, tree_number // settings.bagging_freq, 1]
        )
        uniform = (
            self.hash * (rng.integers(1 << 64, dtype=np.uint64) | 1) >> 32
        ) / 2**32
        return (train_rows * settings.bagging_fraction + uniform).astype(
            train_rows.dtype
        )

    def held_out_figures(self, margins: np.ndarray) -> np.ndarray:
        """Return the held-out row count, error count and total log loss, with shape (metric, model)."""
        indices = np.flatnonzero(self.held_out != 0)
        model, cell = np.divmod(indices, len(self.rows))
        rows = self.held_out.take(indices)
        margin = margins.take(indices)
        label = self.label[cell]
        metrics = (1, (margin > 0) != label, np.logaddexp(0, margin) - margin * label)
        return np.array(
            [np.bincount(model, rows * metric, len(margins)) for metric in metrics],
            float,
        )


def _iter_cell_slices(shape: tuple[int, ...]) -> Iterator[slice]:
    """Yield slices that split the last (cell) axis into cache-sized tiles."""
    width = max(_TILE // math.prod(shape[:-1]), 1)
    return (slice(start, start + width) for start in range(0, shape[-1], width))


def _bundle_features(
    bin_counts: Mapping[int, int], n_cells: float
) -> list[dict[int, int]]:
    """Bundle features, fewest bins first, keeping the joint bin count small relative to ``n_cells``."""
    bundles = []
    max_bins = min(n_cells / _CELLS_PER_JOINT_BIN, _MAX_JOINT_BINS)
    for feature in sorted(bin_counts, key=bin_counts.get):
        if (
            not bundles
            or math.prod(bundles[-1].values()) * bin_counts[feature] > max_bins
        ):
            bundles.append({})
        bundles[-1][feature] = bin_counts[feature]
    return bundles


def _encode_joint_bins(
    bins: Mapping[int, np.ndarray], bundle: Mapping[int, int]
) -> np.ndarray:
    """Encode each cell's bins for the bundled features as a single joint bin index."""
    first, *others = bundle
    joint_bins = bins[first]
    for feature in others:
        joint_bins = joint_bins * np.int16(bundle[feature]) + bins[feature]
    return joint_bins


def _build_histograms(
    node_idx: np.ndarray,
    n_nodes: int,
    bins: Mapping[int, np.ndarray],
    bin_counts: Mapping[int, int],
    gradient: np.ndarray,
    bag: np.ndarray,
) -> list[np.ndarray]:
    """Build one histogram per feature, where ``node_idx`` assigns each cell to one of ``n_nodes``.

    Accumulating cells into bins dominates the cost of boosting. To reduce it, bundled features share
    a joint table whose marginals are their histograms, and the gradient and Hessian are packed into
    one complex number.
    """
    bundles = _bundle_features(bin_counts, gradient.size / n_nodes)
    tables = []
    for bundle in bundles:
        width = math.prod(bundle.values())
        indices = node_idx.astype(
            narrowest_int_type(n_nodes * width)
        ) * width + _encode_joint_bins(bins, bundle)
        tables.append(
            (indices, np.zeros(n_nodes * width, complex), np.zeros(n_nodes * width))
        )
    for tile in _iter_cell_slices(gradient.shape):
        rows = bag[..., tile].astype(float).ravel()
        grad = gradient[..., tile].ravel()
        grad_hess = np.empty(len(rows), complex)
        abs_grad = np.abs(grad)
        np.multiply(rows, grad, out=grad_hess.real)
        np.multiply(rows * abs_grad, 1 - abs_grad, out=grad_hess.imag)
        for indices, derivatives, counts in tables:
            tile_indices = indices[..., tile].astype(np.intp).ravel()
            np.add.at(derivatives, tile_indices, grad_hess)
            np.add.at(counts, tile_indices, rows)
    histograms = {}
    for bundle, (_, derivatives, counts) in zip(bundles, tables):
        joint = np.array([derivatives.real, derivatives.imag, counts]).reshape(
            3, n_nodes, -1
        )
        *leading, last = bundle
        for feature in leading:
            joint = joint.reshape(3, n_nodes, bundle[feature], -1)
            histograms[feature], joint = np.einsum("snbr->snb", joint), np.einsum(
                "snbr->snr", joint
            )
        histograms[last] = joint
    return [histograms[feature] for feature in bin_counts]


@dataclass(frozen=True)
class Standing:
    """Training state kept with the cells between passes, indexed by (model, cell).

    ``margins`` holds the log-odds predicted by the completed trees. While a tree is growing, the
    state also holds the per-row ``gradient``, the sampled row counts (``bag``), the cells in each
    leaf (``members``), and the ``histograms`` of the most recently evaluated nodes (``measured``).
    """

    margins: np.ndarray
    gradient: np.ndarray | None = None
    bag: np.ndarray | None = None
    members: Mapping[int, np.ndarray] | None = None
    measured: np.ndarray | None = None
    histograms: Sums = ()

    @classmethod
    def of_effects(
        cls, cells: Cells, base_margin: np.ndarray, effects: Mapping[int, np.ndarray]
    ) -> "Standing":
        """Build the state between trees from additive per-feature ``effects`` of shape (model, bin)."""
        margins = base_margin[:, None].repeat(len(cells.rows), axis=1)
        bin_counts = {feature: effect.shape[1] for feature, effect in effects.items()}
        for bundle in _bundle_features(bin_counts, len(cells.rows)):
            joint_bins = _encode_joint_bins(cells.bins, bundle)
            lookup = np.zeros((len(base_margin), 1))
            for feature in bundle:
                lookup = (lookup[:, :, None] + effects[feature][:, None]).reshape(
                    len(base_margin), -1
                )
            for tile in _iter_cell_slices(margins.shape):
                margins[:, tile] += lookup.take(joint_bins[tile], axis=1)
        return cls(margins)

    def at_roots(
        self, cells: Cells, bag: np.ndarray, bin_counts: Mapping[int, int]
    ) -> "Standing":
        """Start a tree by computing gradients and root histograms for the features in ``bin_counts``."""
        gradient = np.empty(bag.shape)
        roots = np.arange(len(bag))
        with np.errstate(over="ignore"):
            for tile in _iter_cell_slices(bag.shape):
                sign = 1.0 - 2 * cells.label[tile]
                np.divide(
                    sign,
                    1 + np.exp(-sign * self.margins[:, tile]),
                    out=gradient[:, tile],
                )
        histograms = _build_histograms(
            roots[:, None], len(roots), cells.bins, bin_counts, gradient, bag
        )
        return Standing(self.margins, gradient, bag, None, roots, histograms)

    def at_frontier(
        self, cells: Cells, trees: Grove, bin_counts: Mapping[int, int]
    ) -> "Standing":
        """Return the state with histograms for the sibling pairs on the frontier.

        Uses histogram subtraction: only the smaller sibling's cells are scanned, and the larger
        sibling's histogram is the parent's minus the smaller's.
        """
        smaller = trees.frontier[: len(trees.frontier) // 2]
        members = [self.members[node] for node in smaller.tolist()]
        cell_idx, counts = np.concatenate(members), list(map(len, members))
        node_idx = np.arange(
            len(smaller), dtype=narrowest_int_type(len(smaller))
        ).repeat(counts)
        flat_idx = cell_idx + (trees.tree[smaller] * len(cells.rows)).repeat(counts)
        bag = self.bag.take(flat_idx)
        if np.count_nonzero(bag) < _DENSE_BAG_FRACTION * len(bag):
            sampled = np.flatnonzero(bag != 0)
            node_idx, cell_idx, flat_idx, bag = (
                arr.take(sampled) for arr in (node_idx, cell_idx, flat_idx, bag)
            )
        bins = {feature: cells.bins[feature].take(cell_idx) for feature in bin_counts}
        parents = trees.places(self.measured)[trees.parent[smaller]]
        smaller_hists = _build_histograms(
            node_idx, len(smaller), bins, bin_counts, self.gradient.take(flat_idx), bag
        )
        histograms = [
            np.concatenate([child_hist, parent_hist[:, parents] - child_hist], axis=1)
            for parent_hist, child_hist in zip(self.histograms, smaller_hists)
        ]
        return replace(self, measured=trees.frontier, histograms=histograms)

    def after(self, cells: Cells, trees: Grove) -> "Standing":
        """Apply the latest splits. If the trees are complete, keep only the updated margins."""
        members = trees.descend(self.members, cells.bins)
        if len(trees.frontier):
            return replace(self, members=members)
        deltas = np.empty(self.margins.shape)
        leaf_values = trees.leaf_values()
        for node, cell_idx in members.items():
            deltas[trees.tree[node]][cell_idx] = leaf_values[node]
        return Standing(np.add(self.margins, deltas, out=deltas))
