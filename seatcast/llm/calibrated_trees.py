"""Boosted trees with isotonic calibration, trained on a sample small enough to fit in memory."""

import numpy as np

from seatcast.models.binning import FeatureBins
from seatcast.models.boosting import boost_in_memory
from seatcast.models.cells import Cells
from seatcast.models.growth import BoostingSettings

# Isotonic regression has flat segments. Blending in a little of the uncalibrated probability
# preserves the ranking within them.
_RAW_SCORE_WEIGHT = 0.001


def fit_isotonic(
    scores: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit isotonic regression by pool adjacent violators (PAVA) and return the knots as (x, y)."""
    unique_scores, inverse, counts = np.unique(
        scores, return_inverse=True, return_counts=True
    )
    pools = []
    for high, positives, n_rows in zip(
        unique_scores, np.bincount(inverse, labels), counts
    ):
        low = high
        while pools and pools[-1][2] * n_rows >= positives * pools[-1][3]:
            low, _, prev_positives, prev_n_rows = pools.pop()
            positives = positives + prev_positives
            n_rows = n_rows + prev_n_rows
        pools.append((low, high, positives, n_rows))
    pooled = np.array(pools)
    return pooled[:, :2].ravel(), (pooled[:, 2] / pooled[:, 3]).repeat(2)


class CalibratedTrees:
    """Binary classifier for a (row, feature) matrix. The 0/1 ``labels`` must include both classes.

    Trains one model on all rows, plus one per fold id in ``folds`` with that fold held out. The
    calibration is fitted to the out-of-fold predictions.
    """

    def __init__(
        self,
        rows: np.ndarray,
        labels: np.ndarray,
        folds: np.ndarray,
        settings: BoostingSettings,
    ):
        quantile_levels = np.linspace(0, 1, settings.max_bins)
        quantiles = (
            np.unique(np.quantile(column, quantile_levels)) for column in rows.T
        )
        self._edges = [(values[:-1] + values[1:]) / 2 for values in quantiles]
        self._base = np.log(labels.mean() / (1 - labels.mean()))

        binned = self._binned(rows)
        row_indices = np.arange(len(rows))
        held_out = (folds + 1 == np.arange(folds.max() + 2)[:, None]).astype(np.int8)
        random_draws = np.random.default_rng(settings.seed).integers(
            1 << 64, size=len(rows), dtype="u8"
        )
        sample = Cells(
            binned, labels, random_draws, np.ones_like(row_indices), held_out
        )
        bins = [FeatureBins(len(edges) + 1, False) for edges in self._edges]
        self._groves = boost_in_memory(sample, bins, settings)
        self._corners = fit_isotonic(
            self._margins(binned)[folds + 1, row_indices], labels
        )

    def _binned(self, rows: np.ndarray) -> np.ndarray:
        return np.array(list(map(np.searchsorted, self._edges, rows.T)), np.int16)

    def _margins(self, binned: np.ndarray) -> np.ndarray:
        """Return log-odds indexed by (model, row). Model 0 is trained on all rows."""
        return self._base + sum(
            trees.value.take(trees.leaves(binned)) for trees in self._groves
        )

    def probability(self, rows: np.ndarray) -> np.ndarray:
        margins = self._margins(self._binned(rows))[0]
        calibrated = np.interp(margins, *self._corners)
        raw = 1 / (1 + np.exp(-margins))
        return calibrated + _RAW_SCORE_WEIGHT * (raw - calibrated)
