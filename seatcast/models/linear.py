"""Ordinary least squares and Bayesian linear regression.

Both need only sufficient statistics (sums of squares and cross-products), computed in one aggregation.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatcast.operators.metrics import LABEL

BIAS = "bias"

_NOISE_GRID_POINTS = 4001
_MIN_NOISE = 1e-8
_MAX_SWEEPS = 200


@dataclass(frozen=True)
class LinearModel:
    """A linear model with a bias term and one weight per numeric predictor."""

    bias: float
    weights: Mapping[str, float]

    @property
    def terms(self) -> dict[str, float]:
        return {BIAS: self.bias, **self.weights}

    def margin(self) -> Column:
        """Return the unclipped linear prediction as a column expression."""
        return sum(
            (F.col(name) * w for name, w in self.weights.items()), F.lit(self.bias)
        )


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics X'X, X'y and y'y for a design matrix X whose first column is all ones."""

    predictors: tuple[str, ...]
    xx: np.ndarray
    xy: np.ndarray
    yy: float

    @classmethod
    def of(
        cls, df: DataFrame, predictors: Sequence[str], label: str = LABEL
    ) -> "Moments":
        """Compute the moments in one pass, dropping rows with a missing predictor or label."""
        columns = ["1D", *(f"double(`{name}`)" for name in (*predictors, label))]
        upper = np.triu_indices(len(columns))
        agg_exprs = (
            f"coalesce(sum({columns[i]} * {columns[j]}), 0)" for i, j in zip(*upper)
        )
        sums = np.zeros((len(columns), len(columns)))
        complete_df = df.dropna(subset=[*predictors, label])
        sums[upper] = sums.T[upper] = complete_df.selectExpr(*agg_exprs).first()
        return cls(
            tuple(predictors), sums[:-1, :-1], sums[:-1, -1], float(sums[-1, -1])
        )

    @property
    def n_rows(self) -> int:
        return int(self.xx[0, 0])

    def squared_error(self, coefficients: Sequence[float]) -> float:
        beta = np.asarray(coefficients)
        return max(float(self.yy - beta @ (2 * self.xy - self.xx @ beta)), 0.0)


def fit_least_squares(moments: Moments) -> LinearModel:
    """Fit ordinary least squares, returning the minimum-norm solution if it is not unique."""
    bias, *weights = np.linalg.lstsq(moments.xx, moments.xy, rcond=1e-14)[0].tolist()
    return LinearModel(bias, dict(zip(moments.predictors, weights)))


@dataclass(frozen=True)
class Priors:
    """Zero-mean normal priors on the weights and bias, and a uniform prior on the noise scale."""

    weight_sd: float = 1.0
    bias_sd: float = 10.0
    max_noise: float = 10.0


@dataclass(frozen=True)
class Posterior:
    """(mean, standard deviation) for each term and 'sigma', and the per-row loss at each iteration."""

    terms: dict[str, tuple[float, float]]
    losses: list[float]


def _compute_noise_posterior(
    n_rows: int, sse: float, max_noise: float
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return grid points, probabilities and the log normalizer of sigma^-n exp(-sse / 2 sigma^2).

    The grid is uniform in log sigma and narrows around the mode as the row count increases.
    """
    mode = math.log(
        min(max(math.sqrt(sse / n_rows), _MIN_NOISE), max_noise)
        if n_rows
        else max_noise
    )
    half_width = 12 / math.sqrt(max(n_rows - 3, 1))
    bounds = max(mode - half_width, math.log(_MIN_NOISE)), min(
        mode + half_width, math.log(max_noise)
    )
    log_sigma, step = np.linspace(*bounds, _NOISE_GRID_POINTS, retstep=True)
    log_mass = (
        (1 - n_rows) * log_sigma - sse / 2 * np.exp(-2 * log_sigma) + math.log(step)
    )
    mass = np.exp(log_mass - log_mass.max())
    return (
        np.exp(log_sigma),
        mass / mass.sum(),
        float(log_mass.max() + np.log(mass.sum())),
    )


def fit_mean_field_posterior(moments: Moments, priors: Priors = Priors()) -> Posterior:
    """Fit a mean-field variational posterior over the coefficients and noise by coordinate ascent.

    The loss is the negative evidence lower bound (ELBO; Blei, Kucukelbir and McAuliffe, 2017).
    The mean-field approximation underestimates the variance of the weights of correlated predictors.
    """
    prior_sd = np.array([priors.bias_sd] + [priors.weight_sd] * len(moments.predictors))
    noise_precision, losses = 1.0, []
    for _ in range(_MAX_SWEEPS):
        precision = noise_precision * moments.xx + np.diag(prior_sd**-2)
        mean = np.linalg.lstsq(precision, noise_precision * moments.xy, rcond=None)[0]
        variance = 1 / np.diag(precision)
        expected_sse = moments.squared_error(mean) + np.diag(moments.xx) @ variance
        sigma, probs, log_normalizer = _compute_noise_posterior(
            moments.n_rows, expected_sse, priors.max_noise
        )
        noise_precision = probs @ sigma**-2

        kl_divergence = (
            (mean**2 + variance) / prior_sd**2 - 1 - np.log(variance / prior_sd**2)
        ) / 2
        elbo = log_normalizer - math.log(priors.max_noise) - kl_divergence.sum()
        losses.append(float(math.log(2 * math.pi) / 2 - elbo / max(moments.n_rows, 1)))
        if len(losses) > 1 and abs(losses[-2] - losses[-1]) < 1e-12:
            break

    sigma_mean = float(probs @ sigma)
    terms = dict(
        zip((BIAS, *moments.predictors), zip(mean.tolist(), np.sqrt(variance).tolist()))
    )
    return Posterior(
        {**terms, "sigma": (sigma_mean, math.sqrt(probs @ (sigma - sigma_mean) ** 2))},
        losses,
    )
