"""Newton's method for the logistic loss, with gradients and Hessians aggregated over shards.

Rows are sparse, so the cost of a pass does not depend on the number of model terms. The Hessian
block for the most frequent terms, the *head*, is aggregated as a dense matrix and pseudo-inverted,
so collinear terms, such as full one-hot encodings, are handled safely. The remaining terms are
solved by conjugate gradients, with one pass per Hessian-vector product (Lin et al., 2008).
"""

import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from seatcast.operators.shards import Shards, Sums

# Directions with curvature below this fraction of the largest are treated as singular.
_FLAT_TOLERANCE = 1e-12

_SOLVE_TOLERANCE = 1e-3
_MAX_HESSIAN_PRODUCTS = 200
_MAX_STEP_HALVINGS = 40
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class NewtonSettings:
    """Solver settings. A fit converges after a step with expected decrease at most ``tolerance``.

    The tolerance applies to the loss summed over all rows, so its meaning is independent of data
    size: before the final step, the weights were already within about ``sqrt(tolerance)`` standard
    errors of the optimum. ``head_terms`` affects only performance.
    """

    tolerance: float = 1e-6
    max_steps: int = 100
    head_terms: int = 512


class IterationMetrics(NamedTuple):
    """The mean log loss, the penalised objective and its largest absolute gradient entry."""

    iteration: int
    log_loss: float
    objective: float
    max_gradient: float


class Solution(NamedTuple):
    weights: np.ndarray
    history: list[IterationMetrics]
    converged: bool


@dataclass(frozen=True)
class Patterns:
    """A shard of distinct feature vectors with their counts of ``rows`` and ``positives``.

    ``terms`` and ``values`` have shape (entry, pattern) and are zero-padded. Term 0 is the bias.
    """

    terms: np.ndarray
    values: np.ndarray
    rows: np.ndarray
    positives: np.ndarray

    @classmethod
    def pack(cls, _shard_id: int, table: pa.Table) -> "Patterns":
        """Build a shard from the sparse ``features`` column, prepending the bias term."""
        _, indices, values = table["features"].combine_chunks().flatten()
        lengths = indices.value_lengths().to_numpy()
        mask = np.arange(lengths.max()) < lengths[:, None]
        terms, term_values = (
            np.zeros((mask.shape[1] + 1, len(table)), t) for t in (np.int32, float)
        )
        terms[1:].T[mask] = indices.flatten().to_numpy() + 1
        term_values[0], term_values[1:].T[mask] = 1, values.flatten().to_numpy()
        return cls(
            terms, term_values, table["rows"].to_numpy(), table["positives"].to_numpy()
        )

    def _times(self, weights: np.ndarray) -> np.ndarray:
        return (weights.take(self.terms) * self.values).sum(axis=0)

    def _by_term(self, entry_values: np.ndarray, size: int) -> np.ndarray:
        return np.bincount(self.terms.ravel(), entry_values.ravel(), size)

    def term_rows(self, size: int) -> Sums:
        return [self._by_term((self.values != 0) * self.rows, size)]

    def _spread(self, margins: np.ndarray) -> np.ndarray:
        return self.rows * np.exp(-np.logaddexp(0, margins) - np.logaddexp(0, -margins))

    def derivatives(self, weights: np.ndarray, head: np.ndarray) -> Sums:
        """Return the loss, gradient, Hessian diagonal and Hessian block for the ``head`` terms."""
        margins = self._times(weights)
        size = len(weights)
        width = len(head) + 1
        positive_loss = np.logaddexp(0, -margins)
        negative_loss = np.logaddexp(0, margins)
        negatives = self.rows - self.positives
        loss = (self.positives * positive_loss + negatives * negative_loss).sum()
        residual = negatives * np.exp(-positive_loss) - self.positives * np.exp(
            -negative_loss
        )
        weighted = self.values * self._spread(margins)

        # Terms outside the head map to one extra row and column, which are dropped on return.
        head_indices = np.full(size, len(head))
        head_indices[head] = np.arange(len(head))
        head_indices = head_indices.take(self.terms)
        hessian = np.zeros(width * width)
        for index, value in zip(head_indices, self.values):
            np.add.at(
                hessian,
                (index * width + head_indices).ravel(),
                (value * weighted).ravel(),
            )
        term_sums = (
            self._by_term(self.values * factor, size) for factor in (residual, weighted)
        )
        return [loss, *term_sums, hessian.reshape(width, width)[:-1, :-1]]

    def curvature_times(self, weights: np.ndarray, direction: np.ndarray) -> Sums:
        residual_delta = self._spread(self._times(weights)) * self._times(direction)
        return [self._by_term(self.values * residual_delta, len(weights))]


class _ObjectiveState:
    """The penalised loss and its derivatives at ``weights``, computed in one pass."""

    def __init__(
        self, shards: Shards, penalty: np.ndarray, head: np.ndarray, weights: np.ndarray
    ):
        self._shards = shards
        self._penalty = penalty
        self._head = head
        self.weights = weights
        totals = shards.total(partial(Patterns.derivatives, weights=weights, head=head))
        self.loss, gradient, diagonal, hessian = totals
        self.objective = self.loss + (penalty * weights * weights).sum() / 2
        self.gradient = gradient + penalty * weights
        self._diagonal = diagonal + penalty
        self._matrix = hessian + np.diag(penalty[head])

    def _curvature_times(self, direction: np.ndarray) -> np.ndarray:
        product = partial(
            Patterns.curvature_times, weights=self.weights, direction=direction
        )
        return self._shards.total(product)[0] + self._penalty * direction

    def step(self) -> np.ndarray:
        """Return the Newton step, which minimises the local quadratic approximation."""
        head = self._head
        scale = np.where(self._diagonal > 0, self._diagonal, np.inf) ** -0.5
        head_scale = np.outer(scale[head], scale[head])
        inverse = (
            np.linalg.pinv(self._matrix * head_scale, _FLAT_TOLERANCE, hermitian=True)
            * head_scale
        )

        def precondition(residual: np.ndarray) -> np.ndarray:
            preconditioned = residual * scale * scale
            preconditioned[head] = inverse @ residual[head]
            return preconditioned

        step, residual = np.zeros(len(scale)), -self.gradient
        direction = precondition(residual)
        if len(head) == len(scale):
            return direction
        sq_norm = initial_sq_norm = residual @ direction
        for _ in range(_MAX_HESSIAN_PRODUCTS):
            if sq_norm <= _SOLVE_TOLERANCE**2 * initial_sq_norm:
                break
            hessian_product = self._curvature_times(direction)
            if (curvature := direction @ hessian_product) <= _FLAT_TOLERANCE * sq_norm:
                break
            step, residual = (
                step + sq_norm / curvature * direction,
                residual - sq_norm / curvature * hessian_product,
            )
            preconditioned, prev_sq_norm = precondition(residual), sq_norm
            sq_norm = residual @ preconditioned
            direction = preconditioned + sq_norm / prev_sq_norm * direction
        return step


def minimise(shards: Shards, penalty: np.ndarray, settings: NewtonSettings) -> Solution:
    """Minimise the total log loss plus the L2 penalty ``sum(penalty * weights**2) / 2``.

    ``shards`` must hold ``Patterns``. A backtracking line search halves each step until it does not
    increase the objective. Separable data has no finite optimum, so its fit stops once the expected
    decrease is within tolerance.
    """
    [term_counts] = shards.total(partial(Patterns.term_rows, size=len(penalty)))
    head = np.sort(np.argsort(-term_counts, kind="stable")[: settings.head_terms])
    evaluate = partial(_ObjectiveState, shards, penalty, head)
    history = []
    state, expected_decrease = evaluate(np.zeros(len(penalty))), math.inf
    while True:
        totals = (state.loss, state.objective, np.abs(state.gradient).max())
        history.append(
            IterationMetrics(len(history), *(float(x / term_counts[0]) for x in totals))
        )
        if expected_decrease <= settings.tolerance or len(history) > settings.max_steps:
            break
        step, max_objective = state.step(), state.objective * (1 + _ROUNDING_TOLERANCE)
        expected_decrease = -(state.gradient @ step) / 2
        candidates = (
            evaluate(state.weights + step / 2**halvings)
            for halvings in range(_MAX_STEP_HALVINGS)
        )
        if not (
            accepted := next(
                (c for c in candidates if c.objective <= max_objective), None
            )
        ):
            break
        state = accepted
    return Solution(
        state.weights, history, bool(expected_decrease <= settings.tolerance)
    )
