"""Data-parallel training of feed-forward networks with ReLU layers and a sigmoid output.

Each shard runs local mini-batch updates starting from the global weights, and the results are
averaged, weighted by row count (McMahan et al., 2017). Averaging over k shards makes only 1/k of
the progress of a sequential run, so the global update also uses momentum (Chen and Huo, 2016).
Multiple networks, such as cross-validation folds, are stacked and trained in the same passes. The
per-shard replicas of a network within one task are stacked too, which amortizes per-step overhead.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatcast.operators.encoding import Dictionary
from seatcast.operators.metrics import LABEL
from seatcast.operators.shards import (
    Shards,
    Sums,
    as_sparse_matrices,
    as_matrix,
    shard_count,
)
from seatcast.session import ship_package

_MIN_ROWS_PER_TASK = 300

# Limits on the total number of weights and rows across the shards stacked in one task.
_STACKED_WEIGHTS = 200_000
_STACKED_ROWS = 1_500_000

# At or above this many weights, scoring every row each epoch costs more than counting duplicates.
_WEIGHTS_WORTH_A_TALLY = 16_000

_ADAM_DECAYS, _ADAM_EPSILON = (0.9, 0.999), 1e-8
_SCORING_BATCH_SIZE = 512

# Input vectors are built for multiple steps at once, up to this many elements.
_INPUTS_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class NetworkSettings:
    """Hidden layer widths and training hyperparameters for Adam or plain gradient descent.

    Shard weights are averaged every ``epochs_per_average`` epochs. The next round starts from that
    average plus ``momentum`` times its change since the previous round.
    """

    hidden: tuple[int, ...]
    epochs: int
    batch_size: int
    learning_rate: float
    adam: bool = False
    epochs_per_average: int = 1
    momentum: float = 0.75
    seed: int = 0


def _get_layer_views(weights: np.ndarray, sizes: Sequence[int]) -> list[np.ndarray]:
    """Split a (network, parameter) array into one (network, input, unit) view per layer.

    The last row along the input axis holds the biases.
    """
    layers, start = [], 0
    for fan_in, fan_out in pairwise(sizes):
        end = start + (fan_in + 1) * fan_out
        layers.append(weights[:, start:end].reshape(len(weights), fan_in + 1, fan_out))
        start = end
    return layers


def _initialize_weights(sizes: Sequence[int], n_networks: int, seed: int) -> np.ndarray:
    """Return Glorot uniform weights and zero biases (Glorot and Bengio, 2010)."""
    rng = np.random.default_rng(seed)
    weights = np.zeros(
        (n_networks, sum((a + 1) * b for a, b in pairwise(sizes))), dtype=np.float32
    )
    for layer in _get_layer_views(weights, sizes):
        matrix = layer[:, :-1]
        limit = math.sqrt(6 / sum(matrix.shape[1:]))
        matrix[...] = rng.uniform(-limit, limit, matrix.shape)
    return weights


def _forward_pass(layers: list, inputs: np.ndarray) -> list[np.ndarray]:
    """Return the inputs, each hidden layer's activations and the output log-odds, in order."""
    activations = [inputs]
    for depth, layer in enumerate(layers, 1):
        output = activations[-1] @ layer[:, :-1]
        output += layer[:, -1:]
        activations.append(
            np.maximum(output, 0, out=output) if depth < len(layers) else output
        )
    return activations


class _Feed(NamedTuple):
    """Preallocated input buffers for one layer, reused across training steps.

    The layout is (network, unit, row), which gives the fastest matrix products for small batches.
    ``with_ones`` is ``values`` plus a trailing unit of ones, so biases need no separate sums.
    """

    with_ones: np.ndarray
    values: np.ndarray
    errors: np.ndarray
    zeros: np.ndarray

    @classmethod
    def of(cls, layer: np.ndarray, rows: int) -> "_Feed":
        with_ones = np.ones((*layer.shape[:2], rows), layer.dtype)
        values = with_ones[:, :-1]
        return cls(with_ones, values, np.empty_like(values), np.zeros_like(values))


def _backpropagate(
    layers: list,
    gradients: list,
    inputs: np.ndarray,
    labels: np.ndarray,
    shares: np.ndarray,
    feeds: Sequence[_Feed] = (),
) -> None:
    """Write a batch's cross-entropy gradients to ``gradients``, weighting rows by ``shares``."""
    feeds = feeds or [_Feed.of(layer, inputs.shape[1]) for layer in layers]
    feeds[0].values[...] = inputs.mT
    for layer, (feed, output) in zip(layers, pairwise(feeds)):
        np.matmul(layer.mT, feed.with_ones, out=output.values)
        np.maximum(output.values, output.zeros, out=output.values)

    last_hidden, margins = _forward_pass(layers[-1:], feeds[-1].values.mT.copy())
    error = (0.5 * np.tanh(0.5 * margins) + (0.5 - labels)) * shares
    np.matmul(last_hidden.mT, error, out=gradients[-1][:, :-1])
    np.add.reduce(error, axis=1, keepdims=True, out=gradients[-1][:, -1:])

    error = error.mT
    for depth in range(len(layers) - 1, 0, -1):
        feed = feeds[depth]
        product = np.multiply if error.shape[1] == 1 else np.matmul
        error = product(layers[depth][:, :-1], error, out=feed.errors)
        error *= feed.values > feed.zeros
        np.matmul(feeds[depth - 1].with_ones, error.mT, out=gradients[depth - 1])


def _margins(
    weights: np.ndarray, sizes: Sequence[int], inputs: np.ndarray
) -> np.ndarray:
    """Return log-odds with shape (network, row).

    Inputs are padded to fixed-size batches so that a row's result does not depend on its batch.
    """
    layers = _get_layer_views(weights, sizes)
    batch_size = _SCORING_BATCH_SIZE
    padded = np.pad(inputs, [(0, -len(inputs) % batch_size), (0, 0)]).reshape(
        -1, batch_size, sizes[0]
    )
    margins = [_forward_pass(layers, batch)[-1][:, :, 0] for batch in padded]
    return np.concatenate(margins, axis=1)[:, : len(inputs)]


@dataclass(frozen=True)
class Network:
    sizes: tuple[int, ...]
    weights: np.ndarray

    def probability(self, features: Column | str) -> Column:
        """Return the predicted probability for an array column of dense features."""
        ship_package(SparkSession.active())

        @F.arrow_udf("double")
        def forward(rows: pa.Array) -> pa.Array:
            inputs = as_matrix(rows, self.sizes[0]).astype(float)
            [margins] = _margins(self.weights[None].astype(float), self.sizes, inputs)
            return pa.array(np.exp(-np.logaddexp(0, -margins)))

        return forward(features)

    def sparse_probability(self, vector_col: str) -> Column:
        """Return the predicted probability for a sparse column from ``Dictionary.with_one_hot``.

        The vectors are never densified. The first layer sums only the weights of a row's stored
        entries, so inactive levels add no cost.
        """
        spark, sizes = SparkSession.active(), self.sizes
        ship_package(spark)
        broadcast_weights = spark.sparkContext.broadcast(
            self.weights[None].astype(float)
        )

        @F.arrow_udf("double")
        def forward(indices: pa.Array, values: pa.Array) -> pa.Array:
            [first_layer], *remaining_layers = _get_layer_views(
                broadcast_weights.value, sizes
            )
            outputs = first_layer[-1:].repeat(len(indices), axis=0)
            for entry_indices, entry_values in zip(
                *as_sparse_matrices(indices, values)
            ):
                outputs += first_layer[entry_indices] * entry_values[:, None]
            if remaining_layers:
                remaining_weights = broadcast_weights.value[:, first_layer.size :]
                outputs = _margins(remaining_weights, sizes[1:], np.maximum(outputs, 0))
            return pa.array(np.exp(-np.logaddexp(0, -outputs.ravel())))

        return forward(F.col(vector_col)["indices"], F.col(vector_col)["values"])


@dataclass(frozen=True)
class EpochMetrics:
    """Metrics of the averaged network after an epoch. They are None for an empty split."""

    epoch: int
    loss: float | None
    accuracy: float | None
    held_out_loss: float | None
    held_out_accuracy: float | None


@dataclass
class TrainedNetwork:
    """The networks from the last epoch and the earliest epoch with the best held-out accuracy."""

    last: Network
    best: Network
    history: list[EpochMetrics]

    @property
    def best_epoch(self) -> EpochMetrics:
        return max(self.history, key=lambda epoch: epoch.held_out_accuracy or 0)

    def record(self, network: Network, metric_sums: np.ndarray) -> None:
        """Record an epoch from the training and held-out (rows, loss, correct predictions) sums."""
        means = (
            float(x / n_rows) if n_rows else None
            for n_rows, *totals in metric_sums
            for x in totals
        )
        self.history.append(EpochMetrics(len(self.history) + 1, *means))
        self.last = network
        if self.best_epoch is self.history[-1]:
            self.best = network


@dataclass(frozen=True)
class _Examples:
    """A shard of examples. ``trains[n, i]`` is true if network n trains on row i.

    Each row is stored as its numeric features (``numbers``) and the input indices of its one-hot
    features (``indicators``). The index ``width`` is a sentinel for no active level. ``distinct``
    indexes the rows deduplicated by inputs and label, and ``copies`` holds their counts with shape
    (network, training or held out, distinct row). If the data comes from ``_with_pattern_counts``,
    only the aggregated rows are counted, and those rows are excluded from training.
    """

    number: int
    width: int
    numbers: np.ndarray
    indicators: np.ndarray
    labels: np.ndarray
    trains: np.ndarray
    distinct: np.ndarray
    copies: np.ndarray

    @classmethod
    def pack(
        cls,
        numbers: int,
        levels: Sequence[int],
        held_out: Sequence,
        number: int,
        table: pa.Table,
    ) -> "_Examples":
        width = numbers + sum(levels)
        codes = as_matrix(table["codes"], len(levels))
        one_hot_indices = np.where(
            codes < levels, codes + np.cumsum([numbers, *levels])[:-1], width
        )
        values = as_matrix(table["numbers"], numbers).astype(np.float32)
        train_mask = table["part"].to_numpy() != np.array(held_out)[:, None]
        labels = table["label"].to_numpy().astype(np.float32)
        counts = np.stack([train_mask, ~train_mask], axis=1)
        if "tally" in table.column_names:
            pattern_counts = table["tally"].to_numpy()
            train_mask, counts = (
                train_mask & (pattern_counts == 0),
                counts * pattern_counts,
            )
        eval_rows = np.flatnonzero(counts[0].any(axis=0))
        dedup_keys = np.column_stack([values, one_hot_indices, labels])[eval_rows]
        _, first_indices, inverse = np.unique(
            dedup_keys, axis=0, return_index=True, return_inverse=True
        )
        copies = np.int64(
            [
                [np.bincount(inverse.ravel(), n[eval_rows]) for n in splits]
                for splits in counts
            ]
        )
        return cls(
            number,
            width,
            values,
            one_hot_indices,
            labels,
            train_mask,
            eval_rows[first_indices],
            copies,
        )

    def inputs(self, rows: np.ndarray) -> np.ndarray:
        """Build dense input vectors for the row indices in ``rows``."""
        numeric_values = self.numbers.take(rows, axis=0)
        if numeric_values.shape[-1] == self.width:
            return numeric_values
        inputs = np.zeros((rows.size, self.width + 1), np.float32)
        inputs[np.arange(rows.size)[:, None], self.indicators[rows.ravel()]] = 1
        inputs = inputs.reshape(*rows.shape, -1)
        inputs[..., : numeric_values.shape[-1]] = numeric_values
        return inputs[..., :-1]

    def batches(
        self, size: int, rng: np.random.Generator
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and sample weights for one shuffled epoch.

        Both have shape (step, network, position in batch).
        """
        n_steps = math.ceil(self.trains.sum(axis=1).max() / size)
        rows = np.zeros((len(self.trains), n_steps * size), dtype=np.intp)
        mask = np.zeros(rows.shape, dtype=np.float32)
        for network, train_mask in enumerate(self.trains):
            shuffled = rng.permutation(np.flatnonzero(train_mask))
            rows[network, : len(shuffled)], mask[network, : len(shuffled)] = shuffled, 1
        shape = (len(rows), n_steps, size)
        rows = rows.reshape(shape).swapaxes(0, 1)
        mask = mask.reshape(shape).swapaxes(0, 1)
        return rows, mask / np.maximum(mask.sum(axis=2, keepdims=True), 1)

    def assess(self, weights: np.ndarray, sizes: Sequence[int]) -> np.ndarray:
        """Return the row count, total loss and number of correct predictions.

        The result has shape (network, training or held out, metric).
        """
        if len(self.distinct) == 0:
            return np.zeros((len(weights), 2, 3))
        batches = np.split(
            self.distinct,
            range(_SCORING_BATCH_SIZE, len(self.distinct), _SCORING_BATCH_SIZE),
        )
        margins = np.hstack(
            [_margins(weights, sizes, self.inputs(b)) for b in batches], dtype=float
        )
        labels = self.labels[self.distinct]
        loss = np.logaddexp(0, margins) - margins * labels
        metrics = np.stack([np.ones_like(loss), loss, (margins > 0) == labels], axis=2)
        return self.copies.astype(float) @ metrics


@dataclass(frozen=True)
class _TrainingPass:
    """Evaluate the weights of the ``finished`` epochs and train the next ``epochs`` from ``state``.

    ``state`` holds the weights and, with Adam, the two moment estimates. Its shape is
    (component, network, parameter).
    """

    settings: NetworkSettings
    sizes: tuple[int, ...]
    state: np.ndarray
    epochs: range
    finished: np.ndarray

    def run(self, shards: Sequence[_Examples]) -> list[Sums]:
        """Return each shard's partial sums, which do not depend on how shards are stacked."""
        sorted_shards = sorted(
            shards, key=lambda shard: -shard.trains.sum(axis=1).max()
        )
        state = np.tile(self.state, (1, len(shards), 1))
        epoch_weights = np.zeros((len(self.epochs), *state.shape[1:]), dtype=np.float32)
        for i, epoch in enumerate(self.epochs):
            self._train_epoch(state, epoch, sorted_shards)
            epoch_weights[i] = state[0]
        sums = {}
        per_shard = (
            np.split(x, len(shards), axis=1) for x in (epoch_weights, state[1:])
        )
        for shard, weights, moments in zip(sorted_shards, *per_shard):
            n_rows = shard.trains.sum(axis=1, keepdims=True).astype(np.float32)
            metrics = np.array([shard.assess(w, self.sizes) for w in self.finished])
            sums[shard.number] = [
                n_rows,
                (weights - self.state[0]) * n_rows,
                moments * n_rows,
                metrics,
            ]
        return [sums[shard.number] for shard in shards]

    def _train_epoch(
        self, state: np.ndarray, epoch: int, shards: Sequence[_Examples]
    ) -> None:
        """Train one epoch, updating ``state`` in place.

        ``shards`` must be sorted by descending step count, so the active shards are always a prefix.
        """
        settings = self.settings
        n_networks = self.state.shape[1]
        shard_batches = []
        for shard in shards:
            rng = np.random.default_rng([settings.seed, epoch, shard.number])
            shard_batches.append((shard, *shard.batches(settings.batch_size, rng)))
        step_counts = np.array([len(rows) for _, rows, _ in shard_batches])
        inputs_per_step = state.shape[1] * settings.batch_size * (self.sizes[0] + 1)
        bounds = {
            *range(0, step_counts[0], max(_INPUTS_PER_BATCH // inputs_per_step, 1)),
            *step_counts.tolist(),
        }
        gradient = np.zeros_like(state[0])
        for start, stop in pairwise(sorted(bounds)):
            active = [
                (
                    shard.inputs(rows[start:stop]),
                    shard.labels[rows[start:stop]],
                    sample_weights[start:stop],
                )
                for shard, rows, sample_weights in shard_batches
                if len(rows) >= stop
            ]
            inputs, labels, sample_weights = (
                np.concatenate(arrays, axis=1) for arrays in zip(*active)
            )
            timesteps = (
                np.arange(start, stop)[:, None] + 1 + epoch * step_counts[: len(active)]
            )
            bias_corrections = np.float32(
                [1 - decay**timesteps for decay in _ADAM_DECAYS]
            ).repeat(n_networks, 2)
            batches = zip(
                inputs,
                *(x[..., None] for x in (labels, sample_weights, *bias_corrections)),
            )
            self._take_steps(
                state[:, : inputs.shape[1]], gradient[: inputs.shape[1]], batches
            )

    def _take_steps(
        self, state: np.ndarray, gradient: np.ndarray, batches: Iterator
    ) -> None:
        settings, (weights, *moments) = self.settings, state
        layers = _get_layer_views(weights, self.sizes)
        gradients = _get_layer_views(gradient, self.sizes)
        buffers = [_Feed.of(layer, settings.batch_size) for layer in layers]
        for inputs, labels, sample_weights, *bias_corrections in batches:
            _backpropagate(layers, gradients, inputs, labels, sample_weights, buffers)
            update = (
                _compute_adam_step(*moments, gradient, bias_corrections)
                if settings.adam
                else gradient
            )
            update *= settings.learning_rate
            weights -= update


def _compute_adam_step(
    first_moment: np.ndarray,
    second_moment: np.ndarray,
    gradient: np.ndarray,
    bias_corrections: Sequence[np.ndarray],
) -> np.ndarray:
    """Update both moment estimates in place and return the Adam step (Kingma and Ba, 2015).

    ``bias_corrections`` holds ``1 - beta**t`` per moment and network, which compensates for
    initializing the moments to zero.
    """
    beta1, beta2 = _ADAM_DECAYS
    first_moment += (1 - beta1) * (gradient - first_moment)
    second_moment += (1 - beta2) * (gradient * gradient - second_moment)
    return (
        first_moment
        / bias_corrections[0]
        / (np.sqrt(second_moment / bias_corrections[1]) + _ADAM_EPSILON)
    )


def _train(
    shards: Shards, start: np.ndarray, sizes: tuple[int, ...], settings: NetworkSettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the averaged weights and their metric sums for each epoch."""
    stride = settings.epochs_per_average
    momentum = settings.momentum
    state = np.stack([start, *[np.zeros_like(start)] * (2 if settings.adam else 0)])
    averaged, epoch_weights = start, start[None][:0]
    for first_epoch in range(0, settings.epochs + stride, stride):
        epochs = range(first_epoch, min(first_epoch + stride, settings.epochs))
        n_rows, deltas, moments, metrics = shards.total_together(
            _TrainingPass(settings, sizes, state, epochs, epoch_weights).run
        )
        yield from zip(epoch_weights, metrics)
        if epochs:
            epoch_weights = state[0] + deltas / np.maximum(n_rows, 1)
            lookahead = epoch_weights[-1] + momentum * (epoch_weights[-1] - averaged)
            averaged = epoch_weights[-1]
            state = np.stack([lookahead, *moments / np.maximum(n_rows, 1)])


def _with_pattern_counts(examples_df: DataFrame) -> DataFrame:
    """Append one row per distinct example with its count in ``tally``, which is 0 for other rows.

    Aggregated rows have a ``pattern`` hash instead of a key. Nulls do not affect a hash, so
    partitioning by both keeps each original row in its shard, while duplicate inputs are evaluated
    in a single shard instead of in all of them.
    """
    counts_df = examples_df.groupBy("numbers", "codes", "label", "part").agg(
        F.count("*").alias("tally")
    )
    hashed_df = counts_df.withColumn("pattern", F.xxhash64("numbers", "codes"))
    return examples_df.withColumn("tally", F.lit(0)).unionByName(
        hashed_df, allowMissingColumns=True
    )


def fit_networks(
    examples_df: DataFrame,
    key: Sequence[str],
    numbers: Sequence[str],
    part: str,
    held_out: Sequence[int | str],
    settings: NetworkSettings,
    dictionary: Dictionary | None = None,
    label: str = LABEL,
) -> list[TrainedNetwork]:
    """Train one new network per ``held_out`` value, excluding rows where ``part`` has that value.

    The inputs are the ``numbers`` columns and a one-hot indicator per ``dictionary`` level. Levels
    are shuffled as integer codes and one-hot encoded per batch. ``examples_df`` is read more than
    once, so materialize it first. Rows are partitioned into shards by ``key``, which should be
    nearly unique.
    """
    dictionary = dictionary or Dictionary.learn(examples_df, ())
    cardinalities = list(dictionary.sizes.values())
    sizes = (len(numbers) + sum(cardinalities), *settings.hidden, 1)
    initial_weights = _initialize_weights(sizes, len(held_out), settings.seed)
    results = [
        TrainedNetwork(Network(sizes, w), Network(sizes, w), [])
        for w in initial_weights
    ]
    n_rows = examples_df.count()
    if n_rows == 0:
        return results
    encoded_df = dictionary.with_codes(examples_df).select(
        *key,
        F.array(*numbers).cast("array<float>").alias("numbers"),
        F.array(*dictionary.sizes).cast("array<int>").alias("codes"),
        F.col(label).alias("label"),
        F.col(part).alias("part"),
    )
    if initial_weights.size >= _WEIGHTS_WORTH_A_TALLY:
        encoded_df = _with_pattern_counts(encoded_df)
        key = [*key, "pattern"]
    pack = partial(_Examples.pack, len(numbers), cardinalities, held_out)
    n_shards = shard_count(n_rows, _MIN_ROWS_PER_TASK)
    shards_per_task = max(
        min(
            _STACKED_WEIGHTS // initial_weights.size, _STACKED_ROWS * n_shards // n_rows
        ),
        1,
    )
    with Shards(encoded_df, key, n_shards, pack, per_task=shards_per_task) as shards:
        for weights, metrics in _train(shards, initial_weights, sizes, settings):
            for result, network_weights, metric_sums in zip(results, weights, metrics):
                result.record(Network(sizes, network_weights), metric_sums)
    return results
