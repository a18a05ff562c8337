"""A small tanh network trained on squared error, which MLlib's sigmoid classifier does not support.

Training uses local SGD (Zinkevich et al., 2010): in each epoch, every task runs Adam on its own
partition starting from the same weights, and Spark averages the results.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise
from math import ceil, inf

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from firsttry.models.training import TrainingSet, feature_array
from firsttry.operators.in_task import as_matrix, register_pickle_by_value

BATCH_ROWS = 200
LEARNING_RATE = 1e-3
MOMENTUM_DECAY, VARIANCE_DECAY = 0.9, 0.999
# Number of passes each task makes over its rows before the weights are averaged.
PASSES_PER_EPOCH = 10
MIN_PARTITIONS = 4

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class NetworkParameters:
    """The network's flattened weights and input standardisation parameters."""

    sizes: Sequence[int]
    weights: np.ndarray
    center: np.ndarray
    scale: np.ndarray

    def score(self, points: pa.Array) -> pa.Array:
        # Unlike a BLAS product, einsum gives the same result regardless of a row's batch position.
        outputs = self._activations(
            self._inputs(points), partial(np.einsum, "ij,jk->ik")
        )[-1]
        return pa.array(outputs[:, 0])

    def gradient(
        self, inputs: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Return the gradient of half the mean squared error, and the sum of squared errors."""
        *activations, outputs = self._activations(inputs, np.matmul)
        errors = outputs - labels[:, None]
        delta, gradients = errors / len(labels), []
        for (matrix, _), layer_input in zip(
            self._unpack()[::-1], activations[::-1], strict=True
        ):
            gradients = [(layer_input.T @ delta).ravel(), delta.sum(axis=0), *gradients]
            delta = (delta @ matrix.T) * (1 - layer_input**2)
        return np.concatenate(gradients), float(np.square(errors).sum())

    def descend(self, batches: Iterator[pa.RecordBatch], seed: Sequence[int]):
        """Run Adam on one partition and yield the weights, processed row count and total loss."""
        params = replace(self, weights=self.weights.copy())
        momentum, variance = np.zeros((2, len(self.weights)))
        rng = np.random.default_rng(seed)
        steps, n_rows, loss = 0, 0, 0.0
        for batch in batches:
            inputs, labels = self._inputs(batch["point"]), batch["label"].to_numpy()
            permutations = [
                rng.permutation(len(labels)) for _ in range(PASSES_PER_EPOCH)
            ]
            order = np.concatenate(permutations)
            for indices in np.array_split(order, ceil(len(order) / BATCH_ROWS)):
                gradient, squared_error = params.gradient(
                    inputs[indices], labels[indices]
                )
                steps = steps + 1
                n_rows = n_rows + len(indices)
                loss = loss + squared_error
                momentum += (1 - MOMENTUM_DECAY) * (gradient - momentum)
                variance += (1 - VARIANCE_DECAY) * (gradient**2 - variance)
                step_size = LEARNING_RATE * (1 - VARIANCE_DECAY**steps) ** 0.5
                step_size /= 1 - MOMENTUM_DECAY**steps
                params.weights[:] -= step_size * momentum / (np.sqrt(variance) + 1e-8)
        if n_rows:
            yield pa.record_batch(
                {"weights": [params.weights], "n_rows": [n_rows], "loss": [loss]}
            )

    def _inputs(self, points: pa.Array) -> np.ndarray:
        return (as_matrix(points) - self.center) / self.scale

    def _unpack(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each layer's weight matrix and biases as views of the flat vector."""
        layers, start = [], 0
        for n_in, n_out in pairwise(self.sizes):
            block = self.weights[start : start + (n_in + 1) * n_out].reshape(
                n_in + 1, n_out
            )
            layers.append((block[:-1], block[-1]))
            start += block.size
        return layers

    def _activations(self, inputs: np.ndarray, matmul) -> list[np.ndarray]:
        *hidden, (output_matrix, output_biases) = self._unpack()
        activations = [inputs]
        for matrix, biases in hidden:
            activations.append(np.tanh(matmul(activations[-1], matrix) + biases))
        return [*activations, matmul(activations[-1], output_matrix) + output_biases]


@dataclass(frozen=True)
class NeuralNetwork:
    """A fitted network. Its predictions are not bounded to [0, 1]."""

    layers: NetworkParameters
    converged: bool

    def predict(self, df: DataFrame) -> DataFrame:
        params = self.layers

        @arrow_udf("double")
        def score(points: pa.Array) -> pa.Array:
            return params.score(points)

        return df.withColumn("prediction", score(feature_array()))


def fit_network(
    training: TrainingSet,
    seed: int,
    hidden: Sequence[int],
    max_epochs: int = 50,
    tolerance: float = 5e-4,
) -> NeuralNetwork:
    """Fit on standardised inputs until an epoch improves the MSE by less than ``tolerance``.

    If ``max_epochs`` is reached first, log a warning and return a model with ``converged=False``.
    """
    center, scale = map(np.array, training.feature_statistics("avg", "stddev_pop"))
    sizes = (len(center), *hidden, 1)
    params = NetworkParameters(
        sizes, initialise_weights(sizes, seed), center, np.where(scale > 0, scale, 1)
    )
    point_col = vector_to_array("features").alias("point")
    train_df = training.vectors(MIN_PARTITIONS).select(point_col, "label")

    previous_loss = inf
    for epoch in range(max_epochs):
        train_partition = partial(params.descend, seed=(seed, epoch))
        averaged = (
            train_df.mapInArrow(
                train_partition, "weights array<double>, n_rows bigint, loss double"
            )
            .selectExpr("posexplode(weights) AS (position, weight)", "n_rows", "loss")
            .groupBy("position")
            .agg(
                expr("sum(weight * n_rows) / sum(n_rows) AS weight"),
                expr("sum(loss) / sum(n_rows) AS loss"),
            )
            .toArrow()
            .sort_by("position")
        )
        params = replace(params, weights=averaged["weight"].to_numpy())
        loss = averaged["loss"][0].as_py()
        if previous_loss - loss < tolerance:
            return NeuralNetwork(params, converged=True)
        previous_loss = loss
    logger.warning(
        "The network was still improving at its limit of %d epochs.", max_epochs
    )
    return NeuralNetwork(params, converged=False)


def initialise_weights(sizes: Sequence[int], seed: int) -> np.ndarray:
    """Return a flat weight vector using Glorot uniform initialisation (Glorot and Bengio, 2010)."""
    rng = np.random.default_rng(seed)
    layers = [
        rng.uniform(-1, 1, (n_in + 1) * n_out) * (6 / (n_in + n_out)) ** 0.5
        for n_in, n_out in pairwise(sizes)
    ]
    return np.concatenate(layers)


register_pickle_by_value(__name__)
