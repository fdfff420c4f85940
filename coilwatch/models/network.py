"""A neural network classifier whose training is bitwise reproducible, at any data size and on any number of executors.

MLlib's perceptron sums partition gradients in arrival order, and over a hundred iterations the rounding differences
grow into a different model. Here each block of rows quantises its gradient to integers, which sum exactly in any order.
The weights, whose count is independent of the row count, are optimised with L-BFGS (Liu and Nocedal, 1989).
"""

from collections import deque
from collections.abc import Generator, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coilwatch.functions.matrices import from_matrix, to_matrix
from coilwatch.models.base import Learner, Model, TrainingSet
from coilwatch.models.passes import Sums, build_training_blocks, sum_partitions, total
from coilwatch.operators.frames import aggregate
from coilwatch.operators.sampling import SEED
from coilwatch.storage.store import Store

_QUANTISATION_STEP = 2.0**-44
_LBFGS_HISTORY_SIZE = 10
_MAX_BACKTRACKS = 20
_CONVERGENCE_TOLERANCE = 1e-7


@dataclass(frozen=True)
class NetworkModel(Model):
    """A tanh network with the given layer `sizes`. `weights` stores each layer's matrix followed by its biases."""

    sizes: Sequence[int]
    weights: np.ndarray

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        @F.arrow_udf("ARRAY<DOUBLE>")
        def apply_network(vectors: pa.Array) -> pa.Array:
            # Unlike np.matmul, einsum gives identical rows identical results regardless of their position in a batch.
            matmul = partial(np.einsum, "ij,jk->ik")
            log_probs = _forward(
                _unpack_layers(self.sizes, self.weights),
                _arcsinh_transform(self.task.width, vectors),
                matmul,
            )[-1]
            return from_matrix(np.exp(log_probs))

        return df.withColumn(output_col, apply_network(F.expr(self.task.inputs)))

    def save(self, store: Store) -> None:
        metadata = {
            "kind": "Network",
            "task": asdict(self.task),
            "sizes": self.sizes,
            "weights": self.weights.tolist(),
        }
        store.write_document("model", metadata)


@dataclass(frozen=True)
class Network(Learner):
    """A multilayer perceptron classifier. Inputs are asinh-transformed, since waveform features have very heavy tails.

    L2 regularisation adds `penalty` / 2 times the sum of squared weights to the summed loss.
    """

    hidden: tuple[int, ...] = (100,)
    iterations: int = 100
    penalty: float = 0.1
    seed: int = SEED

    def fit(self, training: TrainingSet) -> Model:
        return self.fit_without_folds([(self, None)], training)[0]

    @classmethod
    def fit_without_folds(
        cls, runs: Sequence[tuple["Network", int | None]], training: TrainingSet
    ) -> list[Model]:
        """Fit one model per (learner, held-out fold) pair, sharing each pass over a single cached copy of the data."""
        task, (num_rows, _) = training.task, training.size_and_weight()
        fold_sizes = (
            dict(aggregate(training.rows, ["fold"], size="count(1)").collect())
            if training.folds
            else {}
        )
        objectives = [
            _Objective(
                [task.width, *learner.hidden, task.classes],
                fold,
                max(1, num_rows - fold_sizes.get(fold, 0)),
                learner.penalty,
            )
            for learner, fold in runs
        ]
        optimisers = [
            _minimise(_init_weights(objective.sizes, learner.seed), learner.iterations)
            for objective, (learner, _) in zip(objectives, runs)
        ]
        trial_weights = dict(enumerate(map(next, optimisers)))
        fitted_weights = {}
        blocks = build_training_blocks(
            training, num_rows, partial(_arcsinh_transform, task.width), float
        ).persist()
        try:
            while trial_weights:
                for fit_id, sums in total(
                    sum_partitions(
                        blocks, partial(_partial_sums, objectives, dict(trial_weights))
                    )
                ).items():
                    try:
                        trial_weights[fit_id] = optimisers[fit_id].send(
                            objectives[fit_id].penalised(
                                sums * _QUANTISATION_STEP, trial_weights.pop(fit_id)
                            )
                        )
                    except StopIteration as stop:
                        fitted_weights[fit_id] = stop.value
        finally:
            blocks.unpersist()
        return [
            NetworkModel(task, objective.sizes, fitted_weights[fit_id])
            for fit_id, objective in enumerate(objectives)
        ]


class _Objective(NamedTuple):
    """The mean cross-entropy loss of a network over the `rows` training rows outside the `held_out` fold."""

    sizes: list[int]
    held_out: int | None
    rows: int
    penalty: float

    def block_share(
        self, weights: np.ndarray, block: dict[str, np.ndarray]
    ) -> np.ndarray:
        """Return a block's contribution to the loss, followed by its contribution to each gradient component."""
        train_mask = block["folds"] != self.held_out
        layers = _unpack_layers(self.sizes, weights)
        *layer_inputs, log_probs = _forward(
            layers, block["codes"][train_mask], np.matmul
        )
        one_hot = block["labels"][train_mask, None] == np.arange(self.sizes[-1])
        errors = np.exp(log_probs) - one_hot
        gradients = []
        for layer, activations in zip(layers[::-1], layer_inputs[::-1]):
            gradients = [
                (activations.T @ errors).ravel(),
                errors.sum(axis=0),
                *gradients,
            ]
            if layer is not layers[0]:
                errors = errors @ layer[:-1].T * (1 - activations * activations)
        return np.concatenate([[-log_probs[one_hot].sum()], *gradients]) / self.rows

    def penalised(
        self, sums: np.ndarray, weights: np.ndarray
    ) -> tuple[float, np.ndarray]:
        l2_gradient = self.penalty / self.rows * weights
        return sums[0] + _dot(l2_gradient, weights) / 2, sums[1:] + l2_gradient


def _partial_sums(
    goals: Sequence[_Objective], trials: dict[int, np.ndarray], blocks: Iterable[dict]
) -> Iterator[Sums]:
    sums = {
        fit_id: np.zeros(len(weights) + 1, np.int64)
        for fit_id, weights in trials.items()
    }
    for block in blocks:
        for fit_id, weights in trials.items():
            sums[fit_id] += np.rint(
                goals[fit_id].block_share(weights, block) / _QUANTISATION_STEP
            ).astype(np.int64)
    yield sums


def _minimise(
    point: np.ndarray, iterations: int
) -> Generator[np.ndarray, tuple[float, np.ndarray], np.ndarray]:
    """Run L-BFGS as a generator: yield points to evaluate, receive their loss and gradient, and return the best."""
    (loss, gradient), history = (yield point), deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(iterations):
        step = _lbfgs_direction(gradient, history)
        for _ in range(_MAX_BACKTRACKS):
            new_loss, new_gradient = yield point + step
            if new_loss <= loss + 1e-4 * _dot(gradient, step):
                break
            step = step / 2
        if loss - new_loss <= _CONVERGENCE_TOLERANCE * loss:
            break
        if _dot(step, new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        point = point + step
        loss = new_loss
        gradient = new_gradient
    return point


def _lbfgs_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the descent direction by two-loop recursion over recent (step, gradient difference) pairs."""
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(_dot(step, direction) / _dot(step, grad_diff))
        direction = direction - alphas[-1] * grad_diff
    if not history:
        return direction / max(1.0, np.sqrt(_dot(gradient, gradient)))
    direction = direction * _dot(*history[-1]) / _dot(history[-1][1], history[-1][1])
    for step, grad_diff in history:
        direction = (
            direction
            + (alphas.pop() - _dot(grad_diff, direction) / _dot(step, grad_diff)) * step
        )
    return direction


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute the dot product without BLAS, whose rounding depends on the number of threads."""
    return float((left * right).sum())


def _init_weights(sizes: Sequence[int], seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return np.concatenate(
        [
            rng.normal(0, (2 / (fan_in + fan_out)) ** 0.5, (fan_in + 1) * fan_out)
            for fan_in, fan_out in pairwise(sizes)
        ]
    )


def _unpack_layers(sizes: Sequence[int], weights: np.ndarray) -> list[np.ndarray]:
    end_offsets = np.cumsum(
        [(fan_in + 1) * fan_out for fan_in, fan_out in pairwise(sizes)]
    )
    return [
        layer.reshape(-1, size)
        for layer, size in zip(np.split(weights, end_offsets), sizes[1:])
    ]


def _forward(
    layers: Sequence[np.ndarray], inputs: np.ndarray, matmul
) -> list[np.ndarray]:
    """Run a forward pass and return each layer's inputs, followed by the log probabilities."""
    activations = [inputs]
    for layer in layers[:-1]:
        activations.append(np.tanh(matmul(activations[-1], layer[:-1]) + layer[-1]))
    logits = matmul(activations[-1], layers[-1][:-1]) + layers[-1][-1]
    logits -= logits.max(axis=1, keepdims=True)
    return [*activations, logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))]


def _arcsinh_transform(width: int, vectors: pa.Array) -> np.ndarray:
    return np.arcsinh(to_matrix(vectors, width))
