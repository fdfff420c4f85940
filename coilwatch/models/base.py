"""Base classes and shared input and output types for all learners."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import product
from typing import Self

import numpy as np
from pyspark.sql import DataFrame

from coilwatch.errors import InputError
from coilwatch.functions.literals import array, double
from coilwatch.functions.numeric import argmax
from coilwatch.models.split_points import SplitPoints
from coilwatch.operators.frames import aggregate, union_by_name, vector
from coilwatch.operators.sampling import assign_stratified_folds
from coilwatch.session import run_concurrently
from coilwatch.storage.scratch import materialize
from coilwatch.storage.store import Store


@dataclass(frozen=True)
class Task:
    """A model's input and output specification.

    `inputs` is a SQL expression for an array of `width` doubles. `classes` is the class count, or 0 for regression.
    """

    inputs: str
    width: int
    classes: int = 0

    @classmethod
    def over(cls, columns: Sequence[str], classes: int = 0) -> "Task":
        return cls(vector(columns), len(columns), classes)

    def in_single_precision(self) -> "Task":
        """Round the inputs to single precision.

        The last digits of scaled inputs vary with summation order, and training would amplify those differences.
        """
        return replace(
            self, inputs=f"CAST(CAST({self.inputs} AS ARRAY<FLOAT>) AS ARRAY<DOUBLE>)"
        )


@dataclass(frozen=True)
class TrainingSet:
    """Training rows of (row_key, features, label), plus a `fold` in [0, `folds`) once folds are assigned.

    Subsets share their parent's split `points`, which do not depend on the labels.
    """

    rows: DataFrame
    task: Task
    folds: int = 0
    points: SplitPoints | None = None

    @classmethod
    def of(cls, df: DataFrame, key: str, label: str, task: Task) -> "TrainingSet":
        columns = (
            f"xxhash64({key}) AS row_key",
            f"{task.inputs} AS features",
            f"double({label}) AS label",
        )
        return cls(df.selectExpr(*columns).where("label IS NOT NULL"), task)

    def in_folds(self, num_folds: int) -> "TrainingSet":
        folds_df, points = run_concurrently(
            self.rows.sparkSession,
            lambda: materialize(
                assign_stratified_folds(self.rows, "row_key", "label", num_folds),
                "folds",
            ),
            self.split_points,
        )
        return TrainingSet(folds_df, self.task, num_folds, points)

    def split_points(self) -> SplitPoints:
        return self.points or SplitPoints.fit(self.rows, self.task.width)

    def where(self, condition: str) -> "TrainingSet":
        return TrainingSet(self.rows.where(condition), self.task, points=self.points)

    def without_fold(self, fold: int) -> "TrainingSet":
        return self.where(f"fold != {fold}")

    def fold(self, fold: int) -> DataFrame:
        return self.rows.where(f"fold = {fold}")

    def size_and_weight(self, balanced: bool = False) -> tuple[int, str]:
        """Return the row count and a SQL row weight expression. If `balanced`, classes get equal total weight."""
        num_rows, weights = self.size_and_class_weights(balanced)
        return num_rows, row_weight(weights)

    def size_and_class_weights(self, balanced: bool = False) -> tuple[int, np.ndarray]:
        sizes = dict(
            aggregate(
                self.rows, ["int(label)" if balanced else "'all'"], size="count(1)"
            ).collect()
        )
        total = sum(sizes.values())
        if not total:
            raise InputError("There are no labelled rows to train on")
        if not balanced:
            return total, np.ones(self.task.classes)
        weights = np.array(
            [
                total / (len(sizes) * sizes.get(label, total))
                for label in range(self.task.classes)
            ]
        )
        # Multiples of a power of two sum exactly, so summation order cannot affect tie-breaking between splits.
        return total, np.ceil(weights * 4096) / 4096


def row_weight(class_weights: np.ndarray) -> str:
    return (
        "1D"
        if (class_weights == 1).all()
        else f"{array(map(double, class_weights))}[int(label)]"
    )


@dataclass(frozen=True)
class Model(ABC):
    """A fitted classifier or regressor."""

    task: Task

    @abstractmethod
    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a prediction column: an array of class probabilities for a classifier, or a value for a regressor."""

    @abstractmethod
    def save(self, store: Store) -> None:
        """Save the model so that `saved.load_model` can load it."""

    def reading(self, inputs: str) -> Self:
        """Return a copy of the model that reads its features from the `inputs` expression."""
        return replace(self, task=replace(self.task, inputs=inputs))


class Learner(ABC):
    """Hyperparameters for one model type. Subclasses are frozen dataclasses, so a grid is a list of instances."""

    @abstractmethod
    def fit(self, training: TrainingSet) -> Model:
        """Fit on the full training set. The same rows and hyperparameters always produce the same model."""

    def fit_with_validation(
        self, training: TrainingSet, validation: TrainingSet
    ) -> Model:
        """Like `fit`, but iterative learners may use the validation set for early stopping."""
        return self.fit(training)

    @classmethod
    def fit_without_folds(
        cls, runs: Sequence[tuple[Self, int]], training: TrainingSet
    ) -> list[Model]:
        """Fit one model per (learner, fold) pair, holding out that fold."""
        fit_jobs = (
            partial(learner.fit, training.without_fold(fold)) for learner, fold in runs
        )
        return run_concurrently(training.rows.sparkSession, *fit_jobs)

    @classmethod
    def held_out_predictions(
        cls, candidates: Sequence[Self], training: TrainingSet
    ) -> DataFrame:
        """Return each candidate's out-of-fold predictions as rows of (candidate, fold, label, prediction)."""
        runs = list(product(range(len(candidates)), range(training.folds)))
        models = cls.fit_without_folds(
            [(candidates[index], fold) for index, fold in runs], training
        )
        prediction_expr = f"double({argmax('scores') if training.task.classes else 'scores'}) AS prediction"
        return union_by_name(
            model.reading("features")
            .predict(training.fold(fold), "scores")
            .selectExpr(f"{index} AS candidate", "fold", "label", prediction_expr)
            for (index, fold), model in zip(runs, models)
        )
