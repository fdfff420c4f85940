"""Boosted trees and isolation forests, whose size is bounded by hyperparameters so every task can hold a full copy."""

from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from coilwatch.functions.matrices import from_matrix, to_matrix
from coilwatch.models.base import Model
from coilwatch.models.trees import Trees
from coilwatch.operators.frames import with_columns
from coilwatch.storage.store import Store


@dataclass(frozen=True)
class TreeModel(Model):
    """A tree ensemble that averages leaf values or, if `boosted`, sums them round-robin into one margin per output."""

    trees: Trees
    boosted: bool = False

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        def apply_trees(vectors: pa.Array) -> pa.Array:
            leaf_values = self.trees.leaf_values(to_matrix(vectors, self.task.width))
            return from_matrix(
                np.concatenate([self._combine(chunk) for chunk in leaf_values])
            )

        scored_df = df.withColumn(
            output_col,
            F.arrow_udf(apply_trees, ArrayType(DoubleType()))(F.expr(self.task.inputs)),
        )
        return (
            scored_df
            if self.task.classes
            else with_columns(scored_df, **{output_col: f"{output_col}[0]"})
        )

    def save(self, store: Store) -> None:
        store.write_table("nodes", store.spark.createDataFrame(self.trees.to_table()))
        store.write_document(
            "model",
            {"kind": "Trees", "task": asdict(self.task), "boosted": self.boosted},
        )

    def _combine(self, leaf_values: np.ndarray) -> np.ndarray:
        """Aggregate the output of `Trees.leaf_values` into class probabilities or a single value per row."""
        if not self.boosted:
            return leaf_values.mean(axis=1)
        num_classes = self.task.classes
        margins = leaf_values.reshape(
            len(leaf_values), -1, len(boosted_output_labels(num_classes))
        ).sum(axis=1)
        if not num_classes:
            return margins
        log_probs = log_probabilities(margins, num_classes)
        if num_classes == 2:
            return np.hstack([-np.expm1(log_probs), np.exp(log_probs)])
        relative_probs = np.exp(log_probs - log_probs.max(axis=1, keepdims=True))
        return relative_probs / relative_probs.sum(axis=1, keepdims=True)


def boosted_output_labels(num_classes: int) -> np.ndarray:
    """Return the labels that have their own margin. Binary classification needs only label 1; regression has one."""
    return np.array([1]) if num_classes == 2 else np.arange(max(num_classes, 1))


def log_probabilities(margins: np.ndarray, num_classes: int) -> np.ndarray:
    """Convert margins to one-vs-rest log probabilities. At a margin of 0, all classes are equally likely."""
    return -np.logaddexp(0, np.log(max(num_classes - 1, 1)) - margins)
