"""Helpers for fitting MLlib estimators and for applying and saving the fitted models."""

from dataclasses import asdict, dataclass

from pyspark import ml
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coilwatch.models.base import Model, TrainingSet
from coilwatch.models.split_points import SplitPoints
from coilwatch.storage.store import Store


@dataclass(frozen=True)
class MllibModel(Model):
    """A fitted MLlib model. If `coding` is set, inputs are converted to bin indices before scoring."""

    fitted: ml.Model
    coding: SplitPoints | None = None

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        inputs = (
            self.coding.encoded(self.task.inputs)
            if self.coding
            else F.expr(self.task.inputs)
        )
        model = self.fitted.copy().setFeaturesCol("_inputs")
        if self.task.classes:
            model.setProbabilityCol(output_col).setPredictionCol(
                ""
            ).setRawPredictionCol("")
        else:
            model.setPredictionCol(output_col)
        scored_df = model.transform(
            df.withColumn("_inputs", array_to_vector(inputs))
        ).drop("_inputs")
        if not self.task.classes:
            return scored_df
        return scored_df.withColumn(
            output_col, F.slice(vector_to_array(output_col), 1, self.task.classes)
        )

    def save(self, store: Store) -> None:
        self.fitted.write().overwrite().save(store.claim("mllib"))
        points = {"split_points": self.coding.to_lists()} if self.coding else {}
        store.write_document(
            "model",
            {"kind": type(self.fitted).__name__, "task": asdict(self.task), **points},
        )


def fit_mllib(
    training: TrainingSet,
    estimator: ml.Estimator,
    num_partitions: int,
    weight_expr: str = "1D",
) -> ml.Model:
    """Fit an estimator on rows partitioned and sorted by row key, so that its random sampling is reproducible."""
    num_classes = training.task.classes
    label_metadata = (
        {"ml_attr": {"type": "nominal", "num_vals": max(num_classes, 2)}}
        if num_classes
        else {}
    )
    sorted_df = training.rows.repartition(
        num_partitions, "row_key"
    ).sortWithinPartitions("row_key")
    train_df = sorted_df.select(
        array_to_vector("features").alias("features"),
        F.col("label").alias("label", metadata=label_metadata),
        F.expr(f"{weight_expr} AS weight"),
        # The estimator's UID prevents concurrent fits from sharing, and unpersisting, the same cache entry.
        F.lit(estimator.uid).alias("owner"),
    ).persist()
    try:
        return estimator.fit(train_df)
    finally:
        train_df.unpersist()
