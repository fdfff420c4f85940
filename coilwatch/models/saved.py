"""Load a saved model of any supported type."""

import numpy as np
from pyspark.ml import classification, regression

from coilwatch.models.base import Model, Task
from coilwatch.models.mllib import MllibModel
from coilwatch.models.network import NetworkModel
from coilwatch.models.sharded_forest import ShardedForest
from coilwatch.models.split_points import SplitPoints
from coilwatch.models.tree_model import TreeModel
from coilwatch.models.trees import Trees
from coilwatch.storage.store import Store


def load_model(store: Store) -> Model:
    metadata = store.read_document("model")
    model_type = metadata["kind"]
    task = Task(**metadata["task"])
    mllib_path = store.path("mllib")
    if model_type == "Trees":
        return TreeModel(
            task,
            Trees.from_table(store.read_table("nodes").toArrow()),
            metadata["boosted"],
        )
    if model_type == "ShardedForest":
        return ShardedForest(task, store.read_table("nodes"), metadata["trees"])
    if model_type == "Network":
        return NetworkModel(task, metadata["sizes"], np.array(metadata["weights"]))
    split_points = (
        SplitPoints.from_lists(metadata["split_points"])
        if "split_points" in metadata
        else None
    )
    fitted_model = getattr(
        classification if task.classes else regression, model_type
    ).load(mllib_path)
    return MllibModel(task, fitted_model, split_points)
