"""Random forests. Every tree samples from the full training set, regardless of its size.

MLlib trains small forests, which fit in driver memory. `large_forest` trains the rest and writes them to a table.

Both use `SplitPoints` fitted on all rows, which isolate rare cases. MLlib receives each value's bin index, and a
`maxBins` high enough that it scans all rows rather than a sample when finding split candidates.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from coilwatch.functions.literals import array
from coilwatch.functions.numeric import argmax
from coilwatch.models.base import Learner, Model, Task, TrainingSet, row_weight
from coilwatch.models.forest_splits import SplitRule
from coilwatch.models.large_forest import grow_nodes
from coilwatch.models.mllib import MllibModel, fit_mllib
from coilwatch.models.mllib_forests import RandomForestClassifier, RandomForestRegressor
from coilwatch.models.sharded_forest import SubforestSpec, ShardedForest
from coilwatch.operators.frames import union_by_name
from coilwatch.operators.sampling import SEED
from coilwatch.session import run_concurrently
from coilwatch.storage.scratch import tidy

MLLIB_MAX_DEPTH = 30
# MLlib samples maxBins squared rows to find splits, and that square must fit in a 32-bit int.
MLLIB_MAX_BINS = 46_340
PARTITION_ROWS = 50_000

# A forest is small if either its maximum possible leaf count or its training row count is within these limits.
SMALL_FOREST_LEAVES = 16_384
SMALL_FOREST_ROWS = 5000
# With at most this many classes, nodes become pure quickly, so the small-forest row limit is ten times higher.
FEW_CLASSES = 4


@dataclass(frozen=True)
class Forest(Learner):
    """A random forest classifier or regressor.

    A `depth` of None means MLlib's maximum depth. A node needs `min_split` rows to be split, and a leaf `min_leaf`
    rows; only these and the depth limit a tree's size. `feature_subset` is an MLlib strategy such as 'sqrt' or 'log2'.
    """

    trees: int = 200
    depth: int | None = 20
    min_split: int = 2
    min_leaf: int = 1
    feature_subset: str = "sqrt"
    balanced: bool = False
    seed: int = SEED

    def fit(self, training: TrainingSet) -> Model:
        model = self._grow(training)
        if self.min_split <= 2 * self.min_leaf:
            return model
        # MLlib has no `min_split` parameter, but pruning small nodes afterwards is equivalent to not splitting them.
        return _to_sharded_forest(training.rows.sparkSession, model).pruned(
            self.min_split
        )

    @classmethod
    def held_out_predictions(
        cls, candidates: Sequence["Forest"], training: TrainingSet
    ) -> DataFrame:
        """Return out-of-fold predictions, sharing one forest between compatible candidates.

        Candidates that differ only in `trees`, `depth` and `min_split` form a family of subforests of one large forest.
        That forest is trained once per fold and stored as a table, and each candidate is scored as a pruned prefix.
        A single large candidate is also scored this way, since the driver would otherwise hold every fold's forest.
        """
        if len(candidates) == 1:
            num_rows, _ = training.size_and_weight()
            if candidates[0]._is_small(
                training.task, num_rows - num_rows // training.folds
            ):
                return super().held_out_predictions(candidates, training)
        families: dict[Forest, dict[int, Forest]] = defaultdict(dict)
        for index, candidate in enumerate(candidates):
            families[replace(candidate, trees=0, depth=0, min_split=0)][index] = (
                candidate
            )
        fit_jobs = (
            partial(
                _predict_family,
                training.fold(fold),
                family,
                training.without_fold(fold),
            )
            for family in families.values()
            for fold in range(training.folds)
        )
        return union_by_name(run_concurrently(training.rows.sparkSession, *fit_jobs))

    @property
    def depth_limit(self) -> int:
        return MLLIB_MAX_DEPTH if self.depth is None else self.depth

    def features_tried(self, task: Task) -> int:
        """Return the number of candidate features per node, interpreting `feature_subset` as MLlib does."""
        width = task.width
        subset = self.feature_subset.lower()
        sizes = {
            "all": width,
            "sqrt": math.sqrt(width),
            "log2": max(math.log2(width), 1),
            "onethird": width / 3,
        }
        sizes["auto"] = sizes[
            "all" if self.trees == 1 else "sqrt" if task.classes else "onethird"
        ]
        return min(
            width,
            math.ceil(
                sizes.get(subset)
                or (int(subset) if subset.isdigit() else float(subset) * width)
            ),
        )

    def _is_small(self, task: Task, num_rows: int) -> bool:
        max_rows = SMALL_FOREST_ROWS * (10 if 0 < task.classes <= FEW_CLASSES else 1)
        return (
            num_rows <= max_rows
            or self.trees * 2**self.depth_limit <= SMALL_FOREST_LEAVES
        )

    def _grow(self, training: TrainingSet) -> MllibModel | ShardedForest:
        task = training.task
        num_rows, weights = training.size_and_class_weights(
            self.balanced and task.classes > 0
        )
        points = training.split_points()
        if not self._is_small(task, num_rows):
            features_per_node = self.features_tried(task)
            rule = SplitRule(
                task.width,
                points.bins,
                features_per_node,
                self.depth_limit,
                self.min_leaf,
                weights,
            )
            return ShardedForest(
                task,
                grow_nodes(training, num_rows, points, rule, self.trees, self.seed),
                self.trees,
            )

        binned = replace(
            training,
            rows=training.rows.withColumn("features", points.encoded("features")),
        )
        estimator = (
            RandomForestClassifier if training.task.classes else RandomForestRegressor
        )(
            numTrees=self.trees,
            maxDepth=self.depth_limit,
            minInstancesPerNode=self.min_leaf,
            featureSubsetStrategy=self.feature_subset,
            maxBins=MLLIB_MAX_BINS,
            weightCol="weight",
            seed=self.seed,
            # Cache each row's node ID to avoid sending the trees to executors and traversing them at every level.
            cacheNodeIds=True,
        )
        # Every partition sends a histogram for every open node, so extra partitions only add overhead on small data.
        num_partitions = math.ceil(
            max(
                min(num_rows / 512, 2),
                min(num_rows / 4096, 8),
                num_rows / PARTITION_ROWS,
            )
        )
        return MllibModel(
            task,
            fit_mllib(binned, estimator, num_partitions, row_weight(weights)),
            points,
        )


def importances(
    model: MllibModel | ShardedForest, features: Sequence[str]
) -> list[tuple[str, float]]:
    """Return normalized impurity-based feature importances in descending order, breaking ties by name."""
    scores = (
        model.fitted.featureImportances.toArray()
        if isinstance(model, MllibModel)
        else model.importances()
    )
    return sorted(zip(features, scores.tolist()), key=lambda pair: (-pair[1], pair[0]))


def _to_sharded_forest(
    spark: SparkSession, model: MllibModel | ShardedForest
) -> ShardedForest:
    return (
        ShardedForest.from_mllib(spark, model)
        if isinstance(model, MllibModel)
        else model
    )


@tidy
def _predict_family(
    held_out: DataFrame, family: dict[int, Forest], training: TrainingSet
) -> DataFrame:
    specs = [
        SubforestSpec(max(rf.min_split, 2 * rf.min_leaf), rf.depth_limit, rf.trees)
        for rf in family.values()
    ]
    _, max_depth, max_trees = map(max, zip(*specs))
    model = replace(
        next(iter(family.values())), trees=max_trees, depth=max_depth
    )._grow(training)
    scored_df = _to_sharded_forest(held_out.sparkSession, model).scores(held_out, specs)
    return scored_df.selectExpr(
        "fold", "label", "posexplode(scores) AS (part, score)"
    ).selectExpr(
        f"{array(map(str, family))}[part] AS candidate",
        "fold",
        "label",
        f"double({argmax('score') if training.task.classes else 'score'}) AS prediction",
    )
