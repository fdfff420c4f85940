"""Data quality checks that a fault dataset must pass before models are trained on it."""

import logging

from pyspark.sql import DataFrame

from coilwatch.functions.literals import identifier
from coilwatch.functions.numeric import argmax, finite_or_null
from coilwatch.models.base import TrainingSet
from coilwatch.models.datasets import Dataset
from coilwatch.models.forest import Forest
from coilwatch.models.saved import load_model
from coilwatch.operators.frames import (
    aggregate,
    unpivot_by_position,
    with_columns,
    records,
    create_local_df,
)
from coilwatch.session import run_concurrently
from coilwatch.storage.store import Store

log = logging.getLogger(__name__)

BASELINE = Forest(trees=100, depth=None)

# The pass condition for each check. A null metric fails.
CHECKS = {
    "missing_values": lambda count: count == 0,
    "feature_widths": lambda count: count == 1,
    "train_classes": lambda count: 15 <= count <= 20,
    "mean_offset": lambda offset: offset < 1,
    "std_offset": lambda offset: offset < 1,
    "baseline_accuracy": lambda accuracy: accuracy > 0.6,
}
# Poor feature scaling only triggers a warning, since tree models are insensitive to it.
ADVISORY_CHECKS = ("mean_offset", "std_offset")


def check_readiness(dataset: Dataset, store: Store) -> DataFrame:
    """Return one row per check with its `value` and `passed` flag. `ready` is true if all non-advisory checks passed.

    Failures are logged and do not stop other checks. The `baseline` forest is saved, then reloaded for evaluation.
    """
    missing_cols = [
        name for name in dataset.features if name not in dataset.rows.columns
    ]
    df = with_columns(dataset.rows, **dict.fromkeys(missing_cols, "double(NULL)"))
    profile, baseline = run_concurrently(
        store.spark,
        lambda: _profile_dataset(df, dataset),
        lambda: _evaluate_baseline(df, dataset, store.child("baseline")),
    )
    metrics = profile | baseline
    passed = {
        name: metrics[name] is not None and predicate(metrics[name])
        for name, predicate in CHECKS.items()
    }
    for name in (name for name in CHECKS if not passed[name]):
        log.warning("The check %s failed with %s", name, metrics[name])
    is_ready = all(passed[name] for name in CHECKS if name not in ADVISORY_CHECKS)
    report = [(name, metrics[name], passed[name], is_ready) for name in CHECKS]
    return create_local_df(
        store.spark,
        report,
        "check_name STRING, value DOUBLE, passed BOOLEAN, ready BOOLEAN",
    )


def _profile_dataset(df: DataFrame, dataset: Dataset) -> dict:
    """Profile the features. A feature missing from a split's files reads as all null and is excluded from its width."""
    feature_stats_df = aggregate(
        with_columns(
            unpivot_by_position(df, dataset.features, ["split"]),
            known="nanvl(value, NULL)",
        ),
        ["split", "position"],
        missing="count_if(known IS NULL)",
        is_stored="count(value) > 0",
        mean="avg(known)",
        std="stddev_pop(known)",
    )
    split_stats_df = aggregate(
        feature_stats_df,
        ["split"],
        missing="sum(missing)",
        width="count_if(is_stored)",
        mean_offset="avg(abs(mean))",
        std_offset="avg(abs(std - 1))",
    )
    offset_exprs = {
        name: f"max(IF(split = 'train', {finite_or_null(name)}, NULL))"
        for name in ADVISORY_CHECKS
    }
    total_exprs = {
        "missing_values": "coalesce(sum(missing), 0)",
        "feature_widths": "count(DISTINCT width)",
    }
    return records(aggregate(split_stats_df, [], **total_exprs, **offset_exprs))[0]


def _evaluate_baseline(df: DataFrame, dataset: Dataset, store: Store) -> dict:
    """Train and evaluate the baseline, imputing missing values with 0 (the mean) so incomplete data is still scored."""
    imputed_df = with_columns(
        df,
        **{
            name: f"coalesce({finite_or_null(identifier(name))}, 0D)"
            for name in dataset.features
        },
    )
    train_df = imputed_df.where("split = 'train'")
    [num_classes] = train_df.selectExpr("count(DISTINCT label)").first()
    if not num_classes:
        return {"train_classes": 0, "baseline_accuracy": None}
    BASELINE.fit(
        TrainingSet.of(
            train_df, dataset.key, "label", dataset.task(len(dataset.classes))
        )
    ).save(store)
    predictions_df = load_model(store).predict(
        imputed_df.where("split = 'test'"), "probabilities"
    )
    [accuracy] = predictions_df.selectExpr(
        f"avg(int({argmax('probabilities')} = label))"
    ).first()
    return {"train_classes": num_classes, "baseline_accuracy": accuracy}
