"""Jobs that evaluate and combine logged fault and maintenance model scores. Log rows are deduplicated."""

from pyspark.sql import DataFrame, SparkSession

from coilwatch.functions.numeric import all_finite, argmax, is_finite
from coilwatch.operators import evaluation, risk
from coilwatch.operators.encoding import decode
from coilwatch.sources.tables import read_table

NUM_FAULT_CLASSES = 19

_MODEL_KEY = ["model_name"]
_HAS_PROBABILITIES = (
    f"size(probabilities) = {NUM_FAULT_CLASSES} AND {all_finite('probabilities')}"
)


def soft_vote_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average class probabilities across models and select the most probable class for each case."""
    scores = _read_score_log(
        spark, data_dir, "fault_scores", _HAS_PROBABILITIES, "probabilities"
    )
    return evaluation.soft_vote(scores, ["case_id"], NUM_FAULT_CLASSES)


def fault_model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank fault models by accuracy, with weighted precision, recall and F1 and the gap to the accuracy target."""
    return evaluation.leaderboard(_read_fault_cases(spark, data_dir))


def per_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per model and fault class, with macro and weighted averages."""
    return evaluation.class_report(_read_fault_cases(spark, data_dir), _MODEL_KEY)


def fault_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of each fault model."""
    return evaluation.confusion_matrix(_read_fault_cases(spark, data_dir), _MODEL_KEY)


def maintenance_binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics per maintenance classifier and check the accuracy and false-positive rate thresholds."""
    return evaluation.binary_metrics(
        _read_maintenance_cases(spark, data_dir), _MODEL_KEY
    )


def roc_and_precision_recall_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute full ROC and precision-recall curves per maintenance classifier, for choosing an alert threshold."""
    return evaluation.score_curve(
        _read_maintenance_cases(spark, data_dir), _MODEL_KEY
    ).drop("positives", "negatives")


def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an approximate ROC curve per maintenance classifier, small enough to plot at any input size."""
    return evaluation.compact_roc_curve(
        _read_maintenance_cases(spark, data_dir), _MODEL_KEY
    )


def urgency_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and weighted precision, recall and F1 for each model's urgency predictions."""
    return evaluation.multiclass_metrics(
        _read_urgency_cases(spark, data_dir), _MODEL_KEY
    )


def urgency_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per model and urgency level, to show performance on rare levels."""
    return evaluation.class_report(_read_urgency_cases(spark, data_dir), _MODEL_KEY)


def failure_time_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regression metrics for each model's time-to-failure predictions."""
    condition = f"{is_finite('true_days')} AND {is_finite('predicted_days')}"
    cases = _read_score_log(
        spark,
        data_dir,
        "maintenance_scores",
        condition,
        "true_days AS label",
        "predicted_days AS prediction",
    )
    return evaluation.regression_metrics(cases, _MODEL_KEY)


def decision_value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each anomaly detector's decision values, using 30 equal-width bins."""
    values = _read_score_log(
        spark,
        data_dir,
        "maintenance_scores",
        is_finite("decision_value"),
        "decision_value AS value",
    )
    return evaluation.histogram(values, _MODEL_KEY)


def integrated_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and categorise each case's risk from maintenance probability, urgency, time to failure and anomaly score."""
    urgency_name_expr = (
        f"{decode('predicted_urgency', risk.LEVEL_NAMES)} AS urgency_name"
    )
    return _compute_risk_scores(spark, data_dir).selectExpr(
        "case_id", "model_name", urgency_name_expr, "risk_score", "risk_category"
    )


def risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cases by model and risk category, with mean risk and counts per predicted urgency level."""
    return risk.risk_distribution(_compute_risk_scores(spark, data_dir), _MODEL_KEY)


def _read_score_log(
    spark: SparkSession, data_dir: str, table: str, condition: str, *columns: str
) -> DataFrame:
    """Read the distinct score log rows matching `condition`. Project before deduplicating to reduce shuffle size."""
    return (
        read_table(spark, data_dir, table)
        .where(condition)
        .selectExpr("case_id", "model_name", *columns)
        .distinct()
    )


def _read_fault_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    condition = (
        f"true_label BETWEEN 0 AND {NUM_FAULT_CLASSES - 1} AND {_HAS_PROBABILITIES}"
    )
    prediction_expr = f"{argmax('probabilities')} AS prediction"
    return _read_score_log(
        spark,
        data_dir,
        "fault_scores",
        condition,
        "true_label AS label",
        prediction_expr,
    )


def _read_maintenance_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    condition = f"true_needed IN (0, 1) AND {is_finite('needed_probability')}"
    columns = ("true_needed AS label", "needed_probability AS probability")
    return _read_score_log(spark, data_dir, "maintenance_scores", condition, *columns)


def _read_urgency_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    condition = "true_urgency BETWEEN 0 AND 3 AND predicted_urgency BETWEEN 0 AND 3"
    columns = ("true_urgency AS label", "predicted_urgency AS prediction")
    return _read_score_log(spark, data_dir, "maintenance_scores", condition, *columns)


def _compute_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    condition = f"""predicted_urgency BETWEEN 0 AND 3
        AND {is_finite("needed_probability")} AND {is_finite("predicted_days")}"""
    columns = (
        "needed_probability",
        "predicted_urgency",
        "predicted_days",
        "decision_value",
    )
    return risk.with_risk(
        _read_score_log(spark, data_dir, "maintenance_scores", condition, *columns)
    )
