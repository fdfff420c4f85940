"""Evaluation metrics as grouped aggregates, so one pass evaluates any number of models, configurations or folds.

Throughout, `group_cols` lists the columns that identify a model, and may be empty. Input rows have a ground-truth
`label` and a `prediction` or `probability`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from coilwatch.functions.literals import array, double, string_array, struct
from coilwatch.operators.frames import (
    aggregate,
    with_columns,
    create_local_df,
    union_by_name,
)
from coilwatch.operators.joins import join_groups
from coilwatch.operators.ordered import running_totals

# Quality gates a model must pass before deployment.
FAULT_ACCURACY_TARGET = 0.95
MAINTENANCE_ACCURACY_THRESHOLD = 0.90
FALSE_POSITIVE_RATE_THRESHOLD = 0.10

CLASS_METRICS = ("precision", "recall", "f1")


def confusion_matrix(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count rows by `true_label` and `predicted_label` over all actual or predicted classes, including zero counts."""
    pair_counts = aggregate(df, [*group_cols, "label", "prediction"], cases="count(1)")
    # The size of each model's matrix is bounded by its number of classes, not its number of rows.
    matrices = aggregate(
        pair_counts,
        group_cols,
        classes="array_union(collect_set(label), collect_set(prediction))",
        counts="map_from_entries(collect_list(struct(array(label, prediction), cases)))",
    )
    label_pairs = matrices.selectExpr("*", "explode(classes) AS true_label").selectExpr(
        "*", "explode(classes) AS predicted_label"
    )
    count_expr = (
        "coalesce(try_element_at(counts, array(true_label, predicted_label)), 0)"
    )
    return label_pairs.selectExpr(
        *group_cols, "true_label", "predicted_label", f"{count_expr} AS cases"
    )


def class_metrics(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall, F1 and support for each actual or predicted class. Undefined metrics are 0."""
    pair_counts = aggregate(df, [*group_cols, "label", "prediction"], cases="count(1)")
    true_fields = {
        "label": "label",
        "support": "cases",
        "predicted": "0L",
        "hits": "IF(label = prediction, cases, 0L)",
    }
    predicted_fields = {
        "label": "prediction",
        "support": "0L",
        "predicted": "cases",
        "hits": "0L",
    }
    counts = pair_counts.selectExpr(
        *group_cols, f"inline({array([struct(true_fields), struct(predicted_fields)])})"
    )
    return aggregate(
        counts,
        [*group_cols, "label"],
        precision=_safe_divide("sum(hits)", "sum(predicted)"),
        recall=_safe_divide("sum(hits)", "sum(support)"),
        f1=_safe_divide("2 * sum(hits)", "sum(predicted) + sum(support)"),
        support="sum(support)",
        hits="sum(hits)",
    )


def multiclass_metrics(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute accuracy and support-weighted precision, recall and F1."""
    return aggregate(
        class_metrics(df, group_cols),
        group_cols,
        cases="sum(support)",
        accuracy="sum(hits) / sum(support)",
        **{name: _weighted_avg(name) for name in CLASS_METRICS},
    )


def class_report(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return `class_metrics` with string labels, plus 'macro' and 'weighted' average rows."""
    per_class = {
        "label": "string(label)",
        **{name: name for name in CLASS_METRICS},
        "support": "support",
    }
    macro = {
        "label": "'macro'",
        **{name: f"avg({name})" for name in CLASS_METRICS},
        "support": "sum(support)",
    }
    weighted = {
        "label": "'weighted'",
        **{name: _weighted_avg(name) for name in CLASS_METRICS},
        "support": "sum(support)",
    }
    rows_expr = f"concat(collect_list({struct(per_class)}), {array([struct(macro), struct(weighted)])})"
    return aggregate(
        class_metrics(df, group_cols), group_cols, lines=rows_expr
    ).selectExpr(*group_cols, "inline(lines)")


def named_class_report(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return one model's `class_report` and confusion counts, with codes decoded via `names`, including absent classes.

    The `predicted_<code>` columns break down each row's support by predicted class. Both average rows hold the totals.
    """
    count_exprs = {
        f"predicted_{code}": f"count_if(prediction = {code})"
        for code in range(len(names))
    }
    decoded = with_columns(
        df,
        **{
            column: f"{string_array(names)}[{column}]"
            for column in ("label", "prediction")
        },
    )
    exploded = df.selectExpr(
        "prediction",
        f"explode(array({string_array(names)}[label], 'macro', 'weighted')) AS label",
    )
    all_labels = create_local_df(
        df.sparkSession,
        [(name,) for name in (*names, "macro", "weighted")],
        "label STRING",
    )
    combined = union_by_name(
        [
            all_labels,
            class_report(decoded),
            aggregate(exploded, ["label"], **count_exprs),
        ]
    )
    return aggregate(
        combined,
        ["label"],
        **{name: f"coalesce(max({name}), 0)" for name in combined.columns[1:]},
    )


def leaderboard(
    df: DataFrame, target_accuracy: float = FAULT_ACCURACY_TARGET
) -> DataFrame:
    """Return `multiclass_metrics` per `model_name`, ranked by accuracy and compared with `target_accuracy`."""
    # An unpartitioned window is safe here because there is only one row per model.
    return multiclass_metrics(df, ["model_name"]).selectExpr(
        "*",
        "row_number() OVER (ORDER BY -accuracy, model_name) AS rank",
        f"accuracy >= {double(target_accuracy)} AS target_met",
        f"greatest(0D, {double(target_accuracy)} - accuracy) AS gap_to_target",
    )


def score_curve(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return one ROC and precision-recall point per distinct probability, for labels 0 and 1.

    Each point also has the counts of `positives` and `negatives` scored exactly at its `threshold`.
    """
    counts = aggregate(
        df,
        [*group_cols, "probability AS threshold"],
        positives="sum(label)",
        negatives="sum(1 - label)",
    )
    totals = running_totals(
        counts, group_cols, ["-threshold"], ["positives", "negatives"]
    )
    return totals.selectExpr(
        *group_cols,
        "threshold",
        "running_positives AS tp",
        "running_negatives AS fp",
        "try_divide(running_positives, total_positives) AS recall",
        "try_divide(running_negatives, total_negatives) AS false_positive_rate",
        "running_positives / (running_positives + running_negatives) AS precision",
        "positives",
        "negatives",
    )


def binary_metrics(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute confusion counts and metrics for alerts at probability > 0.5, exact ROC AUC, and quality gate status."""
    confusion_counts = aggregate(
        score_curve(df, group_cols),
        group_cols,
        tp="sum(IF(threshold > 0.5D, positives, 0))",
        fp="sum(IF(threshold > 0.5D, negatives, 0))",
        fn="sum(IF(threshold > 0.5D, 0, positives))",
        tn="sum(IF(threshold > 0.5D, 0, negatives))",
        ordered_pairs="sum(negatives * (tp - positives / 2))",
    )
    metrics = with_columns(
        confusion_counts,
        accuracy="(tp + tn) / (tp + fp + fn + tn)",
        precision=_safe_divide("tp", "tp + fp"),
        recall=_safe_divide("tp", "tp + fn"),
        f1=_safe_divide("2 * tp", "2 * tp + fp + fn"),
        false_positive_rate="try_divide(fp, fp + tn)",
        roc_auc="try_divide(ordered_pairs, double(tp + fn) * (fp + tn))",
    )
    quality_gates = f"accuracy >= {double(MAINTENANCE_ACCURACY_THRESHOLD)} AND false_positive_rate <= {double(FALSE_POSITIVE_RATE_THRESHOLD)}"
    return with_columns(
        metrics.drop("ordered_pairs"), passes=f"coalesce({quality_gates}, false)"
    )


def compact_roc_curve(
    df: DataFrame, group_cols: Sequence[str], max_points: int = 1000
) -> DataFrame:
    """Downsample each ROC curve to at most `max_points` exact points, with the area under them as `roc_auc`.

    The curve is split into equal-length segments, keeping the first and last point of each. This preserves jumps
    exactly and bounds the AUC error at about 1/`max_points`.
    """
    curve = score_curve(df, group_cols).where(
        "recall IS NOT NULL AND false_positive_rate IS NOT NULL"
    )
    segment = f"floor((recall + false_positive_rate) / 2 * {max_points // 2 - 1})"
    point = "struct(threshold, recall, false_positive_rate)"
    endpoints = aggregate(
        curve,
        [*group_cols, segment],
        ends=f"array_distinct(array(min({point}), max({point})))",
    )
    partition_clause = f"PARTITION BY {', '.join(group_cols)}"
    window = f"OVER ({partition_clause} ORDER BY threshold DESC)"
    width = f"false_positive_rate - lag(false_positive_rate, 1, 0D) {window}"
    area = f"({width}) * (recall + lag(recall, 1, 0D) {window})"
    trapezoids = with_columns(
        endpoints.selectExpr(*group_cols, "inline(ends)"), area=area
    )
    return with_columns(
        trapezoids, roc_auc=f"sum(area) OVER ({partition_clause}) / 2"
    ).drop("area")


def regression_metrics(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute MSE, RMSE, MAE, MAPE and R squared. MAPE excludes rows with a zero label, counted in `zero_cases`."""
    return aggregate(
        with_columns(df, error="label - prediction"),
        group_cols,
        cases="count(1)",
        zero_cases="count_if(label = 0)",
        mse="avg(error * error)",
        rmse="sqrt(avg(error * error))",
        mae="avg(abs(error))",
        mape="100 * avg(abs(try_divide(error, label)))",
        r2="IF(min(label) < max(label), 1 - try_divide(avg(error * error), var_pop(label)), NULL)",
    )


def histogram(df: DataFrame, group_cols: Sequence[str], bins: int = 30) -> DataFrame:
    """Count `value` in equal-width bins over each group's range, including empty bins. The last bin is right-closed."""
    padding = "IF(min(value) = max(value), 0.5D, 0D)"
    ranges = aggregate(
        df, group_cols, low=f"min(value) - {padding}", high=f"max(value) + {padding}"
    )
    bin_expr = (
        f"int(least({bins - 1}, floor(try_divide({bins} * (value - low), high - low))))"
    )
    binned = with_columns(join_groups(df, ranges, group_cols, "value"), bin=bin_expr)
    counts = aggregate(binned, [*group_cols, "low", "high", "bin"], cases="count(1)")
    count_maps = aggregate(
        counts,
        [*group_cols, "low", "high"],
        counts="map_from_entries(collect_list(struct(bin, cases)))",
    )
    return count_maps.selectExpr(
        "*", f"explode(sequence(0, {bins - 1})) AS bin"
    ).selectExpr(
        *group_cols,
        "bin",
        f"low + bin * (high - low) / {bins} AS lower_edge",
        f"low + (bin + 1) * (high - low) / {bins} AS upper_edge",
        "coalesce(try_element_at(counts, bin), 0) AS cases",
    )


def soft_vote(
    scores: DataFrame,
    key_cols: Sequence[str],
    num_classes: int,
    tolerance: float = 1e-12,
) -> DataFrame:
    """Average `probabilities` for each sample scored by at least two models, and predict the most likely class.

    Means within `tolerance` of the maximum tie and the lowest index wins, so summation order cannot change the result.
    """
    means = array(f"avg(probabilities[{index}])" for index in range(num_classes))
    votes = aggregate(
        scores, key_cols, models="int(count(1))", mean_probabilities=means
    ).where("models >= 2")
    votes = with_columns(
        votes, bar=f"array_max(mean_probabilities) - {double(tolerance)}"
    )
    when_clauses = " ".join(
        f"WHEN mean_probabilities[{index}] >= bar THEN {index}"
        for index in range(num_classes)
    )
    predictions = with_columns(votes, predicted_label=f"CASE {when_clauses} END").drop(
        "bar"
    )
    return with_columns(predictions, confidence="mean_probabilities[predicted_label]")


def _safe_divide(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def _weighted_avg(metric: str) -> str:
    return f"sum({metric} * support) / sum(support)"
