"""Feature scoring and selection. Missing values must be null.

Features are unpivoted and scored with grouped aggregates, so the plan is the same size for ten features or a thousand.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coilwatch.functions.literals import array, double, string_array
from coilwatch.functions.numeric import digamma, seeded_uniform
from coilwatch.operators.frames import (
    aggregate,
    unpivot_by_position,
    with_columns,
    records,
    create_local_df,
)
from coilwatch.operators.joins import join_groups
from coilwatch.operators.ordered import running_totals, with_sliding_windows
from coilwatch.operators.sampling import SEED
from coilwatch.operators.scaling import is_constant
from coilwatch.storage.scratch import materialize

NUM_SELECTED_FEATURES = 50
VARIANCE_THRESHOLD = 0.01
CONSTANT_RANGE_TOLERANCE = 1e-9
NUM_NEIGHBOURS = 3
# Tie-breaking noise relative to a feature's magnitude. It grows with the row count when ties could exhaust double precision.
TIE_NOISE, TIE_NOISE_PER_ROW = 1e-10, 1e-14


def variance_report(
    df: DataFrame, features: Sequence[str], threshold: float = VARIANCE_THRESHOLD
) -> DataFrame:
    """Report each feature's `mean`, `variance` after mean imputation and `verdict`: 'constant', 'low_variance' or 'kept'."""
    summary_df = aggregate(
        unpivot_by_position(df, features),
        ["position"],
        missing="count(1) - count(value)",
        mean="avg(value)",
        variance="var_pop(value) * count(value) / count(1)",
        varies=f"max(value) - min(value) >= {double(CONSTANT_RANGE_TOLERANCE)}",
    )
    verdict_expr = f"""CASE WHEN varies IS NOT TRUE THEN 'constant'
        WHEN variance > {double(threshold)} THEN 'kept' ELSE 'low_variance' END"""
    return with_columns(
        _with_feature_names(summary_df, features),
        missing="coalesce(missing, 0)",
        verdict=verdict_expr,
    ).drop("varies")


def anova_scores(
    df: DataFrame, fill_values: dict[str, float], label_col: str
) -> DataFrame:
    """Compute the one-way ANOVA F statistic as `score` for each feature in `fill_values`, after imputing its nulls.

    The score is null where it is undefined, and infinite for a feature that varies only between classes.
    """
    features = list(fill_values)
    fill_array = array(map(double, fill_values.values()))
    class_stats_df = aggregate(
        with_columns(
            unpivot_by_position(df, features, [label_col]),
            value=f"coalesce(value, {fill_array}[position])",
        ),
        ["position", label_col],
        size="count(1)",
        mean="avg(value)",
        variance="IF(min(value) = max(value), 0D, var_pop(value))",
        low="min(value)",
        high="max(value)",
    )
    feature_window = "OVER (PARTITION BY position)"
    mean_squares_df = aggregate(
        with_columns(
            class_stats_df,
            shift=f"mean - sum(size * mean) {feature_window} / sum(size) {feature_window}",
        ),
        ["position"],
        between="try_divide(sum(size * shift * shift), count(1) - 1)",
        within="try_divide(sum(size * variance), sum(size) - count(1))",
        constant=is_constant("min(low)", "max(high)"),
    )
    score_expr = """CASE WHEN constant OR `between` IS NULL THEN NULL
        WHEN within = 0 THEN double('Infinity') ELSE try_divide(`between`, within) END"""
    return _with_feature_names(
        mean_squares_df.selectExpr("position", f"{score_expr} AS score"), features
    )


def mutual_information(
    df: DataFrame,
    features: Sequence[str],
    key_col: str,
    label_col: str,
    seed: int = SEED,
) -> DataFrame:
    """Estimate the mutual information with the label as `score` for each feature that `variance_report` keeps.

    Uses the nearest-neighbour estimator of Ross (2014). In one dimension a point's k nearest same-class neighbours
    are within k rows of it in sorted order, and the number of points within a radius is the difference of two running
    counts, so no pairwise join is needed.
    """
    feature_stats = records(variance_report(df, features).where("verdict = 'kept'"))
    feature_stats.sort(key=lambda row: features.index(row["feature"]))
    retained_features = [row["feature"] for row in feature_stats]
    if not retained_features:
        return create_local_df(df.sparkSession, [], "feature STRING, score DOUBLE")

    class_sizes_df = aggregate(df, [label_col], class_size="count(1)").where(
        "class_size > 1"
    )
    samples_df = join_groups(df, class_sizes_df, [label_col], key_col).selectExpr(
        "*", f"xxhash64({key_col}) AS point"
    )
    means = array(double(row["mean"]) for row in feature_stats)
    relative_noise = max(TIE_NOISE, TIE_NOISE_PER_ROW * df.count())
    noise_scales = array(
        double(relative_noise * max(abs(row["mean"]), row["variance"] ** 0.5))
        for row in feature_stats
    )
    jitter = f"{noise_scales}[position] * (2 * {seeded_uniform(seed, 'ties', 'point', 'position')} - 1)"
    points_df = with_columns(
        unpivot_by_position(
            samples_df, retained_features, ["point", label_col, "class_size"]
        ),
        value=f"coalesce(value, {means}[position]) + {jitter}",
    )
    neighbour_counts_df = _count_points_within_bounds(
        _with_knn_bounds(materialize(points_df, "feature-points"), label_col)
    )
    terms = f"{digamma(f'least({NUM_NEIGHBOURS}, class_size - 1)')} - {digamma('class_size')} - {digamma('nearer')}"
    scores_df = aggregate(
        neighbour_counts_df, ["position"], score=f"{digamma('count(1)')} + avg({terms})"
    )
    return with_columns(
        _with_feature_names(scores_df, retained_features), score="greatest(0D, score)"
    )


def ranked(scores_df: DataFrame, top_n: int = NUM_SELECTED_FEATURES) -> DataFrame:
    """Given one row per feature, add `rank` by descending score, then name, and flag the first `top_n` as `selected`."""
    ranked_df = with_columns(
        scores_df, rank="row_number() OVER (ORDER BY score DESC NULLS LAST, feature)"
    )
    return with_columns(ranked_df, selected=f"rank <= {int(top_n)}")


def _with_feature_names(summary_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace `position` with the `feature` name. A feature without a summary row gets nulls."""
    names_df = summary_df.sparkSession.range(0, 1, 1, 1).selectExpr(
        f"posexplode({string_array(features)}) AS (position, feature)"
    )
    # Safe to broadcast: the summary has at most one row per feature.
    return names_df.join(F.broadcast(summary_df), "position", "left").drop("position")


def _with_knn_bounds(points_df: DataFrame, label_col: str) -> DataFrame:
    """Add `low` and `high`, the bounds of the interval centred on each point that reaches its k-th nearest same-class neighbour."""
    offsets = [
        offset for offset in range(-NUM_NEIGHBOURS, NUM_NEIGHBOURS + 1) if offset
    ]
    lag_exprs = {
        f"near_{index}": f"lag(value, {offset}) OVER ({{window}})"
        for index, offset in enumerate(offsets)
    }
    neighbours_df = with_sliding_windows(
        points_df,
        ["position", label_col],
        ["value", "point"],
        lag_exprs,
        NUM_NEIGHBOURS,
        NUM_NEIGHBOURS,
    )
    candidates = array(
        f"struct(coalesce(abs({name} - value), double('Infinity')) AS distance, {name} AS value)"
        for name in lag_exprs
    )
    kth_neighbour_df = with_columns(
        neighbours_df,
        edge=f"sort_array({candidates})[int(least({NUM_NEIGHBOURS}, class_size - 1)) - 1].value",
    )
    return with_columns(
        kth_neighbour_df,
        low="least(edge, 2 * value - edge)",
        high="greatest(edge, 2 * value - edge)",
    )


def _count_points_within_bounds(points_df: DataFrame) -> DataFrame:
    """For each point, compute `nearer`, the number of points of the same feature strictly between `low` and `high`."""
    # On ties, upper bounds sort before points and lower bounds after them, which makes both bounds exclusive.
    sweep_events_df = points_df.selectExpr(
        "position",
        "point",
        "class_size",
        "inline(array(struct(high, -1), struct(value AS high, 0), struct(low AS high, 1))) AS (place, side)",
    )
    running_counts_df = running_totals(
        with_columns(sweep_events_df, points="int(side = 0)"),
        ["position"],
        ["place", "side", "point"],
        ["points"],
    )
    return aggregate(
        running_counts_df.where("side != 0"),
        ["position", "point", "class_size"],
        nearer="greatest(1, sum(-side * running_points))",
    )
