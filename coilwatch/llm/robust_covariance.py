"""Minimum covariance determinant (MCD) estimation for any number of groups, using only built-in Spark functions.

The estimate is the mean and covariance of the fraction of a group's points with the smallest covariance determinant,
which makes it robust to outliers. It is computed with concentration steps (Rousseeuw and Van Driessen 1999), which
start from medians and quartiles and refit to the points closest to the previous fit. The covariance is regularized by
adding the identity matrix (Boudt et al. 2020), so that a feature that is constant for most points does not make it
singular.

Each step is one aggregation: moments are summed per group and distance bin, and the closest bins form the next fit.
Points are never sorted or collected, and fits stay in a table.
"""

import logging
import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame

from coilwatch.functions.literals import double
from coilwatch.operators.frames import aggregate, with_columns, union_by_name
from coilwatch.operators.joins import join_stored_groups
from coilwatch.storage.scratch import Workspace

log = logging.getLogger(__name__)

MAX_STEPS = 30
# A group has converged when a step lowers its log determinant by no more than this.
TOLERANCE = 0.02
BINS_PER_LOG_UNIT = 32
MAX_BROADCAST_FITS = 50_000


def fit_groups(
    points: DataFrame, columns: Sequence[str], support: float, workspace: Workspace
) -> DataFrame:
    """Fit an MCD estimate for each `group`, using the `support` fraction of its points.

    The `columns` must be finite, bounded, and scaled so that a difference of 1 is negligible. Each fit has the group's
    `size`, the mean `m_<i>`, the covariance `c_<i>_<j>` (consistency-corrected for normal data) and its Cholesky factor
    `l_<i>_<j>`. Groups that have not `converged` after MAX_STEPS keep their last fit, and a warning reports how many.
    """
    consistency_factor = support / chi_square_cdf(
        chi_square_quantile(support, len(columns)), len(columns) + 2
    )
    active_fits = workspace.table(_initial_fits(points, columns), "fits")
    converged_fits = []
    for _ in range(MAX_STEPS):
        scored = with_distance(points, active_fits, columns, how="inner")
        fits = workspace.table(
            _concentration_step(scored, columns, support, consistency_factor), "fits"
        )
        converged_fits.append(fits.where("converged"))
        active_fits = fits.where("NOT converged")
        if not (num_unconverged := active_fits.count()):
            return union_by_name(converged_fits)
    log.warning(
        "The robust fits of %d groups have not converged after %d steps",
        num_unconverged,
        MAX_STEPS,
    )
    return union_by_name([*converged_fits, active_fits])


def blend_fits(fits: DataFrame, width: int) -> DataFrame:
    """Compute the mean and covariance of the mixture of fits in each `group`. The `share` weights must sum to 1."""
    means = {f"m_{i}": f"sum(share * m_{i})" for i in range(width)}
    covariance = {
        f"c_{i}_{j}": f"sum(share * (c_{i}_{j} + m_{i} * m_{j})) - {means[f'm_{i}']} * {means[f'm_{j}']}"
        for j, i in combinations_with_replacement(range(width), 2)
    }
    return _with_cholesky_factor(
        aggregate(fits, ["group"], **means, **covariance), width
    )


def with_distance(
    points: DataFrame, fits: DataFrame, columns: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join each point to the fit for its `group` and add its squared Mahalanobis distance as `squared_distance`."""
    joined = join_stored_groups(
        points, fits, ["group"], ", ".join(columns), MAX_BROADCAST_FITS, how
    )
    for i, name in enumerate(columns):
        substitution_terms = "".join(f" - l_{i}_{j} * z_{j}" for j in range(i))
        joined = with_columns(
            joined, **{f"z_{i}": f"({name} - m_{i}{substitution_terms}) / l_{i}_{i}"}
        )
    return with_columns(
        joined,
        squared_distance=" + ".join(f"z_{i} * z_{i}" for i in range(len(columns))),
    )


def chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF using the series expansion of the incomplete gamma function."""
    half_value, shape = value / 2, dof / 2
    terms = range(int(value) + 100)
    return math.fsum(
        math.exp(
            (shape + k) * math.log(half_value) - half_value - math.lgamma(shape + k + 1)
        )
        for k in terms
    )


def chi_square_quantile(share: float, dof: int) -> float:
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high) if chi_square_cdf(middle, dof) < share else (low, middle)
        )
    return high


def _initial_fits(points: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Initialize fits from medians and IQRs. Rounding limits the distinct values that `percentile` holds in memory."""
    quartiles = {
        f"q_{i}": f"percentile(rint({name} * 8) / 8, array(.25, .5, .75))"
        for i, name in enumerate(columns)
    }
    moments = {f"m_{i}": f"q_{i}[1]" for i in range(len(columns))}
    for j, i in combinations_with_replacement(range(len(columns)), 2):
        moments[f"l_{i}_{j}"] = (
            f"hypot((q_{i}[2] - q_{i}[0]) / 1.349D, 1D)" if i == j else "0D"
        )
    fits = with_columns(
        aggregate(points, ["group"], **quartiles),
        **moments,
        log_determinant="double('Infinity')",
    )
    return fits.drop(*quartiles)


def _concentration_step(
    scored: DataFrame, columns: Sequence[str], support: float, consistency_factor: float
) -> DataFrame:
    """Refit each group to the closest `support` fraction of its points. The bin at the cutoff gets a partial weight."""
    indexes = range(len(columns))
    products = {
        f"m_{i}_{j}": f"{columns[i]} * {columns[j]}"
        for j, i in combinations_with_replacement(indexes, 2)
    }
    terms = {f"m_{i}": columns[i] for i in indexes} | products

    binned = with_columns(
        scored, bin=f"floor({BINS_PER_LOG_UNIT} * log1p(squared_distance))"
    )
    sums = {name: f"sum({sql})" for name, sql in terms.items()}
    bins = aggregate(binned, ["group", "log_determinant", "bin"], n="count(1)", **sums)
    remaining_support = f"{double(support)} * sum(n) OVER (PARTITION BY group) - sum(n) OVER (PARTITION BY group ORDER BY bin) + n"
    fits = aggregate(
        with_columns(
            bins, weight=f"greatest(0D, least(1D, ({remaining_support}) / n))"
        ),
        ["group"],
        size="sum(n)",
        before="max(log_determinant)",
        **{name: f"sum(weight * {name}) / sum(weight * n)" for name in terms},
    )
    covariance = {
        f"c_{i}_{j}": f"{double(consistency_factor)} * (m_{i}_{j} - m_{i} * m_{j}) + {int(i == j)}"
        for j, i in combinations_with_replacement(indexes, 2)
    }
    fits = _with_cholesky_factor(
        with_columns(fits, **covariance).drop(*products), len(columns)
    )
    return with_columns(
        fits, converged=f"before - log_determinant <= {double(TOLERANCE)}"
    ).drop("before")


def _with_cholesky_factor(fits: DataFrame, width: int) -> DataFrame:
    def residual_expr(i: int, j: int) -> str:
        return f"c_{i}_{j}" + "".join(f" - l_{i}_{k} * l_{j}_{k}" for k in range(j))

    for j in range(width):
        factor_column = {
            f"l_{i}_{j}": f"({residual_expr(i, j)}) / sqrt({residual_expr(j, j)})"
            for i in range(j, width)
        }
        fits = with_columns(fits, **factor_column)
    return with_columns(
        fits, log_determinant=" + ".join(f"2 * ln(l_{i}_{i})" for i in range(width))
    )
