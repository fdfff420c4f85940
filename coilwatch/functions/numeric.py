"""Numeric SQL expressions that return the same results with ANSI mode on or off."""

from collections.abc import Sequence

from coilwatch.functions.literals import double

EPSILON = 1e-10


def is_finite(value: str) -> str:
    """Check whether a value is finite, returning null for null input.

    Spark orders NaN above infinity, so one comparison excludes both.
    """
    return f"(abs({value}) < double('Infinity'))"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"IF({is_finite(value)}, {value}, NULL)"


def all_finite(values: str) -> str:
    """Check whether an array is non-empty and contains only finite numbers."""
    return (
        f"(NOT array_contains({values}, double('NaN')) AND {is_finite(f'array_min({values})')}"
        f" AND {is_finite(f'array_max({values})')}) IS TRUE"
    )


def safe_divide(numerator: str, denominator: str) -> str:
    """Return the quotient if the denominator exceeds EPSILON, otherwise 0."""
    return f"IF({denominator} > {double(EPSILON)}, try_divide({numerator}, {denominator}), 0D)"


def correlation(covariance: str, std_x: str, std_y: str) -> str:
    """Return Pearson's r, or 0 if either variable is constant (where the built-in `corr` raises in ANSI mode)."""
    return f"greatest(-1D, least(1D, coalesce(try_divide({covariance}, {std_x} * {std_y}), 0D)))"


def row_count(values: Sequence[str]) -> str:
    """Count the non-null values in each row."""
    return "(" + " + ".join(f"int({value} IS NOT NULL)" for value in values) + ")"


def row_sum(values: Sequence[str]) -> str:
    """Sum the values from left to right, treating null as 0."""
    return "(" + " + ".join(f"coalesce({value}, 0D)" for value in values) + ")"


def row_mean(values: Sequence[str]) -> str:
    """Return the mean of the non-null values, or null if there are none."""
    return f"try_divide({row_sum(values)}, {row_count(values)})"


def row_std(values: Sequence[str]) -> str:
    """Return the sample standard deviation of the non-null values, or null if there are fewer than two."""
    sum_squares = row_sum([f"pow({value} - {row_mean(values)}, 2)" for value in values])
    return f"sqrt(try_divide({sum_squares}, greatest({row_count(values)} - 1, 0)))"


def argmax(values: str) -> str:
    """Return the zero-based index of the first occurrence of an array's maximum."""
    return f"int(array_position({values}, array_max({values})) - 1)"


def digamma(value: str) -> str:
    """Approximate the digamma function to about 1e-10 for values of 1 or more.

    The recurrence psi(x) = psi(x + 1) - 1/x shifts the argument into the range where the asymptotic series is accurate.
    """
    shift = 8
    x = f"({value} + {shift}D)"
    recurrence_terms = " - ".join(f"1 / ({value} + {step}D)" for step in range(shift))
    series = f"ln({x}) - 0.5D / {x} - (1 / 12D - (1 / 120D - 1 / (252 * {x} * {x})) / ({x} * {x})) / ({x} * {x})"
    return f"({series} - {recurrence_terms})"


def seeded_hash(seed: int, salt: str, *keys: str) -> str:
    """Hash the keys to a deterministic pseudorandom long, so task retries produce the same values.

    Different salts give independent values.
    """
    return f"xxhash64('{salt}', {int(seed)}L, {', '.join(keys)})"


def seeded_uniform(seed: int, salt: str, *keys: str) -> str:
    """Map `seeded_hash` to a uniform double in [0, 1)."""
    return f"(shiftrightunsigned({seeded_hash(seed, salt, *keys)}, 11) * {double(2.0**-53)})"
