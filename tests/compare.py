"""Helpers for comparing results regardless of row order."""

import math

from pyspark.sql import DataFrame


def rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_same(
    actual: DataFrame | list[dict],
    expected: list[dict],
    key: str = "",
    tolerance: float = 1e-9,
) -> None:
    """Assert that both sides have the same columns and rows, matching on the space-separated `key` columns."""
    actual = rows(actual) if isinstance(actual, DataFrame) else actual
    assert expected, "a comparison with no rows proves nothing"
    actual_by_key, expected_by_key = (
        {tuple(row[name] for name in key.split()): row for row in side}
        for side in (actual, expected)
    )
    assert (
        actual_by_key.keys() == expected_by_key.keys()
    ), f"keys on one side only: {list(actual_by_key.keys() ^ expected_by_key.keys())[:5]}"
    assert len(actual) == len(expected) == len(expected_by_key), "a key is repeated"
    for row_key, row in expected_by_key.items():
        assert (
            actual_by_key[row_key].keys() == row.keys()
        ), f"columns on one side only: {actual_by_key[row_key].keys() ^ row.keys()}"
        for name, value in row.items():
            actual_value = actual_by_key[row_key][name]
            assert _is_close(
                actual_value, value, tolerance
            ), f"{row_key} {name}: {actual_value!r} != {value!r}"


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(expected, list) and isinstance(actual, list):
        return len(actual) == len(expected) and all(
            _is_close(a, e, tolerance) for a, e in zip(actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
