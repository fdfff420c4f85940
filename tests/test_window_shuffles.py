"""Test shuffle partitioning for window sorts over long series."""

import re

from coilwatch.operators import frames
from coilwatch.operators.ordered import with_sliding_windows


def test_window_shuffle_stays_within_bypass_merge_threshold(spark, capsys, monkeypatch):
    monkeypatch.setattr(frames, "MAX_HEAVY_TASK_ROWS", 10)
    df = spark.range(5000).selectExpr("id", "id % 3 AS series")
    with_sliding_windows(
        df, ["series"], ["id"], {"before": "lag(id) OVER ({window})"}, 1
    ).explain()
    assert re.findall(
        r"hashpartitioning\(series#\w+, (\d+)\)", capsys.readouterr().out
    ) == ["200"]


def test_rows_per_sort_partition_stay_within_limit(spark):
    for row_count in (10**6, 10**8, 10**9, 10**11):
        assert (
            row_count / frames.num_sort_partitions(spark.range(1), row_count)
            <= frames.MAX_SORT_TASK_ROWS
        )
