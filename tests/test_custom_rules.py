"""Check task memory usage while a user-defined rule runs."""

import sys

from coilwatch.operators.custom import apply_rule


def test_apply_rule_materializes_one_file_at_a_time(spark):
    def measure_peak_allocations(num_files: int) -> float:
        cell_expr = "named_struct('number', double(row), 'text', string(NULL))"
        tables_df = spark.range(num_files, numPartitions=1).selectExpr(
            *(
                "string(id) AS file_path",
                "array('x') AS columns",
                "array('x') AS feature_columns",
            ),
            f"transform(sequence(1, 500), row -> array({cell_expr})) AS `rows`",
        )
        return (
            apply_rule(
                tables_df, lambda table, feature_columns: sys.getallocatedblocks()
            )
            .selectExpr("max(value)")
            .first()[0]
        )

    assert measure_peak_allocations(1000) - measure_peak_allocations(1) < 1000 * 500
