"""Check jobs that can be expressed in SQL against their reference queries."""

import duckdb
import pyarrow as pa
import pytest

from coilwatch.operators.ordered import MIN_BLOCK_ROWS
from coilwatch.plans import (
    telemetry,
    telemetry_sql,
)
from tests.compare import assert_same


def test_rolling_features_match_sql_across_block_boundaries(spark, supplied, tmp_path):
    path = f"{tmp_path}/telemetry_readings.parquet"
    with duckdb.connect() as connection:
        readings = connection.read_parquet(
            f"{supplied}/sf0.01/telemetry_readings.parquet"
        )
        readings.select("* REPLACE ('TXm1' AS dataset_name)").write_parquet(path)
        connection.read_parquet(path).create_view("telemetry_readings")
        expected = pa.table(
            connection.sql(telemetry_sql.ROLLING_OIL_TEMPERATURE)
        ).to_pylist()
    assert len(expected) > 1.5 * MIN_BLOCK_ROWS
    assert_same(
        telemetry.rolling_oil_temperature(spark, str(tmp_path)), expected, "reading_id"
    )
