import os
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from coilwatch.session import build_session
from coilwatch.sources.tables import SCHEMAS
from tests.odd_rows import EDGE_CASE_ROWS


def pytest_addoption(parser):
    parser.addoption(
        "--scale", help="take all tables from this folder of TEST_DATA_DIR"
    )
    parser.addoption(
        "--full-size",
        action="store_true",
        help="also train the default models on sf0.1",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A time zone with daylight saving exposes accidental conversions of timezone-naive timestamps.
        "spark.sql.session.timeZone": "Europe/Berlin",
        # The tests run many short queries, for which the optimising JIT compiler costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseSerialGC",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def supplied() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(request, supplied) -> dict[str, pa.Table]:
    """Load the test tables and append edge-case rows. Readings default to a smaller scale than the file tables."""
    tables = {}
    for name in SCHEMAS:
        default_scale = (
            "sf0.001" if name in ("telemetry_readings", "failure_labels") else "sf0.01"
        )
        table = pq.read_table(
            supplied
            / (request.config.getoption("--scale", None) or default_scale)
            / f"{name}.parquet"
        )
        edge_cases = [
            dict(zip(table.column_names, row, strict=True))
            for row in EDGE_CASE_ROWS.get(name, [])
        ]
        tables[name] = pa.concat_tables(
            [table, pa.Table.from_pylist(edge_cases, table.schema)]
        )
    return tables


@pytest.fixture(scope="session")
def data_dir(tables, tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("data")
    for name, table in tables.items():
        pq.write_table(table, directory / f"{name}.parquet")
    return str(directory)


@pytest.fixture(scope="session")
def sql(data_dir):
    """Yield a function that runs DuckDB SQL against the test tables."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        yield lambda statement: pa.table(connection.sql(statement)).to_pylist()
