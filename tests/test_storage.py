from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from coilwatch.errors import InputError
from coilwatch.operators.frames import create_local_df
from coilwatch.plans import waveforms
from coilwatch.sources.registry import read_class_folders
from coilwatch.sources.tables import SCHEMAS
from coilwatch.storage import scratch
from coilwatch.storage.store import Store
from tests import brute_force
from tests.compare import rows
from tests.odd_rows import LATE, POWER, START, to_csv_text, make_sine_samples


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    [file] = scratch.materialize(spark.range(0, 3, 1, 1), "numbers").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_store_overwrites_only_its_own_tables(spark, tmp_path):
    (tmp_path / "features").mkdir()
    (tmp_path / "features" / "precious.txt").write_text("someone else's")
    store = Store(spark, str(tmp_path))
    with pytest.raises(InputError, match="not written by coilwatch"):
        store.write_table("features", spark.range(1))
    assert (tmp_path / "features" / "precious.txt").exists()
    assert [
        store.write_table("numbers", spark.range(size)).count() for size in (3, 2)
    ] == [3, 2]


def test_feature_store_refresh_handles_new_modified_and_corrupt_files(spark, tmp_path):
    def make_files_df(**versions: tuple[datetime, str]):
        file_rows = [
            (f"{POWER}/tt/{name}.txt", *version) for name, version in versions.items()
        ]
        return create_local_df(spark, file_rows, SCHEMAS["capture_files"])

    def collect_run_and_rms(df) -> dict[str, tuple]:
        return {
            row["file_path"][-5]: (row["run_no"], pytest.approx(row["a_rms"]))
            for row in rows(df)
        }

    short = to_csv_text(make_sine_samples(8))
    long = to_csv_text(make_sine_samples(30))
    short_rms, long_rms = (
        brute_force.file_features(text)["a_rms"] for text in (short, long)
    )
    initial_files = {
        "a": (START, short),
        "b": (START, short),
        "c": (LATE, short),
        "d": (START, ""),
    }
    make_files_df(**initial_files).write.parquet(f"{tmp_path}/capture_files.parquet")
    result = waveforms.capture_feature_refresh(
        spark, str(tmp_path), str(tmp_path / "out")
    )
    assert collect_run_and_rms(result) == {
        "a": (1, short_rms),
        "b": (1, short_rms),
        "c": (2, short_rms),
    }

    store = Store(spark, f"{tmp_path}/out/features")
    classes = read_class_folders(spark, str(tmp_path))
    updated_df = make_files_df(
        **initial_files
        | {"a": (START, long), "b": (LATE, long), "c": (START, "broken")}
    )
    for _ in range(2):
        table = waveforms.refresh_feature_store(updated_df, classes, store)
    assert table.latest_version() == 3
    assert collect_run_and_rms(table.read().where("usable")) == {
        "a": (1, short_rms),
        "b": (3, long_rms),
    }


def test_workspace_deletes_its_tables_and_restores_session_config(spark):
    def exists_on_disk(df) -> bool:
        return Path(df.inputFiles()[0].removeprefix("file:")).exists()

    with pytest.raises(ZeroDivisionError), scratch.Workspace(spark) as workspace:
        first_df, second_df = (
            workspace.table(spark.range(3), "numbers") for _ in range(2)
        )
        external_df = scratch.materialize(first_df, "numbers")
        workspace.release(first_df, external_df)
        assert not exists_on_disk(first_df) and exists_on_disk(second_df)
        raise ZeroDivisionError
    assert (
        exists_on_disk(external_df)
        and not exists_on_disk(second_df)
        and spark.conf.get(scratch.SHUFFLE_CLEANUP_SETTING) == "false"
    )
