from coilwatch.cli import find_jobs, main


def test_lists_jobs_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    assert "load_thresholds: The exact fleet-wide levels" in capsys.readouterr().out
    assert "stream_gas_ingest" in find_jobs() and "read_readings" not in find_jobs()


def test_run_writes_result_and_passes_settings(spark, data_dir, tmp_path):
    arguments = ["run", "capture_registry_filter", data_dir, "--output", str(tmp_path)]
    assert (
        main(
            [*arguments, "--set", "limit=3", "--set", "transformer_type=ispar_series"],
            spark,
        )
        == 0
    )
    assert [
        row.transformer_type
        for row in spark.read.parquet(f"{tmp_path}/result").collect()
    ] == ["ispar_series"] * 3
    assert main([*arguments, "--set", "colour=red"], spark) == 1


def test_validation_reports_missing_tables(spark, data_dir, tmp_path, capsys):
    assert main(["inventory", data_dir, "--validate-only"], spark) == 0
    assert main(["inventory", str(tmp_path), "--validate-only"], spark) == 1
    assert "capture_files is absent" in capsys.readouterr().err
