"""Tests for the corpus jobs CLI."""

import pyarrow.parquet as pq
import pytest

from coilwatch.llm.cli import find_jobs, main


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["--help"])
    assert len(find_jobs()) == 13 and set(find_jobs()) <= set(
        capsys.readouterr().out.split()
    )


def test_output_is_written_under_job_name(spark, corpus_dir, token_ids, tmp_path):
    assert (
        main(["token_length_histogram", corpus_dir, "--output", str(tmp_path)], spark)
        == 0
    )
    totals = pq.read_table(tmp_path / "token_length_histogram")["total_tokens"]
    assert set(totals.to_pylist()) == {sum(map(len, token_ids.values()))}


def test_missing_inputs_are_reported(spark, corpus_dir, tmp_path, capsys):
    output_args = ["--output", str(tmp_path / "out")]
    assert (
        main(
            [
                "packed_pieces",
                corpus_dir,
                *output_args,
                "--tokenizer",
                str(tmp_path / "none.json"),
            ],
            spark,
        )
        == 1
    )
    assert main(["source_mix", str(tmp_path), *output_args], spark) == 1
    stderr = capsys.readouterr().err
    assert "there is no tokenizer" in stderr and "documents is absent" in stderr
