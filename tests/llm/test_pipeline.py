"""Test the five pipeline stages end to end, and every job on empty tables."""

import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from coilwatch.errors import InputError
from coilwatch.llm import jobs
from coilwatch.storage.store import Store
from tests.compare import rows
from tests.llm.made_up import documents, generate_text, split_words
from tests.llm.test_deduplication import expected_components
from tests.llm.test_packing import validate_and_count_sequences
from tests.llm.test_secret_scan import base_spans


def test_each_stage_processes_previous_stage_output(
    spark, corpus_dir, corpus, texts, encode, tmp_path
):
    packed = rows(corpus_pipeline.run(spark, corpus_dir, str(tmp_path)))
    tables = [pq.read_table(tmp_path / name) for name, _ in corpus_pipeline.STAGES[:-1]]
    assert all(table.schema.equals(corpus["documents"].schema) for table in tables)
    filtered, deduped, masked = (
        {row["doc_id"]: row["text"] for row in table.to_pylist()}
        for table in tables[:3]
    )

    assert filtered.items() <= texts.items() and 0.8 * len(texts) < len(
        filtered
    ) < 0.9 * len(texts)
    assert (
        deduped
        == {
            doc_id: filtered[doc_id]
            for doc_id in expected_components(filtered, 5).values()
        }
        != filtered
    )

    changed_ids = {doc_id for doc_id, text in deduped.items() if masked[doc_id] != text}
    assert (
        changed_ids
        == {doc_id for doc_id, text in deduped.items() if base_spans(text)}
        != set()
    )
    for doc_id in changed_ids:
        assert not base_spans(masked[doc_id])
        assert re.fullmatch(
            r"\S+".join(map(re.escape, masked[doc_id].split("[REDACTED]"))),
            deduped[doc_id],
        )
    assert all(row["n_chars"] == len(row["text"]) for row in tables[2].to_pylist())

    copies = Counter(tables[3]["doc_id"].to_pylist())
    sampled_words = sum(
        len(split_words(masked[doc_id])) * count for doc_id, count in copies.items()
    )
    assert sampled_words == pytest.approx(
        1.5 * sum(len(split_words(text)) for text in masked.values()), rel=0.05
    )
    assert set(copies.values()) == {1, 2} and copies.keys() < masked.keys()

    encoded = {
        doc_id: np.array([*encode(masked[doc_id]), 1], "<u4") for doc_id in copies
    }
    assert Counter((row["doc_id"], row["start"], row["ids"]) for row in packed) == {
        (doc_id, start, ids[start : start + 4096].tobytes()): copies[doc_id]
        for doc_id, ids in encoded.items()
        for start in range(0, len(ids), 4096)
    }
    assert (
        validate_and_count_sequences(packed, 4096)
        < 1.01 * sum(row["length"] for row in packed) / 4096 + 1
    )


def test_pipeline_handles_null_and_duplicate_ids(spark, tmp_path):
    records = [
        *2 * [(1, generate_text(1, 30))],
        (1, None),
        *2 * [(None, generate_text(2, 30))],
        (None, None),
        (3, generate_text(1, 30)),
    ]
    documents(spark, records).write.parquet(f"{tmp_path}/documents.parquet")
    packed = rows(corpus_pipeline.run(spark, str(tmp_path), str(tmp_path)))
    id_counts = [
        Counter(pq.read_table(tmp_path / name)["doc_id"].to_pylist())
        for name, _ in corpus_pipeline.STAGES
    ]
    assert id_counts[:3] == [{1: 2, None: 2, 3: 1}, {1: 1, None: 2}, {1: 1, None: 2}]
    assert (
        id_counts[2] < id_counts[3] == id_counts[4]
        and validate_and_count_sequences(packed, 4096) == 1
    )


def test_pipeline_resumes_from_persisted_stage(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    Store(spark, output_dir).write_table(
        "source_mix",
        documents(spark, [(1, generate_text(1, 30)), (2, generate_text(2, 30))]),
    )
    packed = rows(
        corpus_pipeline.run(spark, str(tmp_path), output_dir, first_stage="packing")
    )
    assert sorted(row["doc_id"] for row in packed) == [1, 2]
    for stage, message in (
        ("near_dedup", "quality_rules does not exist"),
        ("sorting", "none of the stages"),
    ):
        with pytest.raises(InputError, match=message):
            corpus_pipeline.run(spark, str(tmp_path), output_dir, first_stage=stage)


def test_pipeline_handles_empty_corpus(spark, empty_dir):
    packed = corpus_pipeline.run(spark, empty_dir)
    assert packed.count() == 0 and {"doc_id", "sequence_id", "offset", "ids"} <= set(
        packed.columns
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.packed_pieces,
        jobs.quality_verdicts,
        jobs.near_duplicate_components,
        jobs.target_likeness,
        jobs.toxicity_severity,
        jobs.repeated_passage_removal,
        jobs.secret_findings,
        jobs.token_length_histogram,
        jobs.source_mix,
        jobs.nearest_embeddings,
    ],
)
def test_empty_tables_produce_empty_results(spark, empty_dir, job):
    assert rows(job(spark, empty_dir)) == []
