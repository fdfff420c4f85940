"""Test token counts and sequence packing against the tokenizer's encoding of full texts."""

import math
import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, normalizers

from coilwatch.errors import InputError, MissingInputError
from coilwatch.llm import jobs, tokens
from coilwatch.llm.lengths import length_histogram, length_quantiles, truncation_costs
from coilwatch.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    sum_of_squares_bins,
)
from tests.compare import assert_same, rows
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, generate_text


def validate_and_count_sequences(pieces: list[dict], context_length: int) -> int:
    """Assert that each sequence is contiguous and fits the context length, then return the sequence count."""
    end_offsets = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == end_offsets[piece["sequence_id"]]
        end_offsets[piece["sequence_id"]] += piece["length"]
    assert max(end_offsets.values()) <= context_length
    return len(end_offsets)


def test_packs_all_documents_with_near_optimal_sequence_count(
    spark, corpus_dir, token_ids
):
    packed = rows(jobs.packed_pieces(spark, corpus_dir))
    expected = []
    for doc_id, ids in token_ids.items():
        for piece, start in enumerate(range(0, len(ids) + 1, 4096)):
            piece_tokens = np.array([*ids, 1][start : start + 4096], "<u4")
            expected.append(
                (doc_id, piece, start, len(piece_tokens), zlib.crc32(piece_tokens))
            )
    assert list(packed[0]) == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "copy",
    ]
    assert sorted(tuple(row.values())[:5] for row in packed) == sorted(expected)
    assert (
        validate_and_count_sequences(packed, 4096)
        <= math.ceil(sum(row["length"] for row in packed) / 4096) + 2
    )


def test_each_bin_assignment_minimises_sum_of_squares():
    def sum_of_squares(gaps: list[int]) -> int:
        return sum(count * count for gap, count in Counter(gaps).items() if gap)

    lengths, gaps = np.random.default_rng(0).integers(1, 13, 400), []
    for length, bin_index in zip(lengths, sum_of_squares_bins(lengths, 12)):
        options = {
            i: [*gaps[:i], gap - length, *gaps[i + 1 :]]
            for i, gap in enumerate([*gaps, 12])
            if gap >= length
        }
        assert sum_of_squares(options[bin_index]) == min(
            map(sum_of_squares, options.values())
        )
        gaps = options[bin_index]


def test_packing_round_trips_all_rows_across_shards(spark, vocabulary, encode):
    records = [(index, generate_text(index, index % 23)) for index in range(300)]
    records += [
        (7, generate_text(7, 7)),
        (None, "no id"),
        (None, None),
        (400, "a " * 31),
        (401, "a " * 32),
    ]
    packed = pack_pieces(
        split_into_pieces(documents(spark, records), vocabulary, context=32),
        context=32,
        shard_pieces=100,
    )
    actual = Counter()
    for sequence in rows(assemble_sequences(packed)):
        pieces = np.split(
            np.frombuffer(sequence["ids"], "<u4"), sequence["offsets"][1:]
        )
        actual.update(zip(sequence["doc_ids"], map(tuple, pieces)))
    encoded = [(doc_id, (*encode(text), 1)) for doc_id, text in records]
    assert actual == Counter(
        (doc_id, ids[i : i + 32])
        for doc_id, ids in encoded
        for i in range(0, len(ids), 32)
    )
    assert (
        validate_and_count_sequences(rows(packed), 32)
        < 1.1 * sum(len(ids) for _, ids in encoded) / 32
    )


def test_packing_numbers_duplicates_and_is_independent_of_row_order(spark, vocabulary):
    records = [
        (index % 40, generate_text(index % 40, index % 40)) for index in range(100)
    ]
    original_df, reordered_df = (
        pack_pieces(
            split_into_pieces(df, vocabulary, context=32), context=32, shard_pieces=60
        )
        for df in (
            documents(spark, records),
            documents(spark, records[::-1]).repartition(5),
        )
    )
    assert_same(original_df, rows(reordered_df), "doc_id copy piece")
    assert {row["copy"] for row in rows(original_df)} == {0, 1, 2}


def test_rejects_pieces_with_invalid_length(spark):
    with pytest.raises(InputError, match="2 pieces"):
        pack_pieces(spark.range(10).toDF("length"), context=8)


def test_histogram_totals_quantiles_and_truncation_costs(spark, corpus_dir, token_ids):
    lengths = np.array([len(ids) for ids in token_ids.values()])
    histogram = jobs.token_length_histogram(spark, corpus_dir)
    expected = [
        {
            "n_tokens": length,
            "documents": (lengths == length).sum(),
            "documents_at_least": (lengths >= length).sum(),
            "tokens_at_least": lengths[lengths >= length].sum(),
            "share_at_most": (lengths <= length).mean(),
            "truncated_tokens": lengths.clip(max=length).sum(),
            "total_documents": len(lengths),
            "total_tokens": lengths.sum(),
        }
        for length in set(lengths)
    ]
    assert_same(histogram, expected, "n_tokens")

    fractions = [0, 0.013, 0.499, 0.99, 1]
    limits = [0, 1, 777, 4096, 10**10]
    quantiles = [
        row["n_tokens"] for row in rows(length_quantiles(histogram, fractions))
    ]
    assert quantiles == list(np.quantile(lengths, fractions, method="inverted_cdf"))
    costs = [
        (row["documents_cut"], row["tokens_kept"])
        for row in rows(truncation_costs(histogram, limits))
    ]
    assert costs == [
        ((lengths > limit).sum(), lengths.clip(max=limit).sum()) for limit in limits
    ]


def test_whitespace_sensitive_tokenizer_encodes_full_texts(spark):
    path = str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = 2 * EDGE_CASE_TEXTS[:12]
    tokenizer = Tokenizer.from_file(path)
    histogram = length_histogram(
        documents(spark, [(None, text) for text in texts]),
        tokens.Vocabulary(spark, path),
    )
    expected = Counter(
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    )
    assert {row["n_tokens"]: row["documents"] for row in rows(histogram)} == expected


def test_word_cache_eviction_preserves_token_ids(spark, encode, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_BYTES", 2000)
    records = [
        (index, generate_text(index, 150) + " " * (1 << 21)) for index in range(5)
    ]
    pieces = rows(
        split_into_pieces(
            documents(spark, records).coalesce(1), tokens.Vocabulary(spark)
        )
    )
    actual = {
        piece["doc_id"]: list(np.frombuffer(piece["ids"], "<u4")) for piece in pieces
    }
    assert actual == {doc_id: [*encode(text.strip()), 1] for doc_id, text in records}


@pytest.mark.parametrize(
    "variant", ["as it is", "keeps the case", "has a plain added token"]
)
def test_plain_word_fast_path_is_enabled_only_when_token_ids_match(variant):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], tokens.DEFAULT_TOKENIZER_FILE))
    )
    if variant == "keeps the case":
        tokenizer.normalizer = normalizers.NFC()
    if variant == "has a plain added token":
        tokenizer.add_tokens(["ingth"])
    encoder = tokens._WordEncoder(tokenizer)
    rng = np.random.default_rng(3)
    assert (encoder.plain is not None) == (variant == "as it is")

    fragments = [
        "th",
        "E",
        "ing",
        "Qz",
        "a",
        *"   \n.,;:!?",
        *"7ßÜÿЖёİΣ\u00a0\u0301",
        "'s",
        "</w>",
        "<|endoftext|>",
    ]
    random_texts = ["".join(rng.choice(fragments, 400)) for _ in range(100)]
    for texts in (
        random_texts,
        random_texts[:3],
        ["Only plain words."],
        ["42 (none)"],
        [""],
    ):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            list(text_tokens) for text_tokens in np.split(ids, offsets[1:-1])
        ] == expected


def test_missing_tokenizer_error_includes_filename(spark, tmp_path):
    with pytest.raises(MissingInputError, match="none.json"):
        tokens.Vocabulary(spark, str(tmp_path / "none.json"))
