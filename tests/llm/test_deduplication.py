"""Test repeated passage removal and near-duplicate detection against SQL and brute-force references."""

import math
import random
from itertools import combinations, pairwise

import pytest

from coilwatch.errors import InputError
from coilwatch.llm import jobs, jobs_sql, near_duplicates
from coilwatch.llm.components import connected_components
from coilwatch.llm.minhash import MinHashSettings
from coilwatch.llm.near_duplicates import near_duplicate_groups
from coilwatch.llm.passages import remove_repeated_passages, window_lengths
from coilwatch.operators.frames import create_local_df
from coilwatch.storage.scratch import Workspace
from tests.compare import assert_same, rows
from tests.llm.made_up import (
    CLASHING_COLUMNS,
    documents,
    apply_random_edits,
    generate_text,
    split_words,
)


def expected_removed_positions(
    texts: dict[int, str], window: int
) -> dict[int, set[int]]:
    first_doc_ids = {}
    removed = {doc_id: set() for doc_id in texts}
    for doc_id, text in sorted(texts.items()):
        words = split_words(text)
        for start in range(len(words) - window + 1):
            if (
                first_doc_ids.setdefault(tuple(words[start : start + window]), doc_id)
                < doc_id
            ):
                removed[doc_id].update(range(start, start + window))
    return removed


def expected_components(texts: dict[int, str], shingle_words: int) -> dict[int, int]:
    def build_shingles(words: list[bytes]) -> set:
        return {
            tuple(words[i : i + shingle_words])
            for i in range(max(len(words) - shingle_words + 1, 1))
            if words
        }

    shingle_sets = {
        doc_id: build_shingles((text or "").encode().lower().split())
        for doc_id, text in texts.items()
    }
    groups = {doc_id: {doc_id} for doc_id in texts}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        overlap = len(left & right)
        if (
            overlap
            and 100 * overlap >= 80 * (len(left) + len(right) - overlap)
            and right_id not in groups[left_id]
        ):
            merged = groups[left_id] | groups[right_id]
            groups |= dict.fromkeys(merged, merged)
    return {doc_id: min(group) for doc_id, group in groups.items()}


def test_repeated_passages_match_sql(spark, corpus_dir, corpus_sql):
    expected = corpus_sql(jobs_sql.REPEATED_PASSAGES)
    assert any(0 < row["n_removed"] < row["n_words"] for row in expected)
    assert_same(jobs.repeated_passage_removal(spark, corpus_dir), expected, "doc_id")


def test_window_lengths_double():
    assert window_lengths(50, 16) == [13, 25, 50] and window_lengths(64, 8) == [
        8,
        16,
        32,
        64,
    ]
    assert window_lengths(5, 16) == [5]


def test_passage_removal_prunes_false_candidates_with_two_word_vocabulary(spark):
    rng = random.Random(1)
    texts = {
        doc_id: " ".join(rng.choices("ab", k=rng.randrange(60)))
        for doc_id in range(-20, 60)
    }
    texts[99] = (
        "b\n\nb  c\t"
        + " ".join(split_words(max(texts.values(), key=len)))
        + "  \n d e "
    )
    records = [
        *texts.items(),
        (99, "a lesser text"),
        (99, texts[99]),
        (None, texts[99]),
        (None, None),
    ]
    result = rows(
        remove_repeated_passages(
            documents(spark, records), window_words=13, max_seed_words=4
        )
    )

    expected = expected_removed_positions(texts, 13)
    assert len(result) == len(texts) + 2 and 20 < sum(map(bool, expected.values())) < 70
    for row in (row for row in result if row["doc_id"] is not None):
        removed, words = expected[row["doc_id"]], split_words(texts[row["doc_id"]])
        assert {
            i for span in row["removed"] for i in range(span["start"], span["end"])
        } == removed
        assert split_words(row["text"]) == [
            word for i, word in enumerate(words) if i not in removed
        ]
        assert (row["n_words"], row["n_removed"]) == (len(words), len(removed))
        assert all(
            row[name] == "extra"
            for name in CLASHING_COLUMNS
            if name not in ("n_words", "removed")
        )
    assert [row["text"] for row in result if row["doc_id"] == 99] == ["b\n\nb  c\td e "]
    assert {row["text"] for row in result if row["doc_id"] is None} == {texts[99], None}


def test_near_duplicates_match_sql(spark, corpus_dir, corpus_sql):
    expected = corpus_sql(jobs_sql.NEAR_DUPLICATE_COMPONENTS)
    assert_same(jobs.near_duplicate_components(spark, corpus_dir), expected, "doc_id")


def test_clusters_spanning_many_blocks_stay_connected(spark):
    """Cover a large cluster around one text, isolated pairs, a chain, and pairs at the similarity threshold."""
    base = generate_text(10, 150)
    outliers = [apply_random_edits(base, 1000 + index, 5) for index in range(40)]
    samples = [
        apply_random_edits(base, index, 1 + index % 3) for index in range(150)
    ] + 60 * [base.upper()]
    samples += outliers + [
        apply_random_edits(outlier, 2000 + index, 2)
        for index, outlier in enumerate(outliers)
    ]
    samples += [
        " ".join(split_words(generate_text(11, 400))[start : start + 100])
        for start in range(0, 300, 10)
    ]
    for seed in range(20, 40):
        samples += [generate_text(seed, 104), generate_text(seed, 84 - seed % 2)]
    random.Random(2).shuffle(samples)
    texts = dict(enumerate(samples))
    df = documents(
        spark, [*texts.items(), (3, texts[3]), (4, None), (None, base), (None, base)]
    )

    result = rows(near_duplicate_groups(df, block_shingles=3000))
    assert [
        (row["component_id"], row["kept"]) for row in result if row["doc_id"] is None
    ] == 2 * [(None, True)]
    actual = sorted(
        (row["doc_id"], row["component_id"])
        for row in result
        if row["doc_id"] is not None
    )
    assert actual == sorted(expected_components(texts, 5).items())


def test_search_scales_linearly_on_templated_pages(spark, monkeypatch):
    original_link = near_duplicates._SimilaritySearch._link
    assignment_counts = []

    def counting_link(search, assignments_df):
        assignment_counts[-1] += assignments_df.count()
        return original_link(search, assignments_df)

    monkeypatch.setattr(near_duplicates._SimilaritySearch, "_link", counting_link)
    for n_pages in (300, 1200):
        records = [
            (index, f"{generate_text(-1, 125)} {generate_text(index + 2, 25)}")
            for index in range(n_pages)
        ]
        records.append((n_pages, apply_random_edits(records[7][1], 0, 2)))
        assignment_counts.append(0)
        result = near_duplicate_groups(
            documents(spark, records), block_shingles=5000
        ).where("NOT kept")
        assert [(row["doc_id"], row["component_id"]) for row in rows(result)] == [
            (n_pages, 7)
        ]
    assert assignment_counts[1] < 6 * assignment_counts[0]


def test_min_collisions_is_derived_from_false_negative_rate():
    pmf = [math.comb(64, k) * 0.8**k * 0.2 ** (64 - k) for k in range(65)]
    threshold = MinHashSettings().min_collisions
    assert sum(pmf[:threshold]) <= 1e-6 < sum(pmf[: threshold + 1])
    assert MinHashSettings(percent=100).min_collisions == 64
    with pytest.raises(InputError, match="too few"):
        MinHashSettings(coordinates=4)


def test_long_shuffled_chain_forms_one_component(spark):
    chain = random.Random(3).sample(range(-100, 100), 200)
    edges = create_local_df(
        spark,
        [*pairwise(chain), (500, 501), (501, 500), (7, 7)],
        "doc_id BIGINT, other BIGINT",
    )
    with Workspace(spark) as workspace:
        assert dict(connected_components(edges, workspace).collect()) == dict.fromkeys(
            range(-99, 100), -100
        ) | {501: 500}
