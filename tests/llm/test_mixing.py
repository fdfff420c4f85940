"""Test source mixing against reference targets computed by iterative budget redistribution."""

from collections import Counter
from itertools import cycle

import pandas as pd
import pytest

from coilwatch.errors import InputError
from coilwatch.llm import jobs
from coilwatch.llm.mixing import MixSettings, allocate_budgets, mix
from tests.compare import rows
from tests.llm.made_up import documents, generate_text, split_words


def expected_redistributed_targets(
    sizes: dict, weights: dict, budget: float, max_passes: int
) -> dict:
    capped = {}
    while True:
        uncapped = [
            source for source in sizes if source not in capped and weights.get(source)
        ]
        remaining, total_weight = budget * sum(sizes.values()) - sum(
            capped.values()
        ), sum(weights[source] for source in uncapped)
        targets = {
            source: remaining * weights[source] / total_weight for source in uncapped
        }
        newly_capped = {
            source: max_passes * sizes[source]
            for source in uncapped
            if targets[source] > max_passes * sizes[source]
        }
        if not newly_capped:
            return dict.fromkeys(sizes, 0) | targets | capped
        capped |= newly_capped


def assert_near_targets(
    result: list[dict], targets: dict, tolerance: float = 0.5
) -> None:
    for source, target in targets.items():
        group = pd.DataFrame([row for row in result if row["source"] == source])
        assert list(group.target) == pytest.approx([target] * len(group)) and set(
            group.source_size
        ) == {group["size"].sum()}
        assert abs(group.taken.sum() - target) <= tolerance * group["size"].max() + 0.5
        assert (
            group.copies.max() - group.copies.min() <= 1
            and (group.taken == group.copies * group["size"]).all()
        )


def test_sampled_source_sizes_are_close_to_targets(spark, corpus_dir, texts):
    result = rows(jobs.source_mix(spark, corpus_dir))
    sizes = Counter()
    assert sorted(row["doc_id"] for row in result) == sorted(texts)
    for row in result:
        assert row["size"] == len(split_words(texts[row["doc_id"]]))
        sizes[row["source"]] += row["size"]
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    assert_near_targets(result, expected_redistributed_targets(sizes, weights, 1.5, 2))
    assert {row["copies"] for row in result} == {0, 1, 2}


def test_mixes_are_nested_and_independent_of_partitioning(spark):
    sources = ["hot", "hot", "hot", "b", None, "unweighted"]
    records = [
        (index, generate_text(index, index % 40), "en", sources[index % 6])
        for index in range(600)
    ]
    records += [
        (1, generate_text(1, 1), "en", "hot"),
        (None, "no id", None, "b"),
        (700, None, None, "silent"),
    ]
    weights = {"hot": 1, "b": 6, None: 2, "silent": 3}
    budgets = [0.0, 0.3, 1.1, 9.0]
    df, sizes = documents(spark, records), Counter()
    for _, text, _, source in records:
        sizes[source] += len(split_words(text))

    result = rows(
        allocate_budgets(df, MixSettings(weights, max_passes=3, bucket_bits=3), budgets)
    )
    mixes = []
    for budget in budgets:
        budget_rows = [row for row in result if row["budget"] == budget]
        assert_near_targets(
            budget_rows, expected_redistributed_targets(sizes, weights, budget, 3)
        )
        mixes.append(
            Counter(row["doc_id"] for row in budget_rows for _ in range(row["copies"]))
        )
    assert not mixes[0] and mixes[1] < mixes[2] < mixes[3]

    mixed_df = mix(df.repartition(5), MixSettings(weights, max_passes=3), 1.1)
    assert (
        mixed_df.columns == df.columns
        and Counter(row["doc_id"] for row in rows(mixed_df)) == mixes[2]
    )


def test_rejects_negative_weights():
    with pytest.raises(InputError):
        MixSettings((1, -1))
