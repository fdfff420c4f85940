"""Corpus token statistics based on an exact histogram of document lengths.

Texts are tokenized in a single pass. Totals, quantiles and the truncation cost of any context limit are then derived
from the histogram's suffix sums without rescanning the texts. The histogram stays small because a corpus of T tokens
has at most about sqrt(2T) distinct document lengths.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from coilwatch.functions.literals import array, double, struct
from coilwatch.llm.batches import map_chunks
from coilwatch.llm.tokens import Vocabulary
from coilwatch.operators.frames import aggregate, with_columns
from coilwatch.operators.ordered import running_totals


def length_histogram(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return one row for each distinct document length `n_tokens`.

    `documents` counts the documents of exactly that length. `documents_at_least` and `tokens_at_least` are suffix sums
    over that length and all greater ones. `share_at_most` is the length's quantile level, and `truncated_tokens` is the
    number of tokens kept if every document is truncated to it. `total_documents` and `total_tokens` are the same on
    every row.

    Only `text` is read. Every row is counted, including duplicates, and null or empty text has length 0.
    """

    def count_lengths(batch: pa.RecordBatch) -> dict:
        _, offsets = vocabulary.encode(batch["text"])
        return dict(
            zip(
                ("n_tokens", "documents"),
                np.unique(np.diff(offsets), return_counts=True),
            )
        )

    partial_counts = map_chunks(
        documents.selectExpr("string(text) AS text"),
        count_lengths,
        "n_tokens BIGINT, documents BIGINT",
    )
    counts = aggregate(
        partial_counts,
        ["n_tokens"],
        documents="sum(documents)",
        tokens="sum(n_tokens * documents)",
    )
    return running_totals(
        counts, [], ["-n_tokens"], ["documents", "tokens"]
    ).selectExpr(
        "n_tokens",
        "documents",
        "running_documents AS documents_at_least",
        "running_tokens AS tokens_at_least",
        "(total_documents - running_documents + documents) / total_documents AS share_at_most",
        "total_tokens - running_tokens + n_tokens * running_documents AS truncated_tokens",
        "total_documents",
        "total_tokens",
    )


def length_quantiles(histogram: DataFrame, fractions: Sequence[float]) -> DataFrame:
    """Return the smallest length whose cumulative document share reaches each `fraction`, or null if there is none."""
    quantile_structs = [
        struct(
            {
                "fraction": fraction,
                "n_tokens": f"min(IF(share_at_most >= {fraction}, n_tokens, NULL))",
            }
        )
        for fraction in map(double, fractions)
    ]
    return aggregate(histogram, [], answers=array(quantile_structs)).selectExpr(
        "inline(answers)"
    )


def truncation_costs(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return `documents_cut` (the number truncated), `tokens_lost` and `tokens_kept` for each `context_limit`."""

    def sum_above(limit: int, suffix_sum: str) -> str:
        return f"coalesce(max(IF(n_tokens > {limit}, {suffix_sum}, NULL)), 0)"

    cost_structs = [
        struct(
            {
                "context_limit": f"{limit}L",
                "documents_cut": sum_above(limit, "documents_at_least"),
                "tokens_lost": f"{sum_above(limit, 'tokens_at_least')} - {limit} * {sum_above(limit, 'documents_at_least')}",
            }
        )
        for limit in map(int, limits)
    ]
    summary = aggregate(
        histogram,
        [],
        answers=array(cost_structs),
        total="coalesce(max(total_tokens), 0)",
    )
    return with_columns(
        summary.selectExpr("inline(answers)", "total"),
        tokens_kept="total - tokens_lost",
    ).drop("total")
