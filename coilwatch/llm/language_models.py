"""Score documents by cross-entropy difference (Moore and Lewis 2010).

One n-gram model is trained on the target text and another on the full corpus. Both use the tokenizer's vocabulary, so
they cover the same tokens. They also share the same order and the same Dirichlet smoothing towards the next lower
order, and corpus counts are scaled to the target's size. The remaining difference between their losses measures how
closely a document resembles the target.

A model underestimates the loss on its own training data, so texts are assigned to folds by hash and each fold is scored
by a pair of models trained on the other folds. Each n-gram is packed into one integer, with its fold in the high bits.

The models are tables of all n-grams, with no pruning. The most frequent n-grams would be hot join keys, so they are
broadcast, up to a fixed limit. Each remaining n-gram makes up a tiny fraction of the corpus and is looked up by a join.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from coilwatch.errors import InputError
from coilwatch.functions.literals import array, double
from coilwatch.llm.batches import (
    to_list_array,
    hash_values,
    map_chunks,
    sizes_to_offsets,
    run_starts,
)
from coilwatch.llm.tokens import Vocabulary, ids_from_binary, ids_to_binary
from coilwatch.operators.frames import aggregate, with_columns, union_by_name
from coilwatch.storage.scratch import Workspace, materialize

MODELS = ("target", "background")
ID_CHUNK_BYTES = 6 << 20


@dataclass(frozen=True)
class NgramSettings:
    """Model settings. `prior` is the lower-order model's pseudocount in each context. `folds` must be at least 2."""

    order: int = 2
    prior: float = 200.0
    max_broadcast_ngrams: int = 500_000
    folds: int = 2


def cross_entropy_difference(
    documents: DataFrame,
    target: DataFrame,
    vocabulary: Vocabulary,
    settings: NgramSettings = NgramSettings(),
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `target_loss`, `background_loss` and `score` (the loss difference) for each row.

    Losses are in bits per token, and a lower score means a document is more similar to the `text` of `target`. The
    background models are trained on `documents`. No model is trained on the text it scores or on an exact duplicate.

    Null texts and texts with no tokens get null losses and a null score. Every row is counted and scored, including
    duplicates, and `doc_id` is only passed through. If the other folds have no target tokens, both models fall back to
    their prior and the score is 0. Texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    token_bits = vocabulary.size.bit_length()
    max_order = (63 - settings.folds.bit_length()) // token_bits
    if (
        not 1 <= settings.order <= max_order
        or settings.prior <= 0
        or settings.folds < 2
    ):
        raise InputError(
            f"{settings} is out of range for a vocabulary of {vocabulary.size} tokens"
        )
    ngrams = partial(_ngrams, settings, vocabulary.size)

    with Workspace(documents.sparkSession) as work:
        target_tokens = work.table(
            _encode(with_columns(target, doc_id="NULL"), vocabulary), "ids"
        )
        corpus_tokens = work.table(_encode(documents, vocabulary), "ids")
        fold_counts = union_by_name(
            _count_ngrams(ids, ngrams, name)
            for name, ids in zip(MODELS, (target_tokens, corpus_tokens))
        )
        counts = work.table(
            _out_of_fold_counts(
                fold_counts, settings.order * token_bits, settings.folds
            ),
            "counts",
        )
        losses = work.table(_ngram_losses(counts, vocabulary.size, settings), "losses")

        distinct_ngrams = counts.where(
            f"ngram < {2 ** (settings.order * token_bits)}L AND uses > 0"
        )
        is_common = f"uses >= {_common_count_threshold(distinct_ngrams, settings.max_broadcast_ngrams)}"
        common_losses = (
            losses.where(is_common)
            .select("ngram", "target_loss", "background_loss")
            .toArrow()
            .to_pandas()
        )
        broadcast_losses = documents.sparkSession.sparkContext.broadcast(
            common_losses.set_index("ngram")
        )
        schema = "doc_id BIGINT, n_tokens BIGINT, target_loss DOUBLE, background_loss DOUBLE, rare ARRAY<BIGINT>"
        partial_scores = map_chunks(
            corpus_tokens,
            partial(_score_common_ngrams, ngrams, broadcast_losses),
            schema,
            "ids",
            ID_CHUNK_BYTES,
        )
        partial_scores = work.table(
            with_columns(partial_scores, key="monotonically_increasing_id()"), "scores"
        )
        broadcast_losses.destroy()
        work.release(target_tokens, corpus_tokens)

        rare_losses = partial_scores.selectExpr("key", "explode(rare) AS ngram").join(
            losses.where(f"NOT {is_common}"), "ngram"
        )
        totals = aggregate(
            union_by_name(
                [
                    partial_scores.drop("rare"),
                    rare_losses.select("key", "target_loss", "background_loss"),
                ]
            ),
            ["key"],
            doc_id="max(doc_id)",
            n_tokens="max(n_tokens)",
            **{
                f"{name}_loss": f"try_divide(sum({name}_loss), max(n_tokens))"
                for name in MODELS
            },
        )
        return materialize(
            with_columns(totals.drop("key"), score="target_loss - background_loss"),
            "scores",
        )


def _encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    def encode_batch(batch: pa.RecordBatch) -> dict:
        return {
            "doc_id": batch["doc_id"],
            "ids": ids_to_binary(*vocabulary.encode(batch["text"])),
        }

    texts = documents.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    return map_chunks(texts, encode_batch, "doc_id BIGINT, ids BINARY")


def _ngrams(
    settings: NgramSettings, vocabulary_size: int, batch: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Pack each token (in the low bits), its context and its fold into an integer. An unused ID left-pads each text."""
    ids, offsets = ids_from_binary(batch["ids"])
    folds = (hash_values(batch["ids"]) % settings.folds).astype(np.int64)
    ngrams = (
        folds.repeat(np.diff(offsets)) << settings.order * vocabulary_size.bit_length()
        | ids
    )
    lagged_ids = ids
    for lag in range(1, settings.order):
        lagged_ids = np.roll(lagged_ids, 1)
        lagged_ids[offsets[offsets < len(ids)]] = vocabulary_size
        ngrams |= lagged_ids.astype(np.int64) << lag * vocabulary_size.bit_length()
    return ngrams, offsets


def _count_ngrams(encoded: DataFrame, ngrams: partial, model_name: str) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> dict:
        sorted_ngrams = np.sort(ngrams(batch)[0])
        starts = run_starts(sorted_ngrams)
        return {
            "ngram": sorted_ngrams[starts],
            "times": np.diff(starts, append=len(sorted_ngrams)),
        }

    partial_counts = map_chunks(
        encoded.select("ids"),
        count_batch,
        "ngram BIGINT, times BIGINT",
        "ids",
        ID_CHUNK_BYTES,
    )
    return aggregate(partial_counts, ["ngram"], **{model_name: "sum(times)"})


def _out_of_fold_counts(
    fold_counts: DataFrame, fold_shift: int, n_folds: int
) -> DataFrame:
    """Return out-of-fold counts per fold and n-gram, with `uses` (corpus count) and `needs` (scored in this fold)."""
    is_in_fold = f"shiftright(ngram, {fold_shift}) = fold"
    return aggregate(
        fold_counts.fillna(0).selectExpr(
            "*", f"explode(sequence(0L, {n_folds - 1})) AS fold"
        ),
        [f"shiftleft(fold, {fold_shift}) | (ngram & {2**fold_shift - 1}L) AS ngram"],
        **{name: f"sum(IF({is_in_fold}, 0, {name}))" for name in MODELS},
        uses="sum(background)",
        needs=f"bool_or({is_in_fold} AND background > 0)",
    )


def _ngram_losses(
    counts: DataFrame, vocabulary_size: int, settings: NgramSettings
) -> DataFrame:
    """Compute the loss of every n-gram in the background corpus under both models.

    Each context and each suffix has at most one n-gram per vocabulary token, which bounds the size of every group.
    """
    token_bits = vocabulary_size.bit_length()
    prior = double(settings.prior)
    fold = f"int(shiftright(ngram, {settings.order * token_bits}))"
    fold_mask = -1 << settings.order * token_bits
    ratios = dict(
        aggregate(
            counts, [fold], ratio="sum(target) / greatest(sum(background), 1)"
        ).collect()
    )
    ratios = array(double(ratios.get(index, 0)) for index in range(settings.folds))
    scales = {"target": "1D", "background": f"{ratios}[{fold}]"}
    probabilities = {
        f"{name}_chance": f"""({scale} * {name} + {prior} * {name}_chance)
            / ({scale} * sum({name}) OVER (PARTITION BY shiftright(ngram, {token_bits})) + {prior})"""
        for name, scale in scales.items()
    }
    model = None
    for order in range(1, settings.order + 1):
        suffixes = with_columns(
            counts, ngram=f"ngram & {fold_mask | 2 ** (order * token_bits) - 1}L"
        )
        if order < settings.order:
            suffixes = aggregate(
                suffixes, ["ngram"], **{name: f"sum({name})" for name in MODELS}
            )
        if model is None:
            suffixes = with_columns(
                suffixes, **dict.fromkeys(probabilities, double(1 / vocabulary_size))
            )
        else:
            suffixes = with_columns(
                suffixes,
                ending=f"ngram & {fold_mask | 2 ** ((order - 1) * token_bits) - 1}L",
            )
            suffixes = suffixes.join(
                model.selectExpr("ngram AS ending", *probabilities), "ending"
            )
        model = with_columns(suffixes, **probabilities)
    losses = (f"-log2({name}_chance) AS {name}_loss" for name in MODELS)
    return model.where("needs").selectExpr("ngram", "uses", *losses)


def _common_count_threshold(counts: DataFrame, limit: int) -> int:
    """Return a count threshold that at most `limit` n-grams reach, using a histogram of up to 504 logarithmic bins."""
    bins = aggregate(
        counts, ["floor(8 * log2(uses))"], highest="max(uses)", ngrams="count(1)"
    )
    for max_count, n_ngrams in sorted(
        bins.select("highest", "ngrams").collect(), reverse=True
    ):
        limit -= n_ngrams
        if limit < 0:
            return max_count + 1
    return 1


def _score_common_ngrams(
    ngrams: partial, common: Broadcast, batch: pa.RecordBatch
) -> dict:
    """Sum each text's losses over the n-grams in the broadcast table, and return its remaining n-grams in `rare`."""
    keys, offsets = ngrams(batch)
    losses: pd.DataFrame = common.value
    indices = losses.index.get_indexer(keys)
    is_common = indices >= 0
    row_ids, indices = (
        np.repeat(np.arange(batch.num_rows), np.diff(offsets))[is_common],
        indices[is_common],
    )
    sums = {
        name: np.bincount(
            row_ids, losses[name].to_numpy()[indices], batch.num_rows
        ).astype(float)
        for name in losses
    }
    rare_ngrams = to_list_array(keys[~is_common], sizes_to_offsets(~is_common)[offsets])
    return {
        "doc_id": batch["doc_id"],
        "n_tokens": np.diff(offsets),
        **sums,
        "rare": rare_ngrams,
    }
