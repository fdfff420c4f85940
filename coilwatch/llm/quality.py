"""Filter out documents that are too short, too repetitive, or outliers for their language and source.

Apart from two fixed rules, there are no thresholds to tune per language: a document is rejected if its statistics are
far from a robust fit to its own group. Uses only built-in Spark functions.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from coilwatch.functions.literals import array, bind, double, string
from coilwatch.llm.corpus import (
    WORD_PATTERN,
    restore_input_columns,
    nest_input_columns,
    words,
)
from coilwatch.llm.robust_covariance import (
    MAX_BROADCAST_FITS,
    blend_fits,
    chi_square_quantile,
    fit_groups,
    with_distance,
)
from coilwatch.operators.frames import with_columns, with_columns_no_inline
from coilwatch.operators.joins import join_stored_groups, anti_join_keys
from coilwatch.storage.scratch import Workspace, materialize

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW_WORDS = 8

# Each statistic's SQL expression and scale (a difference considered negligible). Square roots stabilize the variance
# of proportions, and the smoothing constants in the denominators keep one unusual word from flagging a short text.
STATISTICS = {
    "word_length": ("ln(word_chars / n_words)", 0.08),
    "symbols": ("sqrt(n_symbols / (word_chars + 250))", 0.02),
    "capitals": ("sqrt(n_capitals / (word_chars + 250))", 0.04),
    "non_letters": ("sqrt(n_non_letters / (word_chars + 250))", 0.04),
    "dup_lines": ("sqrt(n_dup_lines / (n_lines + 5))", 0.15),
    "repeat_words": ("sqrt(n_repeat_words / (n_words + 50))", 0.15),
    "stutters": ("sqrt(n_stutters / (n_words + 50))", 0.05),
}

# Grouping keys from finest to coarsest, encoded so that null is distinct from any language or source name.
_GROUP_KEYS = (
    "xxhash64(to_json(struct(lang, source)), 2)",
    "xxhash64(to_json(struct(lang)), 1)",
    "0L",
)
# Rows with the same fingerprint get the same quality result.
_FINGERPRINT = "xxhash64(to_json(struct(lang, source)), text)"


@dataclass(frozen=True)
class QualityRules:
    """Settings for the fixed quality rules and outlier detection.

    A document fails if it has fewer than `min_words` words, or over `max_repeat_percent` of them in repeated windows.

    The rest are compared with a fit to the closest `support` fraction of their language and source, and are rejected
    beyond the distance that normally distributed data would exceed with probability `tail`. Each group's fit is shrunk
    towards the language fit, and that towards the corpus fit: a fit to n documents has weight n^3, against
    `half_trust`^3 for the coarser fit.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    support: float = 0.6
    tail: float = 1e-5
    half_trust: int = 15


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's doc_id, COUNTS, `base_failed` (failed a fixed rule), `kept` and robust `distance`.

    `word_chars` counts code points in words, `n_symbols` counts those in SYMBOLS, `n_dup_lines` counts lines that
    contain a word and duplicate an earlier line, and `n_repeat_words` counts words in 8-word windows that occur more
    than once in the text.

    Null or empty text has zero counts and fails. The distance is null for rows that fail a fixed rule. A null language
    or source forms its own group. Every row is evaluated regardless of doc_id, but documents with identical statistics
    count once in their group's fit, so that duplicates cannot dominate it. Texts are not truncated, other columns are
    not read, and empty input returns no rows.
    """
    return _compute_quality_flags(documents, rules).drop("fingerprint")


def filter_by_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that `evaluate_quality` marks as `kept`, with all input columns."""
    rejected = (
        _compute_quality_flags(documents, rules)
        .where("NOT kept")
        .selectExpr("coalesce(doc_id, 0) AS id", "fingerprint")
    )
    rows = nest_input_columns(
        documents, id="coalesce(doc_id, 0)", fingerprint=_FINGERPRINT
    )
    return restore_input_columns(anti_join_keys(rows, rejected))


def _compute_quality_flags(documents: DataFrame, rules: QualityRules) -> DataFrame:
    base_failed_expr = f"n_words < {max(rules.min_words, 1)} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    features = {
        name: f"{sql} / {double(scale)}" for name, (sql, scale) in STATISTICS.items()
    }
    threshold = double(chi_square_quantile(1 - rules.tail, len(STATISTICS)))
    with Workspace(documents.sparkSession) as workspace:
        counts = workspace.table(
            with_columns(_text_counts(documents), base_failed=base_failed_expr),
            "counts",
        )
        points = with_columns(
            counts.where("NOT base_failed"),
            group=_GROUP_KEYS[0],
            groups=array(_GROUP_KEYS),
            **features,
        )
        distinct_points = workspace.table(
            points.select("groups", *features).distinct(), "points"
        )
        fits = fit_groups(
            distinct_points.selectExpr("explode(groups) AS group", *features),
            list(features),
            rules.support,
            workspace,
        )

        blended_fits = workspace.table(
            blend_fits(
                _mixture_weights(distinct_points, fits, rules.half_trust), len(features)
            ),
            "fits",
        )
        scored = with_distance(points, blended_fits, list(features)).select(
            *counts.columns, "squared_distance"
        )
        results = scored.unionByName(
            counts.where("base_failed"), allowMissingColumns=True
        ).selectExpr(
            "doc_id",
            *COUNTS,
            "base_failed",
            f"NOT base_failed AND squared_distance <= {threshold} AS kept",
            "round(sqrt(squared_distance), 6) AS distance",
            "fingerprint",
        )
        return materialize(results, "verdicts")


def _mixture_weights(
    points: DataFrame, fits: DataFrame, half_weight_size: int
) -> DataFrame:
    """Return the group, language and corpus fits of each (language, source) `group`, with mixture weight `share`."""
    hierarchy = (
        points.select("groups")
        .distinct()
        .selectExpr("groups[0] AS own", "posexplode(groups) AS (width, group)")
    )
    weight_expr = f"IF(width = {len(_GROUP_KEYS) - 1}, 1D, 1 / (1 + pow({half_weight_size} / size, 3)))"
    weighted_fits = with_columns(
        join_stored_groups(hierarchy, fits, ["group"], "own", MAX_BROADCAST_FITS),
        trust=weight_expr,
    )
    remaining_weights = (
        f"(1 - lag(trust, {offset}, 0D) OVER (PARTITION BY own ORDER BY width))"
        for offset in range(1, len(_GROUP_KEYS))
    )
    return with_columns(
        weighted_fits, share=" * ".join(["trust", *remaining_weights]), group="own"
    )


def _text_counts(documents: DataFrame) -> DataFrame:
    def count_chars_excluding(char_class: str) -> str:
        return f"length(regexp_replace(joined, {string(char_class + '+')}, ''))"

    texts = documents.selectExpr(
        "doc_id",
        "string(lang) AS lang",
        "string(source) AS source",
        "coalesce(string(text), '') AS text",
        f"{_FINGERPRINT} AS fingerprint",
    )
    lines_expr = (
        f"filter(split(text, '\\n'), line -> line RLIKE {string(WORD_PATTERN)})"
    )
    tokenized = with_columns_no_inline(
        with_columns_no_inline(texts, words=words("text"), lines=lines_expr),
        joined="array_join(words, '')",
    )
    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(joined)",
        "n_symbols": count_chars_excluding(f"[^{SYMBOLS}]"),
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _count_repeat_words(REPEAT_WINDOW_WORDS),
        "n_lines": "size(lines)",
        "n_stutters": "size(filter(words, (word, i) -> word = get(words, i - 1)))",
        "n_capitals": count_chars_excluding(r"\P{Lu}"),
        "n_non_letters": count_chars_excluding(r"[\p{L}\p{M}]"),
    }
    return tokenized.selectExpr(
        "doc_id",
        "lang",
        "source",
        "fingerprint",
        *(f"bigint({sql}) AS {name}" for name, sql in count_exprs.items()),
    )


def _count_repeat_words(window: int) -> str:
    """Return SQL that counts the `words` covered by repeated windows. The sort is skipped for texts with no repeats."""
    hashes = f"transform(sequence(1, size(words) - {window - 1}), start -> xxhash64(slice(words, start, {window})))"
    sorted_windows = "sort_array(transform(hashes, (hash, start) -> named_struct('hash', hash, 'start', start)))"
    duplicates = "filter(ordered, (entry, i) -> entry.hash IN (get(ordered, i - 1).hash, get(ordered, i + 1).hash))"
    covered_count = f"""aggregate(
        transform(starts, (start, i) -> least({window}, get(starts, i + 1) - start)), 0, (sum, size) -> sum + size)"""
    repeat_count = bind(
        "ordered",
        sorted_windows,
        bind("starts", f"sort_array({duplicates}.start)", covered_count),
    )
    guarded_count = bind(
        "hashes",
        hashes,
        f"IF(size(array_distinct(hashes)) = size(hashes), 0, {repeat_count})",
    )
    return f"IF(size(words) <= {window}, 0, {guarded_count})"
