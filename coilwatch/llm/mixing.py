"""Mix sources to target weights by hash-based sampling, using only built-in Spark functions.

A source's target consists of full passes over it plus a remainder. The remainder is filled by the documents whose
sampling hash (`draw`) is below a threshold. The threshold is found without sorting documents: word counts are summed by
source and hash bucket, and only the bucket where the running total crosses the remainder is subdivided. All budgets use
the same hashes, so the mix for a smaller budget is a subset of the mix for a larger one.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from coilwatch.errors import InputError
from coilwatch.functions.literals import array, double, string, struct
from coilwatch.functions.numeric import seeded_hash
from coilwatch.llm.corpus import restore_input_columns, nest_input_columns, words
from coilwatch.operators.frames import aggregate, with_columns, union_by_name
from coilwatch.operators.joins import join_stored_groups
from coilwatch.operators.ordered import with_row_number, running_totals
from coilwatch.storage.scratch import Workspace, materialize

DEFAULT_BUDGET = 1.5
DRAW_BITS = 60

# Non-null join key derived from the source.
_SOURCE_KEY = "coalesce(concat('=', source), '')"


@dataclass(frozen=True)
class MixSettings:
    """Settings for allocating a budget across sources.

    `weights` either maps source names to weights (0 for unlisted sources) or is a sequence cycled over the sources in
    code point order, nulls last. No source is repeated more than `max_passes` times; any shortfall is redistributed
    to the other sources by weight. Each histogram has 2 ** `bucket_bits` buckets per source.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    max_passes: int = 2
    seed: int = 42
    bucket_bits: int = 12

    def __post_init__(self):
        values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not values
            or min(values) < 0
            or self.max_passes < 1
            or DRAW_BITS % self.bucket_bits
        ):
            raise InputError(f"{self} is out of range")


def allocate_budgets(
    documents: DataFrame,
    settings: MixSettings = MixSettings(),
    budgets: Sequence[float] = (DEFAULT_BUDGET,),
) -> DataFrame:
    """Compute each document's allocation per budget. A `budget` is a multiple of the corpus word count.

    Returns one row per document and budget: doc_id, `size` (word count), `source_size`, the source's `target`, `taken`
    (words allocated), `copies` (whole copies allocated), source and budget. A source deviates from its target by at
    most half the size of one document and its duplicates.

    Null text has size 0, and a null source is treated as a regular source. Rows are not deduplicated. Rows with the
    same doc_id share a sampling hash, as do rows with a null doc_id and the same text.
    """
    sizes = materialize(_document_sizes(documents, settings), "sizes")
    allocations = _with_copy_counts(
        sizes, _sampling_thresholds(sizes, settings, budgets)
    )
    return allocations.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
        "budget",
    )


def mix(
    documents: DataFrame,
    settings: MixSettings = MixSettings(),
    budget: float = DEFAULT_BUDGET,
) -> DataFrame:
    """Return each row repeated by its `allocate_budgets` copy count, with all columns unchanged."""
    with Workspace(documents.sparkSession) as workspace:
        thresholds = _sampling_thresholds(
            workspace.table(_document_sizes(documents, settings), "sizes"),
            settings,
            [budget],
        )
    allocations = _with_copy_counts(
        nest_input_columns(documents, pool=_SOURCE_KEY, draw=_sampling_hash(settings)),
        thresholds,
    )
    return restore_input_columns(
        allocations.selectExpr("row", "explode(array_repeat(0, copies))")
    )


def _sampling_hash(settings: MixSettings) -> str:
    hash_expr = seeded_hash(
        settings.seed, "mix", "bigint(doc_id)", "IF(doc_id IS NULL, text, NULL)"
    )
    return f"shiftrightunsigned({hash_expr}, {64 - DRAW_BITS})"


def _document_sizes(documents: DataFrame, settings: MixSettings) -> DataFrame:
    return documents.selectExpr(
        "doc_id",
        "string(source) AS source",
        f"{_SOURCE_KEY} AS pool",
        f"{_sampling_hash(settings)} AS draw",
        f"bigint(size({words('text')})) AS size",
    )


def _with_copy_counts(df: DataFrame, thresholds: DataFrame) -> DataFrame:
    return with_columns(
        join_stored_groups(df, thresholds, ["pool"], "draw"),
        copies="int(passes) + int(draw < threshold)",
    )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        names = ["NULL" if name is None else string(name) for name in weights]
        cases = (
            f"WHEN source <=> {name} THEN {double(weight)}"
            for name, weight in zip(names, weights.values())
        )
        return with_columns(sources, weight=f"CASE {' '.join(cases)} ELSE 0D END")
    weight_expr = f"{array(map(double, weights))}[int((place - 1) % {len(weights)})]"
    return with_columns(
        with_row_number(sources, [], ["source IS NULL", "pool"]), weight=weight_expr
    )


def _source_targets(
    sizes: DataFrame, settings: MixSettings, budgets: Sequence[float]
) -> DataFrame:
    """Compute each source's target by water-filling: its weight times a shared level, up to the source's cap.

    Sources saturate in order of cap / weight. Each source yields a candidate level by assuming that exactly the
    preceding sources are saturated. No candidate overestimates the true level, so it is their maximum.
    """
    sources = _with_weights(
        aggregate(sizes, ["pool", "source"], source_size="sum(size)"), settings.weights
    )
    sources = with_columns(
        sources, most=f"IF(weight > 0, {settings.max_passes} * source_size, 0)"
    )
    sources = running_totals(
        sources,
        [],
        ["coalesce(try_divide(most, weight), 0)", "pool"],
        ["most", "weight"],
    )
    [total_words] = sources.selectExpr("coalesce(sum(source_size), 0)").first()
    level_exprs = [
        f"max(try_divide({double(budget * total_words)} - running_most + most, total_weight - running_weight + weight))"
        for budget in budgets
    ]
    levels = [
        struct({"budget": double(budget), "level": double(level or 0)})
        for budget, level in zip(budgets, sources.selectExpr(*level_exprs).first())
    ]
    return sources.selectExpr("*", f"inline({array(levels)})").selectExpr(
        "pool", "budget", "source_size", "least(double(most), weight * level) AS target"
    )


def _sampling_thresholds(
    sizes: DataFrame, settings: MixSettings, budgets: Sequence[float]
) -> DataFrame:
    """Return, per source and budget, the full `passes` and the hash `threshold` below which rows get an extra copy."""
    if not budgets or min(budgets) < 0 or len(set(budgets)) < len(budgets):
        raise InputError("budgets must be distinct and not negative")
    group_cols = ["pool", "budget", "source_size", "target", "passes"]
    with Workspace(sizes.sparkSession) as workspace:
        pending = with_columns(
            _source_targets(sizes, settings, budgets),
            passes="bigint(round(target)) DIV greatest(source_size, 1)",
            wanted="bigint(round(target)) % greatest(source_size, 1)",
            boundary="0L",
        )
        levels = [
            workspace.table(
                with_columns(pending, threshold="IF(wanted = 0, 0L, NULL)"),
                "thresholds",
            )
        ]
        for shift in reversed(range(0, DRAW_BITS, settings.bucket_bits)):
            pending = levels[-1].where("threshold IS NULL")
            if pending.isEmpty():
                break
            boundary_rows = join_stored_groups(
                sizes.where("size > 0"), pending, ["pool"], "draw"
            ).where(f"shiftright(draw, {shift + settings.bucket_bits}) = boundary")
            levels.append(
                workspace.table(
                    _refine_thresholds(boundary_rows, group_cols, shift), "thresholds"
                )
            )
        resolved = union_by_name(levels).where("threshold IS NOT NULL")
        return materialize(resolved.select(*group_cols, "threshold"), "thresholds")


def _refine_thresholds(
    boundary_rows: DataFrame, group_cols: Sequence[str], shift: int
) -> DataFrame:
    """Subdivide each boundary bucket and keep the sub-bucket where the running word count crosses `wanted`.

    A sub-bucket with one distinct hash resolves the threshold. It is included if at least half its words are needed.
    """
    histogram = aggregate(
        with_columns(boundary_rows, bucket=f"shiftright(draw, {shift})"),
        [*group_cols, "wanted", "bucket"],
        size="sum(size)",
        lowest="min(draw)",
        highest="max(draw)",
    )
    preceding_size = "sum(size) OVER (PARTITION BY pool, budget ORDER BY bucket) - size"
    boundaries = with_columns(histogram, wanted=f"wanted - ({preceding_size})").where(
        "wanted >= 0 AND wanted < size"
    )
    threshold = "IF(lowest = highest, lowest + int(2 * wanted >= size), NULL)"
    return boundaries.selectExpr(
        *group_cols, "wanted", "bucket AS boundary", f"{threshold} AS threshold"
    )
