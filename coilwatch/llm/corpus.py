"""Corpus table loading and helpers shared by all corpus operators."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from coilwatch.errors import MissingInputError
from coilwatch.functions.literals import double, identifier, alias_expressions, string
from coilwatch.functions.numeric import seeded_uniform
from coilwatch.operators.frames import aggregate
from coilwatch.sources.tables import ensure_min_partitions
from coilwatch.storage.scratch import Workspace

SPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` with enough partitions to use every core."""
    try:
        return ensure_min_partitions(spark.read.parquet(f"{data_dir}/{name}.parquet"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise MissingInputError(f"{name} is absent from {data_dir}") from error


def extract_matches(text: str, pattern: str, group: int = 0) -> str:
    """Build a SQL expression for the array of leftmost non-overlapping matches. Null text yields an empty array."""
    return f"regexp_extract_all(coalesce({text}, ''), {string(pattern)}, {group})"


def words(text: str) -> str:
    return extract_matches(text, WORD_PATTERN)


def nest_input_columns(df: DataFrame, /, **columns: str) -> DataFrame:
    """Select the named expressions, and nest all input columns in a `row` struct to avoid name collisions."""
    return df.selectExpr("struct(*) AS row", *alias_expressions(columns))


def restore_input_columns(df: DataFrame, /, **columns: str) -> DataFrame:
    """Undo `nest_input_columns`. Each named expression replaces the input column of that name, or is appended."""
    input_columns = {
        name.lower() if name.lower() in columns else name: f"row.{identifier(name)}"
        for name in df.schema["row"].dataType.names
    }
    return df.selectExpr(*alias_expressions(input_columns | columns))


def join_skewed(
    df: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    work: Workspace,
    how: str = "inner",
) -> DataFrame:
    """Join `df` to a summary with one row per key, for high-cardinality join keys that may be heavily skewed.

    Adaptive query execution (AQE) splits a hot key's rows across tasks, but only if neither side of the join is an
    aggregate on the same keys, so the summary is materialised first.
    """
    return df.join(work.table(summary, "summary"), list(keys), how)


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Deduplicate by `key`, keeping the row with the maximum `content`. All rows with a null key are kept.

    Keys are usually unique, so the key column is checked for duplicates first to avoid shuffling the content.
    """
    keyed = df.where(f"{key} IS NOT NULL")
    if (
        aggregate(keyed.select(key), [key], copies="count(1)")
        .where("copies > 1")
        .count()
        == 0
    ):
        return df
    deduplicated = aggregate(
        nest_input_columns(keyed, id=key, content=content),
        ["id"],
        row="max_by(row, struct(content))",
    )
    return restore_input_columns(deduplicated).union(df.where(f"{key} IS NULL"))


def bounded_sample(
    df: DataFrame, row_count: int, key: str, limit: int, seed: int
) -> DataFrame:
    """Sample about `limit` of the `row_count` rows in `df`, and never more, by hashing their unique key."""
    if row_count <= limit:
        return df
    sampled = nest_input_columns(df, draw=seeded_uniform(seed, "sample", key)).where(
        f"draw < {double(limit / row_count)}"
    )
    return restore_input_columns(sampled.orderBy("draw").limit(limit))
