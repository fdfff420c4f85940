"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All stages except the last
preserve their input columns. Null, empty, duplicate and very long rows are handled by each stage's underlying operator
in `coilwatch.llm`. Every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession

from coilwatch.errors import InputError
from coilwatch.functions.literals import string
from coilwatch.llm.mixing import mix
from coilwatch.llm.near_duplicates import drop_near_duplicates
from coilwatch.llm.packing import split_into_pieces, pack_pieces
from coilwatch.llm.quality import filter_by_quality
from coilwatch.llm.secret_scan import MASK, redact_secrets
from coilwatch.llm.tokens import Vocabulary
from coilwatch.operators.frames import with_columns
from coilwatch.sources.tables import ensure_min_partitions
from coilwatch.storage.store import Store


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out short or repetitive documents, and outliers within each language and source."""
    return filter_by_quality(ensure_min_partitions(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with at least 80% 5-word shingle similarity, keeping the smallest doc_id per group."""
    return drop_near_duplicates(ensure_min_partitions(docs))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask all credentials except widely copied examples.

    If the `n_chars` column exists, it is recomputed where it is null or the text is masked.
    """
    masked = redact_secrets(ensure_min_partitions(docs))
    n_chars_type = dict(docs.dtypes).get("n_chars")
    n_chars = f"IF(n_chars IS NULL OR contains(text, {string(MASK)}), CAST(length(text) AS {n_chars_type}), n_chars)"
    return with_columns(masked, n_chars=n_chars) if n_chars_type else masked


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0, 1 or 2 times to match source weights of 5, 2 and 1. Copies keep their doc_id."""
    return mix(ensure_min_partitions(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a sequence of at most 4,096 tokens.

    `copy` distinguishes the pieces of a document that was sampled twice during source mixing.
    """
    pieces = split_into_pieces(ensure_min_partitions(docs), Vocabulary(spark))
    packed = pack_pieces(with_columns(pieces, ids_crc32="crc32(ids)"))
    return packed.select(
        "doc_id",
        "copy",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", remove_near_duplicates),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    first_stage: str | None = None,
) -> DataFrame:
    """Apply the stages to `<sf_dir>/documents.parquet`. Each is stored under its name in `output`, and read back.

    To take up a run that stopped, name the `first_stage` to do. It reads what the stage before it stored in `output`.
    """
    store = Store(spark, output)
    stage_names = [name for name, _ in STAGES]
    if first_stage not in (None, *stage_names):
        raise InputError(
            f"{first_stage} is none of the stages {', '.join(stage_names)}"
        )
    start = stage_names.index(first_stage) if first_stage else 0
    docs = (
        store.read_table(stage_names[start - 1])
        if start
        else spark.read.parquet(f"{sf_dir}/documents.parquet")
    )
    for name, stage in STAGES[start:]:
        docs = store.write_table(name, stage(spark, docs, sf_dir))
    return docs
