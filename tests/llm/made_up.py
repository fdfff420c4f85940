"""Synthetic test documents. All credentials in them are fake."""

import random
import re
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Extra columns whose names collide with the operators' intermediate and output columns.
CLASHING_COLUMNS = (
    *(
        "row",
        "key",
        "id",
        "size",
        "words",
        "hash",
        "group",
        "length",
        "pool",
        "draw",
        "copies",
        "digest",
        "other",
    ),
    *(
        "Kept",
        "n_words",
        "removed",
        "findings",
        "target",
        "score",
        "piece",
        "fingerprint",
        "a.b `c`",
    ),
)

_SYLLABLES = [
    "ba",
    "de",
    "fi",
    "go",
    "hu",
    "ka",
    "le",
    "mi",
    "no",
    "pu",
    "ra",
    "se",
    "ti",
    "vo",
    "zé",
    "",
]
_WORDS = sorted({"".join(parts) for parts in product(_SYLLABLES, repeat=3)} - {""})


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int) -> str:
    return " ".join(random.Random(seed).choices(_WORDS, k=num_words))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One two",
    "oNE\ttwo\n",
    "a b c",
    "a b b c",
    "Émile É \x00 a\x1cb no\xa0break wide　space 😀😀 é ́x İß ΟΔΟΣ it's <|endoftext|>!",
    "same line\nsame line\n\n \n \nsame line\r\nsame line",
    "la " * 300,
    "la " * 60 + "end",
    "x" * 20_000,
    generate_text(1, 30_000),
    f"{generate_text(2, 30)} {generate_text(1, 50)}\n\n{generate_text(3, 30)}",
    f"{generate_text(1, 49)} {generate_text(4, 30)}",
    *2 * [generate_text(5, 120)],
    f"😀 Password = 'hunter22' token:token:abcdefg API_KEY=\"{'0a1b2c3d' * 4}\" secret=short {generate_text(6, 40)}",
    f"AKIA{'Q7' * 8} AKIASHORT akia{'Q7' * 8} {'f' * 23} {'e' * 24}G apikey  :  'Zx9/+_.=-q' ſecret=abcdefgh",
]


def with_clashing_columns(table: pa.Table) -> pa.Table:
    for name in CLASHING_COLUMNS:
        table = table.append_column(name, pa.repeat("extra", table.num_rows))
    return table


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text) tuples with optional lang and source, and add the clashing columns."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return spark.createDataFrame(with_clashing_columns(table)).repartition(2)
