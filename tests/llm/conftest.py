import math
import os
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from coilwatch.llm.tokens import DEFAULT_TOKENIZER_FILE, Vocabulary
from tests.llm.made_up import EDGE_CASE_TEXTS, with_clashing_columns


@pytest.fixture(scope="session")
def corpus(supplied) -> dict[str, pa.Table]:
    """Load the test corpus, adding edge-case rows and columns with clashing names."""
    one_hot = [1.0] + [0.0] * 63
    vectors = [
        None,
        [0.0] * 64,
        [math.nan, *one_hot[1:]],
        [math.inf] * 64,
        [1.0, None] * 32,
        *7 * [one_hot],
    ]
    edge_cases = {
        "documents": [
            {
                "doc_id": 10**12 + i,
                "text": text,
                "lang": [None, "en"][i % 2],
                "source": [None, "", "é"][i % 3],
            }
            for i, text in enumerate(EDGE_CASE_TEXTS)
        ],
        "labels": [
            {"doc_id": 10**12},
            {"doc_id": 10**12 + 1, "quality": 1, "toxic": 0},
            {"doc_id": -5, "toxic": 1},
        ],
        "embeddings": [
            {"vec_id": -50 * index, "embedding": vector}
            for index, vector in enumerate(vectors, start=1)
        ],
    }
    tables = {
        name: pq.read_table(supplied / "sf0.01" / f"{name}.parquet")
        for name in edge_cases
    }
    return {
        name: with_clashing_columns(
            pa.concat_tables(
                [table, pa.Table.from_pylist(edge_cases[name], table.schema)]
            )
        )
        for name, table in tables.items()
    }


@pytest.fixture(scope="session")
def texts(corpus) -> dict[int, str | None]:
    return dict(
        zip(
            corpus["documents"]["doc_id"].to_pylist(),
            corpus["documents"]["text"].to_pylist(),
        )
    )


@pytest.fixture(scope="session")
def corpus_dir(corpus, tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("corpus")
    for name, table in corpus.items():
        pq.write_table(table, directory / f"{name}.parquet")
    return str(directory)


@pytest.fixture(scope="session")
def empty_dir(corpus, tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("empty")
    for name, table in corpus.items():
        pq.write_table(table.slice(0, 0), directory / f"{name}.parquet")
    return str(directory)


@pytest.fixture(scope="session")
def corpus_sql(corpus):
    with duckdb.connect() as connection:
        connection.register("documents", corpus["documents"].select(["doc_id", "text"]))
        yield lambda statement: pa.table(connection.sql(statement)).to_pylist()


@pytest.fixture(scope="session")
def vocabulary(spark) -> Vocabulary:
    return Vocabulary(spark)


@pytest.fixture(scope="session")
def encode():
    """Return a function that encodes a full text to token ids by calling the tokenizer directly."""
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE))
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def token_ids(texts, encode) -> dict[int, list[int]]:
    return {doc_id: encode(text) for doc_id, text in texts.items()}
