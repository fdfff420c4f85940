"""Jobs that run each operator with its production settings on the full tables in a corpus directory.

The tables are `documents` (doc_id, text, lang, source), `labels` (doc_id, quality, toxic; both 0 or 1),
`embeddings` (vec_id, embedding), `pages` (page_id, url, html) and `conversations` (conv_id, turn, role, text).
"""

from pyspark.sql import DataFrame, SparkSession

from coilwatch.errors import InputError
from coilwatch.functions.literals import string, string_array, struct
from coilwatch.llm.archive_reader import resolve_revisits
from coilwatch.llm.archive_writer import write_archives
from coilwatch.llm.corpus import read_corpus_table, words
from coilwatch.llm.language_models import cross_entropy_difference
from coilwatch.llm.lengths import length_histogram
from coilwatch.llm.minhash import MinHashSettings
from coilwatch.llm.mixing import allocate_budgets
from coilwatch.llm.near_duplicates import near_duplicate_groups
from coilwatch.llm.neighbours import CodeIndex
from coilwatch.llm.packing import split_into_pieces, pack_pieces
from coilwatch.llm.passages import remove_repeated_passages
from coilwatch.llm.prefix_trie import build_trie
from coilwatch.llm.quality import evaluate_quality
from coilwatch.llm.secret_scan import SECRET_RULES, scan_secrets
from coilwatch.llm.tokens import Vocabulary
from coilwatch.llm.toxicity import TrainingSettings, fit_severity_model
from coilwatch.llm.whitening import RowBlocks, Whitening
from coilwatch.operators.frames import with_columns
from coilwatch.operators.joins import semi_join_keys
from coilwatch.storage.store import Store

# Abusive-term count thresholds for severity grades 2 (repeated) and 3 (pervasive) of a toxic document.
SEVERITY_HITS = (5, 12)
QUERY_STRIDE = 50


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return each piece's position and token ID checksum."""
    pieces = split_into_pieces(
        _read_documents(spark, data_dir), Vocabulary(spark, tokenizer)
    )
    return pack_pieces(with_columns(pieces, ids_crc32="crc32(ids)").drop("ids"))


def target_likeness(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Score each document by cross-entropy difference between models of the high-quality subset and the full corpus."""
    documents = _read_documents(spark, data_dir)
    target_ids = (
        read_corpus_table(spark, data_dir, "labels")
        .where("quality = 1")
        .select("doc_id")
    )
    return cross_entropy_difference(
        documents, semi_join_keys(documents, target_ids), Vocabulary(spark, tokenizer)
    )


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each document from 0 (clean) to 3 (pervasively toxic) using a model trained on the labelled documents."""
    documents = _read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "toxic AS grade"
    )
    return fit_severity_model(
        documents, labels, TrainingSettings(grade_by_hits=SEVERITY_HITS)
    ).score(documents)


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words found in an earlier document, and hash each document's remaining words."""
    cleaned = remove_repeated_passages(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )
    digest = f"sha2(array_join({words('text')}, ' '), 256)"
    return cleaned.selectExpr(
        "doc_id", "n_words", "n_removed", f"{digest} AS kept_sha256"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's secrets by kind and by verdict, and list them as kind:start:end.

    Base spans are the matches of high-confidence rules. `spans` contains these, plus a span of kind "live" for each
    random-looking value that has a single owner.
    """
    high_confidence_kinds = [rule.name for rule in SECRET_RULES if rule.certain]

    def build_spans_expr(condition: str, kind: str, start: str) -> str:
        rank = (
            f"array_position({string_array([*high_confidence_kinds, 'live'])}, {kind})"
        )
        span = {
            "start": start,
            "rank": rank,
            "end": "f.end",
            "label": f"concat_ws(':', {kind}, {start}, f.end)",
        }
        return f"transform(filter(findings, f -> {condition}), f -> {struct(span)})"

    def build_count_expr(field: str, value: str) -> str:
        return f"bigint(size(filter(findings, f -> f.{field} = {string(value)}))) AS n_{value}"

    base_spans = build_spans_expr(
        f"array_contains({string_array(high_confidence_kinds)}, f.kind)",
        "f.kind",
        "f.start",
    )
    live_spans = build_spans_expr("f.verdict = 'live'", "'live'", "f.value_start")
    return scan_secrets(
        _read_documents(spark, data_dir).select("doc_id", "text", "source"),
        keep_text=False,
    ).selectExpr(
        "doc_id",
        *(build_count_expr("kind", name) for name in high_confidence_kinds),
        f"sha2(array_join({base_spans}.label, ','), 256) AS base_sha256",
        f"array_join(array_distinct(sort_array(concat({base_spans}, {live_spans})).label), ',') AS spans",
        *(build_count_expr("verdict", name) for name in ("live", "unclear", "example")),
    )


def token_length_histogram(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Count documents by token length, with each length's quantile level and the tokens kept when truncating to it."""
    return length_histogram(
        _read_documents(spark, data_dir), Vocabulary(spark, tokenizer)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and reject documents that are short, repetitive or outliers for their language and source."""
    return evaluate_quality(_read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate 150% of the total word count across sources with weights 5, 2, 1, using each document at most twice."""
    return allocate_budgets(_read_documents(spark, data_dir)).drop("budget")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five cosine nearest neighbours of each vector whose ID is divisible by 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return CodeIndex(embeddings).search(
        embeddings.where(f"vec_id % {QUERY_STRIDE} = 0")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with at least 80% Jaccard similarity on 4-word shingles, and keep the first of each group."""
    return near_duplicate_groups(
        _read_documents(spark, data_dir), MinHashSettings(shingle_words=4)
    )


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Archive all pages as ZIP-packaged WARC files with deduplicated payloads, and return the records read back."""
    archives = write_archives(
        read_corpus_table(spark, data_dir, "pages"), Store(spark, archive_dir)
    )
    records = resolve_revisits(archives.records(payloads=False))
    if problem := records.selectExpr("max(concat(archive, ': ', problem))").first()[0]:
        raise InputError(f"An archive does not read back. {problem}")
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct conversation prefix, the conversations that share it and the characters saved by sharing."""
    return build_trie(read_corpus_table(spark, data_dir, "conversations"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre, rotate and scale all embeddings so that their covariance is the identity."""
    blocks = RowBlocks(
        read_corpus_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    )
    return Whitening.fit(blocks).transform(blocks).select("vec_id", "whitened")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")
