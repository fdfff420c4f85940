"""Detect credentials and separate leaked secrets from examples by how widely they occur in the corpus.

An example key from documentation appears under many owners, while a leaked key appears under one. Each candidate value
is therefore hashed, and distinct repositories and owners are counted per hash across the corpus. Only hashes are
shuffled for this, and the many documents with no candidates are not shuffled at all. Uses only built-in Spark functions.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coilwatch.functions.literals import bind, string, struct
from coilwatch.llm.corpus import (
    join_skewed,
    extract_matches,
    restore_input_columns,
    nest_input_columns,
)
from coilwatch.operators.frames import (
    aggregate,
    with_columns,
    with_columns_no_inline,
    union_by_name,
)
from coilwatch.storage.scratch import Workspace, materialize

MASK = "[REDACTED]"


class SecretRule(NamedTuple):
    """A detection rule. Capture `group` of `pattern` is the value: it ends the match and has `min_length`+ characters.

    Rules that are not `certain` also match harmless identifiers, so their matches are reported only if classified live.
    """

    name: str
    pattern: str
    group: int = 0
    min_length: int = 0
    certain: bool = True


SECRET_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
    # A whole token of 24 or more characters with digits and mixed case, typical of vendor tokens and signed tokens.
    SecretRule(
        "opaque",
        r"(?<![\w-])(?=[\w-]{24})(?=[\w-]*[0-9])(?=[\w-]*[a-z])(?=[\w-]*[A-Z])[\w-]+",
        certain=False,
    ),
)

# Substrings that mark a value as a placeholder.
PLACEHOLDER_WORDS = (
    "example",
    "sample",
    "dummy",
    "changeme",
    "placeholder",
    "your",
    "xxxx",
)
# A value looks random if it has at least this many distinct characters and is either long or contains a digit.
MIN_LIVE_CHARACTERS = 7
LONG_VALUE_LENGTH = 20


@dataclass(frozen=True)
class OwnershipSettings:
    """SQL expressions for a document's `repository` and `owner`, and the thresholds for classifying secrets.

    A value is an "example" if it has at least `example_owners` owners and `example_repositories` repositories. It is
    "live" if it has at most `live_owners` owners and looks random. Any other value is "unclear".
    """

    repository: str = "doc_id"
    owner: str = "source"
    example_owners: int = 3
    example_repositories: int = 5
    live_owners: int = 1


def scan_secrets(
    documents: DataFrame,
    ownership: OwnershipSettings = OwnershipSettings(),
    keep_text: bool = True,
) -> DataFrame:
    """Add a `findings` column with each row's secrets, sorted by start offset and then by SECRET_RULES order.

    Each finding has its `kind`, the match's `start`, `end` and `value_start` (zero-based code point offsets, end
    exclusive), the value's `repositories` and `owners` counts, and the `verdict`. Rules are applied independently, so
    findings of different kinds may overlap.

    Null or empty text has no findings. A null owner or repository counts as one distinct value. Every row is returned,
    but duplicate rows do not increase the repository or owner counts. Texts are not truncated, an existing `findings`
    column is overwritten, and empty input returns no rows.

    If `keep_text` is false, `text` is dropped, the other columns of all rows are materialized, and each text is scanned
    once. If true, texts with no candidates are not materialized, but selected by a second scan when the result is read.
    """
    scanned = restore_input_columns(
        _with_findings(documents, ownership, keep_text), findings="findings"
    )
    return scanned if keep_text else scanned.drop("text")


def redact_secrets(
    documents: DataFrame,
    ownership: OwnershipSettings = OwnershipSettings(),
    mask: str = MASK,
) -> DataFrame:
    """Replace the value of every non-example finding with `mask`. Overlapping values are merged into one mask.

    All rows and columns are preserved. Text with nothing to redact, including null text, is unchanged.
    """
    findings_to_redact = "filter(findings, finding -> finding.verdict != 'example')"
    masked_positions = f"flatten(transform({findings_to_redact}, finding -> sequence(finding.value_start, finding.end - 1)))"
    scanned = with_columns_no_inline(
        _with_findings(documents, ownership),
        places=f"sort_array(array_distinct({masked_positions}))",
    )
    retained_segments = """zip_with(
        concat(array(-1), filter(places, (place, i) -> NOT get(places, i + 1) <=> place + 1)),
        concat(filter(places, (place, i) -> NOT get(places, i - 1) <=> place - 1), array(size(characters))),
        (hidden, next_hidden) -> array_join(slice(characters, hidden + 2, next_hidden - hidden - 1), ''))"""
    redacted_text = bind(
        "characters",
        "split(row.text, '')",
        f"array_join({retained_segments}, {string(mask)})",
    )
    return restore_input_columns(
        scanned, text=f"IF(size(places) = 0, row.text, {redacted_text})"
    )


def _with_findings(
    documents: DataFrame, ownership: OwnershipSettings, keep_text: bool = True
) -> DataFrame:
    rows = nest_input_columns(
        documents, repository=ownership.repository, owner=ownership.owner
    )
    has_match = " OR ".join(
        f"coalesce(row.text, '') RLIKE {string(rule.pattern)}" for rule in SECRET_RULES
    )
    candidates_expr = f"concat({', '.join(_candidate_matches(rank, rule) for rank, rule in enumerate(SECRET_RULES))})"
    verdict_expr = f"""CASE
        WHEN owners >= {ownership.example_owners} AND repositories >= {ownership.example_repositories} THEN 'example'
        WHEN owners <= {ownership.live_owners} AND looks_random THEN 'live'
        ELSE 'unclear' END"""
    finding_expr = "struct(start, rank, struct(kind, start, end, value_start, repositories, owners, verdict) AS finding)"

    with Workspace(documents.sparkSession) as workspace:
        key_expr = "monotonically_increasing_id()"
        if keep_text:
            matched = workspace.table(
                with_columns(
                    rows.where(has_match), key=key_expr, candidates=candidates_expr
                ),
                "suspects",
            )
            unmatched = rows.where(f"NOT ({has_match})")
        else:
            searched = with_columns(
                rows,
                key=key_expr,
                candidates=f"IF({has_match}, {candidates_expr}, NULL)",
            )
            searched = materialize(
                searched.withColumn("row", F.col("row").withField("text", F.lit(""))),
                "searched",
            )
            matched, unmatched = searched.where(
                "candidates IS NOT NULL"
            ), searched.where("candidates IS NULL")
        candidates = matched.selectExpr(
            "key", "repository", "owner", "inline(candidates)"
        )
        ownership_counts = aggregate(
            candidates,
            ["hash"],
            repositories="count(DISTINCT struct(repository))",
            owners="count(DISTINCT struct(owner))",
        )
        classified = with_columns(
            join_skewed(candidates, ownership_counts, ["hash"], workspace),
            verdict=verdict_expr,
        ).where("certain OR verdict = 'live'")
        findings = aggregate(
            classified,
            ["key"],
            findings=f"sort_array(collect_list({finding_expr})).finding",
        )
        scanned = materialize(
            matched.join(findings, "key", "left").select("row", "findings"), "findings"
        )
    return with_columns(
        union_by_name([scanned, unmatched.select("row")]),
        findings="coalesce(findings, array())",
    )


def _candidate_matches(rank: int, rule: SecretRule) -> str:
    """Return SQL for a rule's matches in `row.text`. End offsets are prefix sums of the gap and match lengths."""
    gaps = f"split(row.text, {string(rule.pattern)})"
    segment_lengths = f"zip_with(found, slice({gaps}, 1, size(found)), (match, gap) -> length(gap) + length(match))"
    candidate_fields = {
        "rank": rank,
        "kind": string(rule.name),
        "certain": rule.certain,
        "start": "ends[i] - length(found[i])",
        "end": "ends[i]",
        "value_start": "ends[i] - length(value)",
        "hash": "unhex(sha2(value, 256))",
        "looks_random": f"""size(array_distinct(split(value, ''))) >= {MIN_LIVE_CHARACTERS}
            AND (length(value) >= {LONG_VALUE_LENGTH} OR value RLIKE '[0-9]')
            AND NOT value RLIKE {string("(?i)" + "|".join(PLACEHOLDER_WORDS))}""",
    }
    candidate_structs = f"transform({extract_matches('row.text', rule.pattern, rule.group)}, (value, i) -> {struct(candidate_fields)})"
    candidates_expr = bind(
        "found",
        extract_matches("row.text", rule.pattern),
        bind("ends", _prefix_sums(segment_lengths), candidate_structs),
    )
    return f"filter({candidates_expr}, candidate -> candidate.end - candidate.value_start >= {rule.min_length})"


def _prefix_sums(array_expr: str) -> str:
    """Return SQL for an array's prefix sums. Doubling the stride is O(n log n); appending one by one would be O(n^2)."""
    exponents = "sequence(0, int(log2(greatest(size(terms), 1))))"
    scan_step = "transform(sums, (sum, i) -> sum + coalesce(get(sums, i - shiftleft(1, power)), 0))"
    return bind(
        "terms",
        array_expr,
        f"aggregate({exponents}, terms, (sums, power) -> {scan_step})",
    )
