"""Check the secret scan against a Python regex reference. All credentials in this module are fake."""

import hashlib
import re
from collections import Counter

from coilwatch.llm import jobs
from coilwatch.llm.secret_scan import OwnershipSettings, redact_secrets, scan_secrets
from tests.compare import rows
from tests.llm.made_up import CLASHING_COLUMNS, documents

BASE_KINDS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}

# Fake secrets: one copied by many owners, one with a single owner, and one shared by two owners.
COPIED = "k3J9x2Qm8Zt4"
OWN = "0123456789abcdef0123456789"
SHARED = "p0Lm7Vb5Nc3X"
HIGH_ENTROPY_TOKEN = "Tok_9fQ2xLm7Zp4Rt8Wv1Yb6Nc3K"

SYNTHETIC_DOCS = [
    *(
        (
            index,
            f"see token={COPIED} and {HIGH_ENTROPY_TOKEN}x",
            "en",
            f"owner{index % 3}",
        )
        for index in range(6)
    ),
    *(
        (index, f"é😀 secret: '{OWN}' twice {OWN}", "en", "owner0")
        for index in range(10, 18)
    ),
    (20, f"passwd={SHARED}", "en", "owner1"),
    *3
    * [
        (None, f"passwd={SHARED} {HIGH_ENTROPY_TOKEN} password=changeme123", None, None)
    ],
    (22, None, "en", "owner1"),
    (23, "nothing: here", "en", None),
    (24, "token=abcdef " * 3000, "en", "owner2"),
]


def base_spans(text: str | None) -> list[str]:
    spans = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, group, min_length)) in enumerate(BASE_KINDS.items())
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [label for *_, label in sorted(spans)]


def test_base_spans_match_regex_reference(spark, corpus_dir, texts):
    result = rows(jobs.secret_findings(spark, corpus_dir))
    assert (
        sorted(row["doc_id"] for row in result) == sorted(texts)
        and sum(row["n_live"] for row in result) > 5
    )
    for row in result:
        expected = base_spans(texts[row["doc_id"]])
        assert [
            span
            for span in row["spans"].split(",")
            if span and not span.startswith("live")
        ] == expected
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)
            for kind in BASE_KINDS
        )


def test_ownership_distinguishes_examples_from_live_secrets(spark):
    scanned = rows(scan_secrets(documents(spark, SYNTHETIC_DOCS)))
    assert len(scanned) == len(SYNTHETIC_DOCS)
    findings = {
        row["doc_id"]: [
            (
                row["text"][hit["value_start"] : hit["end"]],
                hit["repositories"],
                hit["owners"],
                hit["verdict"],
            )
            for hit in row["findings"]
        ]
        for row in scanned
    }
    assert findings[0] == [(COPIED, 6, 3, "example")]
    assert findings[10] == 3 * [(OWN, 8, 1, "live")]
    assert findings[None] == [
        (SHARED, 2, 2, "unclear"),
        (HIGH_ENTROPY_TOKEN, 1, 1, "live"),
        ("changeme123", 1, 1, "unclear"),
    ]
    assert findings[22] == findings[23] == [] and findings[24] == 3000 * [
        ("abcdef", 1, 1, "unclear")
    ]


def test_scan_without_text_returns_same_findings_without_rescanning(spark):
    df = documents(spark, SYNTHETIC_DOCS)
    no_text_df = scan_secrets(df, keep_text=False)
    expected_df = scan_secrets(df).drop("text")
    assert Counter(map(repr, rows(no_text_df))) == Counter(map(repr, rows(expected_df)))
    assert "RLIKE" not in no_text_df._jdf.queryExecution().analyzed().toString()


def test_repository_with_multiple_owners_is_counted_once(spark):
    df = documents(
        spark, [(1, f"token={COPIED}", "en", f"owner {index}") for index in range(5)]
    )
    actual = {tuple(row["findings"][0].values())[-3:] for row in rows(scan_secrets(df))}
    assert actual == {(1, 5, "unclear")}


def test_redacts_secret_at_end_of_large_document(spark):
    filler = "é word " * 400_000
    [redacted] = rows(
        redact_secrets(documents(spark, [(1, f"{filler}token={OWN}")]), mask="?")
    )
    assert redacted["text"] == f"{filler}token=?"


def test_redaction_preserves_examples_and_other_columns(spark):
    redacted = rows(
        redact_secrets(
            documents(spark, SYNTHETIC_DOCS),
            OwnershipSettings(owner="upper(source)"),
            mask="?",
        )
    )
    assert Counter(row["text"] for row in redacted) == {
        SYNTHETIC_DOCS[0][1]: 6,
        "é😀 secret: '?' twice ?": 8,
        "passwd=?": 1,
        "passwd=? ? password=?": 3,
        None: 1,
        "nothing: here": 1,
        "token=? " * 3000: 1,
    }
    assert all(row[name] == "extra" for row in redacted for name in CLASHING_COLUMNS)
