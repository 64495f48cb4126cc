"""Test secret detection against Python regexes, plus redaction and incremental scans. All credentials are fake."""

import hashlib
import random
import re
from collections import Counter

from railweave.llm import secret_scan
from railweave.llm.blob_ledger import BlobLedger
from railweave.llm.queries import secret_findings
from railweave.llm.secret_scan import (
    BASE_RULES,
    SecretRule,
    redact_secrets,
    scan_for_secrets,
)
from railweave.storage.workspace import materialize
from tests.llm.corpus import read_stored_rows, table

# Fake credentials used only for testing.
HEX = "0123456789abcdef01"
FAKE_AWS_ACCESS_KEY = "AKIA" + "X" * 16

REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]


def reference_spans(text: str | None) -> tuple:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def test_spans_match_regex_reference(spark):
    rng = random.Random(0)
    parts = [
        "token",
        "PassWord",
        "api_key",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "\n",
        "AKIA",
        "XYZ1234",
        "abcdef01",
        "short",
    ]
    rows = [
        (doc_id, "".join(rng.choices(parts, k=rng.randrange(60))))
        for doc_id in range(500)
    ]
    rows += [(doc_id, f"copy {HEX}") for doc_id in range(500, 800)]
    rows += [
        (None, FAKE_AWS_ACCESS_KEY),
        (None, HEX),
        (900, None),
        (901, ""),
        (902, HEX),
        (902, HEX),
        (902, "other text"),
    ]
    rows += [(903, "token=password: long-enough-value"), (904, f"é {HEX} " * 30_000)]
    findings = scan_for_secrets(
        table(spark, rows, clashing="blob_id spans"), BlobLedger(spark), BASE_RULES
    ).collect()
    expected = Counter((doc_id, reference_spans(text)) for doc_id, text in rows)
    assert Counter((row.doc_id, tuple(row.spans)) for row in findings) == expected


def test_default_rules_detect_known_secret_formats(spark):
    texts = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\nTUFERSBVUA==\n-----END RSA PRIVATE KEY-----",
        "service_token": "ghp_" + "x" * 36,
        "web_token": "eyJxxxxxxxxxx.eyJxxxxxxxxxx.xxxxxxxxxx",
        "url_password": "://user:made-up@",
    }
    docs = table(spark, enumerate(f"a {text} b" for text in texts.values()))
    findings = sorted(scan_for_secrets(docs, BlobLedger(spark)).collect())
    assert [row.spans for row in findings] == [
        [(kind, 2, 2 + len(text))] for kind, text in texts.items()
    ]


def test_escaped_encrypted_and_armoured_keys_are_fully_redacted(spark):
    def make_fake_key(label: str, line_break: str, *headers: str) -> str:
        return line_break.join(
            [
                f"-----BEGIN {label}-----",
                *headers,
                "TUFERSBV",
                "UA==",
                f"-----END {label}-----",
            ]
        )

    keys = [
        make_fake_key("PRIVATE KEY", r"\n"),
        make_fake_key(
            "RSA PRIVATE KEY",
            "\r\n",
            "Proc-Type: 4,ENCRYPTED",
            "DEK-Info: AES-128-CBC,00",
            "",
        ),
        make_fake_key(
            "PGP PRIVATE KEY BLOCK", "\n", *["Comment: made up"] * 20_000, ""
        ),
    ]
    redacted = redact_secrets(
        table(spark, enumerate(f'a "{key}" b' for key in keys)),
        BlobLedger(spark),
        mark="#",
    )
    assert [row.text for row in redacted.collect()] == ['a "#" b'] * 3


def test_only_unseen_blobs_and_rules_are_scanned(spark, tmp_path):
    ledger = BlobLedger(spark, str(tmp_path / "ledger"))
    word_rule = SecretRule("word", "x+")
    long_word_rule = SecretRule("word", "x+", min_length=2)
    digit_rule = SecretRule("n", r"\d+")

    def scan(rows, *rules) -> tuple[int, dict]:
        findings = scan_for_secrets(table(spark, rows), ledger, rules).collect()
        return ledger.read().count(), {
            row.doc_id: row.spans for row in findings if row.spans
        }

    initial_rows = [(1, "x 7"), (2, "clean"), (3, "x 7")]
    first_result = scan(initial_rows, word_rule)
    assert (
        first_result
        == scan(initial_rows, word_rule)
        == (2, {1: [("word", 0, 1)], 3: [("word", 0, 1)]})
    )
    assert scan([(4, "x 7"), (5, "xx")], word_rule) == (
        3,
        {4: [("word", 0, 1)], 5: [("word", 0, 2)]},
    )
    assert scan([(4, "x 7"), (5, "xx")], long_word_rule, digit_rule) == (
        7,
        {4: [("n", 2, 3)], 5: [("word", 0, 2)]},
    )


def test_redaction_merges_overlapping_and_adjacent_spans(spark):
    cases = {
        f'😀 token = "{HEX}" and {FAKE_AWS_ACCESS_KEY}{HEX}.': '😀 #" and #.',
        HEX: "#",
        f"{HEX} é " * 30_000: "# é " * 30_000,
        "clean": "clean",
        "": "",
        None: None,
    }
    docs = table(
        spark, [(None, text) for text in [*cases, HEX]], clashing="spans row blob_id"
    )
    redacted = redact_secrets(docs, BlobLedger(spark), BASE_RULES, mark="#")
    assert redacted.columns == docs.columns
    assert Counter(redacted.collect()) == Counter(
        (None, text, *["extra"] * 3) for text in [*cases.values(), "#"]
    )


def test_redaction_preserves_numbers_hashes_and_prose_about_keys(spark):
    header = "-----BEGIN PRIVATE KEY-----"
    benign_texts = [
        f"pi is 3.14159265358979323846 and commit {HEX}",
        f"A file starts with {header} and then has lines.",
    ]
    redactions = {
        f"My API key is {HEX}.": "My API key is #.",
        f"{header}\n{'TUFE' * 16}\nwas cut off": "#\nwas cut off",
    }
    redacted = redact_secrets(
        table(spark, enumerate([*benign_texts, *redactions])),
        BlobLedger(spark),
        mark="#",
    )
    assert [row.text for row in sorted(redacted.collect())] == [
        *benign_texts,
        *redactions.values(),
    ]


def test_redacts_secret_in_very_long_text(spark):
    padding_expr = "repeat('some wörds 😀 ', int(id) + 1000000)"
    docs = spark.range(1).selectExpr(
        "id AS doc_id",
        f"{padding_expr} || '{FAKE_AWS_ACCESS_KEY} ' || {padding_expr} AS text",
    )
    redacted = redact_secrets(materialize(docs), BlobLedger(spark), mark="#")
    assert redacted.selectExpr("length(text)", "instr(text, '#')").collect() == [
        (26_000_002, 13_000_001)
    ]


def test_incremental_scan_joins_only_new_texts(spark, monkeypatch):
    ledger = BlobLedger(spark)
    join_texts = secret_scan._with_texts
    row_counts = []
    monkeypatch.setattr(
        secret_scan,
        "_with_texts",
        lambda pending, df: row_counts.append(df.count()) or join_texts(pending, df),
    )
    old_rows = [(doc_id, f"text {doc_id}") for doc_id in range(2000)]
    new_rows = [(None, HEX), *enumerate([FAKE_AWS_ACCESS_KEY] * 19, 2000)]
    scan_for_secrets(table(spark, old_rows), ledger)
    assert (
        scan_for_secrets(table(spark, old_rows + new_rows), ledger)
        .filter("size(spans) > 0")
        .count()
        == 20
    )
    assert row_counts == [0, 2]


def test_initial_and_new_rule_scans_join_only_duplicate_texts(
    spark, monkeypatch, nothing_is_small
):
    ledger = BlobLedger(spark)
    join_texts = secret_scan._with_texts
    row_counts = []
    monkeypatch.setattr(
        secret_scan,
        "_with_texts",
        lambda pending, df: row_counts.append(df.count()) or join_texts(pending, df),
    )
    docs = table(
        spark, enumerate([*(f"text {doc_id}" for doc_id in range(500)), *[HEX] * 7])
    )
    scan_for_secrets(docs, ledger, BASE_RULES[:2])
    assert (
        scan_for_secrets(docs, ledger, BASE_RULES).filter("size(spans) > 0").count()
        == 7
    )
    assert row_counts == [7, 7] and ledger.read().count() == 3 * 501

    subset_findings = scan_for_secrets(
        table(spark, [(1, HEX), (2, "text 3")]), ledger, BASE_RULES
    )
    assert [row.spans for row in sorted(subset_findings.collect())] == [
        [("hex", 0, 18)],
        [],
    ]
    assert ledger.read().count() == 3 * 501


def test_empty_table(spark):
    assert redact_secrets(table(spark, []), BlobLedger(spark)).collect() == []
    assert scan_for_secrets(table(spark, []), BlobLedger(spark)).collect() == []


def test_stored_document_findings_match_reference(spark, medium_dir):
    expected = []
    for doc_id, text in read_stored_rows(medium_dir, "documents", "doc_id", "text"):
        spans = reference_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans) for kind, *_ in REFERENCE_RULES
        ]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert sorted(secret_findings(spark, medium_dir).collect()) == sorted(expected)
