"""Tests for secret scanning and redaction. All credentials in this file are fake."""

import time
from dataclasses import replace

import pyarrow as pa

from basketloom.llm.secret_scan import RULES, SecretLedger, SecretRule, redact_secrets
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)

HEX = "0123456789abcdef" * 2

CASES = {
    "😀é PassWord : 'hunter2hunter2'": [("assign", 3, 29)],
    "token=short and API_KEY=1234567": [],
    "token: token: abcdefgh": [],
    "ſecret=abcdefgh toKen=abcdefgh": [],
    "AKIA12345678901 AKIA123456789012": [("access", 16, 32)],
    f"{HEX[1:]} g{HEX}g": [("hex", 33, 65)],
    f"secret={HEX}": [("assign", 0, 39), ("hex", 7, 39)],
    "see https://user:made-up@example.org": [("url_login", 9, 25)],
    "-----BEGIN PRIVATE KEY-----\nAAAA\n-----END PRIVATE KEY----- after": [
        ("private_key", 0, 58)
    ],
    " " * 200_000 + "passwd=abcdefgh": [("assign", 200_000, 200_015)],
}


def test_scan_returns_expected_spans_for_known_and_edge_cases(
    spark, tmp_path, split_finely
):
    rows = list(enumerate(CASES)) * 6 + edge_case_rows()
    scanned = SecretLedger(spark, str(tmp_path / "ledger")).scan(
        add_conflicting_columns(documents(spark, rows))
    )
    assert_rows_equal(
        check_and_drop_conflicting_columns(scanned),
        [(doc_id, text, CASES.get(text, [])) for doc_id, text in rows],
    )


def test_incremental_scan_processes_only_new_blob_and_rule_version_pairs(
    spark, tmp_path
):
    path = str(tmp_path / "ledger")
    schema = "path string, revision int, text string"
    history = [
        ("a", 1, "token=abcdefgh"),
        ("a", 2, "clean"),
        ("copy-of-a", 1, "token=abcdefgh"),
    ]

    def scan(rows: list[tuple], rules: tuple[SecretRule, ...]) -> tuple[list[int], int]:
        ledger = SecretLedger(spark, path, rules)
        finding_counts = [
            len(row[3])
            for row in collect_sorted_rows(ledger.scan(documents(spark, rows, schema)))
        ]
        return finding_counts, sum(
            len(entry[1]) for entry in collect_sorted_rows(ledger.entries())
        )

    assert scan(history, RULES) == ([1, 0, 1], 2 * len(RULES))
    assert scan(history, RULES) == ([1, 0, 1], 2 * len(RULES))
    history.append(("new", 1, "token=abcdefghij"))
    assert scan(history, RULES) == ([1, 0, 1, 1], 3 * len(RULES))
    stricter_rules = (replace(RULES[0], version=2, min_length=10), *RULES[1:])
    assert scan(history, stricter_rules) == ([0, 0, 0, 1], 3 * len(RULES) + 3)


def test_rescan_finds_long_url_credentials_and_jwts_missed_by_older_rules(
    spark, tmp_path
):
    credentials = f"://{'u' * 200}:{'p' * 5000}@"
    token = f"eyJ{'x' * 5000}.eyJ{'y' * 20}.{'z' * 20}"
    docs = documents(
        spark,
        [(1, f"https{credentials}example.org"), (2, token), (3, f"Bearer%20{token}")],
    )
    path = str(tmp_path / "ledger")
    SecretLedger(
        spark,
        path,
        [SecretRule(kind, 1, "absent") for kind in ("web_token", "url_login")],
    ).scan(docs)
    redacted = redact_secrets(SecretLedger(spark, path).scan(docs)).drop("secrets")
    assert_rows_equal(
        redacted,
        [(1, "https[SECRET]example.org"), (2, "[SECRET]"), (3, "Bearer%20[SECRET]")],
    )


def test_incomplete_url_credentials_and_jwts_scan_in_linear_time():
    texts = [
        "eyJ" * 200_000,
        "eyJ" * 100_000 + "." + "eyJ" * 100_000,
        "://u:" * 100_000,
        "://" + "u:" * 200_000,
    ]
    start_time = time.process_time()
    assert not any(rule.spans(text) for rule in RULES for text in texts)
    assert time.process_time() - start_time < 5


def test_redaction_merges_overlapping_spans(spark, tmp_path):
    docs = documents(
        spark, [(1, f"é secret={HEX} and AKIA123456789012."), (2, None), (3, "clean")]
    )
    redacted = redact_secrets(SecretLedger(spark, str(tmp_path / "ledger")).scan(docs))
    assert_rows_equal(
        redacted.drop("secrets"),
        [(1, "é [SECRET] and [SECRET]."), (2, None), (3, "clean")],
    )


def test_empty_table(spark, tmp_path, no_documents):
    assert (
        collect_sorted_rows(
            SecretLedger(spark, str(tmp_path / "ledger")).scan(no_documents)
        )
        == []
    )


def test_scan_shuffles_only_duplicate_texts(spark, tmp_path, gathered_rows):
    rows = [(doc_id, f"{HEX} note {min(doc_id, 200)}") for doc_id in range(203)]
    ledger = SecretLedger(spark, str(tmp_path / "ledger"))
    assert_rows_equal(
        ledger.scan(documents(spark, rows)), [(*row, [("hex", 0, 32)]) for row in rows]
    )
    assert gathered_rows == [3]
    assert ledger.entries().count() == 201


def test_portable_rule_prefilter_skips_clean_text_without_false_negatives():
    texts = ["nothing to see", *CASES, f"ghp_{HEX}0123", f"xoxb-{HEX}"]
    for rule in (rule for rule in RULES if rule.portable):
        candidates = set(rule.suspects(pa.array(texts)))
        assert 0 not in candidates
        assert (
            candidates
            >= {index for index, text in enumerate(texts) if rule.spans(text)}
            != set()
        )
