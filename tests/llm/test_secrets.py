"""Test secret scanning against a Python regex reference. All credentials here are fake."""

from __future__ import annotations

import random
import re

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_by_id,
    corpus,
    with_conflicting_columns,
)
from tests.support import plans_run
from threadlake.llm.secrets import RULES, SecretLedger, SecretRule, redact

FAKE_SECRETS = {
    "assign": "Api_Key' : 'not-a-real-key'",
    "access": "AKIA" + "EXAMPLE0" * 2,
    "hex": "0123abcd" * 3,
    "github": "ghp_" + "X" * 36,
    "slack": "xoxb-1" + "-made-up" * 3,
    "jwt": "eyJmadeupxx.eyJmadeupxx.signatureX",
    "bearer": "Bearer " + "Z" * 24,
    "url_password": "db://user:made-up@example.com",
    "private_key": "-----BEGIN PRIVATE KEY-----\nMADE+UP=\n-----END PRIVATE KEY-----",
}


def reference_findings(text: str, whole_match_kind: str | None = None) -> list[tuple]:
    spans = sorted(
        (
            match.start(0 if rule.kind == whole_match_kind else rule.group),
            rule_index,
            match.end(rule.group),
        )
        for rule_index, rule in enumerate(RULES)
        for match in re.finditer(rule.pattern, text, re.ASCII)
        if len(match[rule.group]) >= rule.least_chars
    )
    return [(RULES[rule_index].kind, start, end) for start, rule_index, end in spans]


def reference_redaction(text: str) -> str:
    secret_offsets = {
        offset
        for _, start, end in reference_findings(text)
        for offset in range(start, end)
    }
    masked = "".join(
        "█" if offset in secret_offsets else char for offset, char in enumerate(text)
    )
    return re.sub("█+", "[REDACTED]", masked)


def test_findings_and_redaction_match_brute_force(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        *FAKE_SECRETS.values(),
        "token",
        "=",
        " = ",
        "secret:",
        "abc",
        "AKIA",
        " ",
        "é😀",
        "\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        *texts[:5],
        "secret=token = abcdefgh",
        "é passwd=made-up " * 30_000,
    ]
    docs = with_conflicting_columns(corpus(spark, texts), "findings")
    with plans_run(spark) as plans:
        scanned = SecretLedger(spark, str(tmp_path)).scan(docs)
        assert_conflicting_columns_preserved(scanned, "blob")
    assert not re.search("EvalPython|InArrow|InPandas", "".join(plans))

    actual = collect_by_id(scanned.withColumn("text", redact("text")))
    assert {
        finding["kind"] for row in actual.values() for finding in row["findings"]
    } == set(FAKE_SECRETS)
    for doc_id, text in enumerate(texts):
        spans = [
            (finding["kind"], finding["start"], finding["end"])
            for finding in actual[doc_id]["findings"]
        ]
        assert spans == reference_findings(text or "")
        assert actual[doc_id]["text"] == (text and reference_redaction(text))


def test_escaped_and_encrypted_private_keys_are_fully_redacted(spark, tmp_path):
    headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,MADEUP"
    bodies = {
        "PRIVATE KEY": r"\nMADE+UP\nMADE/UP=\n",
        "RSA PRIVATE KEY": f"\n{headers}\n\n" + "MADE+UP\n" * 50_000,
        "PGP PRIVATE KEY BLOCK": "\nVersion: 1.0\n\nMADE+UP\n=MADE\n",
    }
    keys = [
        f"a -----BEGIN {name}-----{body}-----END {name}----- b"
        for name, body in bodies.items()
    ]
    unterminated = "-----BEGIN PRIVATE KEY----- starts a key. " * 20_000
    scanned = SecretLedger(spark, str(tmp_path)).scan(
        corpus(spark, [*keys, unterminated])
    )
    redacted = collect_by_id(scanned.withColumn("text", redact("text")), "text")
    assert redacted == dict(enumerate([*["a [REDACTED] b"] * len(keys), unterminated]))


def test_scans_only_new_blob_and_rule_version_pairs(spark, tmp_path):
    def collect_findings(ledger: SecretLedger, docs) -> dict:
        findings_by_id = collect_by_id(ledger.findings(docs), "findings")
        return {
            doc_id: [(f["kind"], f["start"]) for f in findings]
            for doc_id, findings in findings_by_id.items()
        }

    digits_rule = SecretRule("digits", "[0-9]+")
    capitals_rule = SecretRule("capitals", "[A-Z]+")
    ledger = SecretLedger(spark, str(tmp_path), [digits_rule, capitals_rule])
    initial_docs = corpus(
        spark, ["a 1 B", "a 1 B", "clean", None, ""], path=["x", "y", "x", "z", None]
    )
    assert [ledger.update(initial_docs), ledger.update(initial_docs)] == [3 * 2, 0]

    updated_docs = corpus(spark, ["a 1 B", "clean", "22 C", "a 1 B"])
    assert ledger.update(updated_docs) == 2
    strict_ledger = SecretLedger(
        spark, str(tmp_path), [SecretRule("digits", "[0-9]+", 0, 2), capitals_rule]
    )
    assert strict_ledger.update(updated_docs) == 3
    capitals_only = [("capitals", 4)]
    both_kinds = [("digits", 0), ("capitals", 3)]
    assert collect_findings(strict_ledger, updated_docs) == {
        0: capitals_only,
        1: [],
        2: both_kinds,
        3: capitals_only,
    }
    assert collect_findings(ledger, updated_docs)[3] == [("digits", 2), *capitals_only]


def test_whole_match_flag_creates_new_rule_version(spark, tmp_path):
    docs = corpus(spark, ["é n=1 n=22"])
    for whole_match, expected in [
        (False, "é n=1 n=[REDACTED]"),
        (True, "é n=1 [REDACTED]"),
    ]:
        rule = SecretRule("number", "n=([0-9]+)", 1, 2, whole_match)
        scanned = SecretLedger(spark, str(tmp_path), [rule]).scan(docs)
        assert collect_by_id(scanned.withColumn("text", redact("text")), "text") == {
            0: expected
        }


def test_uncommitted_scan_is_rerun(spark, tmp_path):
    ledger = SecretLedger(spark, str(tmp_path))
    docs = corpus(spark, [FAKE_SECRETS["hex"]])
    ledger.update(docs)
    next(tmp_path.glob("*/_SUCCESS")).unlink()
    assert collect_by_id(ledger.findings(docs), "findings") == {0: []}
    assert len(collect_by_id(ledger.scan(docs), "findings")[0]) == 1
