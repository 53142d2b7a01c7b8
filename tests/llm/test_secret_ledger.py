"""Tests for secret detection and incremental scanning. All credentials are fake."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from aeromart.llm.queries import document_secrets, read_table
from aeromart.llm.secret_ledger import (
    BASE_RULES,
    FORMAT_RULES,
    SecretLedger,
    SecretRule,
)
from tests.llm.support import (
    documents,
    preserves_colliding_columns,
    plan_uses_python,
    table,
)

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
FRAGMENTS = [
    "ToKen",
    "api_key",
    "ſecret",
    "=",
    ": ",
    '"',
    "AKIA",
    "ABCD1234",
    "0123456789ab",
]
FRAGMENTS += ["😀", " "]
HISTORY_SCHEMA = "path string, revision int, text string"


def brute_force_secret_spans(text: str | None) -> list[tuple]:
    rules = [
        ("assign", re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_spans_match_brute_force(spark, tmp_path, as_if_huge):
    texts = [
        None,
        "",
        "token=token: abcdefgh",
        "é token=abcdef " * 20_000,
        "f" * 500_000,
    ]
    texts += ["".join(random.Random(n).choices(FRAGMENTS, k=60)) for n in range(300)]
    rows = [*enumerate(texts), (None, texts[-1]), (None, texts[-1])]
    results = (
        SecretLedger(spark, str(tmp_path))
        .scan(documents(spark, rows), BASE_RULES)
        .collect()
    )
    assert len(results) == len(rows) and preserves_colliding_columns(results)
    for row in results:
        text = texts[-1 if row.doc_id is None else row.doc_id]
        assert list(map(tuple, row.spans)) == brute_force_secret_spans(text)
        assert row.blob == hashlib.sha256((text or "").encode()).hexdigest()


def test_detects_standard_secret_formats(spark, tmp_path):
    secrets = {
        "private_key": "-----BEGIN TEST PRIVATE KEY-----\nmadeup\n-----END TEST PRIVATE KEY-----",
        "web_token": "eyJmadeupmadeup.madeupmadeup.madeupmadeup",
        "bearer": "Bearer made-up-made-up-made-up",
        "url_password": "me:madeup",
    }
    text = "{}, {} {} x://{}@a.test".format(*secrets.values())
    docs_df = documents(spark, [(1, text)])
    (row,) = SecretLedger(spark, str(tmp_path)).scan(docs_df, FORMAT_RULES).collect()
    assert {kind: text[start:end] for kind, start, end in row.spans} == secrets


def test_scans_only_new_blob_and_rule_version_pairs(spark, tmp_path):
    ledger = SecretLedger(spark, str(tmp_path / "ledger"))
    pin_rule = SecretRule("pin", "[0-9]{4,}")
    longer_pin_rule = SecretRule("pin", "[0-9]{6,}")
    word_rule = SecretRule("word", "hush")
    history = [("a", 1, "hush 1234"), ("b", 1, "hush 1234"), ("a", 2, "clean")]

    def scan(rules: list[SecretRule]) -> tuple[int, dict]:
        results = ledger.scan(table(spark, history, HISTORY_SCHEMA), rules).collect()
        leaks = [row for row in results if row.spans]
        kinds = {
            f"{row.path}{row.revision}": [span.kind for span in row.spans]
            for row in leaks
        }
        return ledger.entries().agg(F.sum(F.size("rule_versions"))).first()[0], kinds

    initial_findings = {"a1": ["word", "pin"], "b1": ["word", "pin"]}
    assert scan([pin_rule, word_rule]) == (4, initial_findings)
    history.append(("c", 1, "hush 1234"))
    assert scan([pin_rule, word_rule]) == (
        4,
        initial_findings | {"c1": ["word", "pin"]},
    )
    history[-1] = ("c", 1, "123456")
    assert scan([longer_pin_rule, word_rule]) == (
        8,
        {"a1": ["word"], "b1": ["word"], "c1": ["pin"]},
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    ledger = SecretLedger(spark, str(tmp_path / "new"))
    assert ledger.scan(table(spark, [], "text string")).isEmpty()


def test_query_returns_spans_and_digest_for_every_document(spark, medium):
    texts = dict(
        read_table(spark, medium, "documents").select("doc_id", "text").collect()
    )
    result_df = document_secrets(spark, medium)
    for row in result_df.collect():
        spans = brute_force_secret_spans(texts.pop(row.doc_id))
        assert row.spans == ",".join("{}:{}:{}".format(*span) for span in spans)
        assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(spans)
    assert not texts and not plan_uses_python(result_df)
