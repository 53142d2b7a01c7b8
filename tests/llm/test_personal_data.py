"""Tests for PII seed detection, pattern bootstrapping and masking. All PII here is synthetic."""

import hashlib
import random
import re
from collections import Counter

from aeromart.llm.personal_data import BootstrapConfig, PersonalData
from aeromart.llm.queries import personal_data_spans, read_table
from tests.llm.support import (
    documents,
    preserves_colliding_columns,
    random_words,
    plan_uses_python,
)

FRAGMENTS = ["4111", "1111", "1", "25", *"0.. -+(@a_😀", "1.2.3"]


def passes_luhn(digits: str) -> bool:
    terms = [int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits))]
    return sum(term // 10 + term % 10 for term in terms) % 10 == 0


def brute_force_pii_spans(text: str | None) -> list[tuple]:
    formats = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, _: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda _, digits: 13 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda _, digits: 9 <= len(digits) <= 15),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in formats.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def get_learned_identifiers(detector: PersonalData) -> set[str]:
    rows = detector.report().collect()
    spans = [
        (kind, row.text[start:end]) for row in rows for kind, start, end in row.spans
    ]
    return {value for kind, value in spans if kind == "identifier"}


def test_seed_spans_match_brute_force(spark):
    texts = [
        None,
        "",
        "a@b.c_d@e.f",
        "0001.2.3.255 1.2.3.256.1.1.1",
        "x 4111 1111-1111 1111.",
    ]
    texts += ["é a@b.test, " * 20_000]
    texts += ["".join(random.Random(n).choices(FRAGMENTS, k=150)) for n in range(400)]
    rows = [*enumerate(texts), (2, texts[2]), (2, texts[3]), (None, texts[4])]
    report = PersonalData(documents(spark, rows)).report().collect()
    assert Counter((row.doc_id, row.text) for row in report) == Counter(rows)
    assert preserves_colliding_columns(report)
    for row in report:
        seed_spans = [tuple(span) for span in row.spans if span.kind != "identifier"]
        assert sorted(seed_spans) == sorted(brute_force_pii_spans(row.text))


def test_bootstrapping_learns_patterns_iteratively_from_seeds(spark, as_if_huge):
    emails = [f"person{n}@mail.test" for n in range(30)]
    handles = [f"handle_{n}" for n in range(10)]
    phrases = [
        *[f"Contact me: {value}" for value in emails + handles],
        *[f"my alias {value}" for value in [*handles, "unseen_77"]],
        *[f"part number PN-{n}000" for n in range(20)],
        *[
            f"of the {value}"
            for value in [*emails, "model_9000", *random_words(1, 300)]
        ],
        *["copied footer one@mail.test, copied footer serial_1"] * 30,
    ]
    docs_df = documents(
        spark, [(n, f"{phrase}. Bye.") for n, phrase in enumerate(phrases)]
    )
    assert get_learned_identifiers(
        PersonalData(docs_df, settings=BootstrapConfig(turns=1))
    ) == set(handles)
    detector = PersonalData(docs_df, settings=BootstrapConfig(turns=2))
    assert get_learned_identifiers(detector) == {*handles, "unseen_77"}
    learned_phrases = {row.phrase for row in detector.patterns.collect()}
    assert learned_phrases == {"contact me", "me", "my alias", "alias"}


def test_masking_merges_overlapping_spans_and_handles_long_inputs(spark):
    repetitive_text = "a" * 200_000 + "@ " + "1 " * 100_000 + "x" + "7" * 200_000
    cases = {
        "😀 a@b.test, 10.0.0.1 é": "😀 [EMAIL], [IP] é",
        "x@1.2.3.4.test!": "[EMAIL]!",
        "+1 (555) 010-9999": "[PHONE]",
        "a@b" + ".c" * 100_000: "[EMAIL]",
        repetitive_text: repetitive_text,
        "": "",
        None: None,
    }
    masked_df = PersonalData(documents(spark, list(enumerate(cases)))).masked()
    assert [row.text for row in masked_df.orderBy("doc_id").collect()] == list(
        cases.values()
    )


def test_empty_input_returns_no_rows(spark):
    assert PersonalData(documents(spark, [])).report().isEmpty()


def test_query_returns_spans_and_digest_for_every_document(spark, medium):
    texts = dict(
        read_table(spark, medium, "documents").select("doc_id", "text").collect()
    )
    result_df = personal_data_spans(spark, medium)
    for row in result_df.collect():
        spans = brute_force_pii_spans(texts.pop(row.doc_id))
        assert row.spans == ",".join("{}:{}:{}".format(*span) for span in spans)
        assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(spans)
    assert not texts and not plan_uses_python(result_df)
