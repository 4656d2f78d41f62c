"""Tests for PII detection against a Python regex reference. All names, numbers and keys are synthetic."""

import hashlib
import random
import re

import pytest

from tastegrid.llm import queries
from tastegrid.llm.pii import fit_span_classifier
from tests.llm.support import make_documents_df


def digits(match: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match)]


def passes_luhn(match: str) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(digits(match)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 12 <= len(digits(match)) <= 19 and passes_luhn(match),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda match: 9 <= len(digits(match)) <= 15),
}
REDACTIONS = {
    "Write to ana.b@mail.example.org 😀 or 10.0.0.7.": "Write to [EMAIL] 😀 or [IP].",
    "Pay 4111 1111 1111 1111, call +1 (202) 555-0143": "Pay [CARD], call [PHONE]",
    "+4222222222222@example.com and more": "[EMAIL] and more",
    "My card is 4111-1111-1111-1112.": "My card is [ACCOUNT].",
    "Transfer to GB82 WEST 1234 5698 7654 32 today": "Transfer to [IBAN] today",
    "Call 2025550143 or (202) 555-0178": "Call [LOCAL_PHONE] or [LOCAL_PHONE]",
    "SSN 219-09-9999, born 1984-02-29": "SSN [NATIONAL_ID], born [BIRTH_DATE]",
    "Yesterday Maria Quill met Dr. Zed Orbin at 12 Crooked Lane.": "Yesterday [NAME] met Dr. [NAME] at [ADDRESS].",
    'token = "0f3a9c1e5b7d2f4a6c8e0b1d3f5a7c9e"': 'token = "[SECRET]"',
}
NON_PII_TEXTS = [
    None,
    "",
    "Licensed under the General Public License, version 3.",
    "Order 2025550143 shipped on 2021-03-04 from Upper Snoring.",
    "See commit 0f3a9c1e5b7d2f4a6c8e0b1d3f5a7c9e and 999.1.1.1.",
]


def find_reference_spans(text: str | None) -> list[tuple]:
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def classifier(spark):
    return fit_span_classifier(
        make_documents_df(spark, [*REDACTIONS, *NON_PII_TEXTS] * 2)
    )


def test_job_reports_base_spans_without_python_udfs_or_shuffles(
    spark, sample, sample_rows
):
    result_df = queries.personal_data(spark, sample.path)
    assert not re.search(
        "Python|Pandas|Arrow|Exchange",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    for document in sample_rows("documents"):
        spans, row = (
            find_reference_spans(document["text"]),
            rows_by_id[document["doc_id"]],
        )
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{pii_type}"] == [span[0] for span in spans].count(pii_type)
            for pii_type in REFERENCE_RULES
        )
        assert set(serialized_spans) <= set(row.spans.split(","))


def test_base_spans_match_reference_on_fuzzed_text(spark, classifier):
    rng = random.Random(15)
    numbers = [
        "1",
        "25",
        "256",
        "007",
        "0" * 12,
        "1.2.3.4",
        "4111111111111111",
        "+12025550",
    ]
    fragments = [*"..  -+@_(a😀\n", "a@b.c", *numbers]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(1500)]
    for text, spans in (
        make_documents_df(spark, texts)
        .select("text", classifier.spans("text"))
        .collect()
    ):
        assert [span[:3] for span in spans if span.is_base] == find_reference_spans(
            text
        ), text


def test_redacts_pii_and_preserves_other_text(spark, classifier):
    docs_df = make_documents_df(spark, [*REDACTIONS, *NON_PII_TEXTS])
    for model in (classifier, fit_span_classifier(docs_df.limit(0))):
        assert dict(
            docs_df.select("text", model.redacted("text")).collect()
        ) == REDACTIONS | dict(zip(NON_PII_TEXTS, NON_PII_TEXTS))


def test_handles_long_repetitive_text_and_many_spans(spark, classifier):
    repetitive_texts = [
        "1" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + "@",
        "Aa " * 5000,
    ]
    expected = dict(zip(repetitive_texts, repetitive_texts))
    expected |= {
        "a@" + "b." * 100_000: "[EMAIL].",
        "\ufeffé 1.2.3.4" * 30_000: "\ufeffé [IP]" * 30_000,
    }
    assert (
        dict(
            make_documents_df(spark, expected)
            .select("text", classifier.redacted("text"))
            .collect()
        )
        == expected
    )


def test_conflicting_labeling_function_gets_low_estimated_accuracy(spark):
    texts = ["visa order 4111 1111 1111 1111"] * 200
    accuracies = fit_span_classifier(
        make_documents_df(spark, texts)
    ).labellers.accuracies
    assert accuracies["counter_cue"] < 0.6 < 0.9 < accuracies["check"]
