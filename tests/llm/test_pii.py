"""PII detection and redaction tests. All names, addresses, numbers and keys are synthetic."""

import random
import re

import numpy as np
import pytest

from barcast.llm import label_model
from barcast.llm.pii import SpanClassifier, find_personal_data, redact_personal_data
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_documents_df,
    get_physical_plan,
)

REDACTIONS = {
    "😀 Write to jo.1@mail.example.org, é or 10.0.0.255.": "😀 Write to [EMAIL], é or [IP].",
    "Call +1 (790) 555-2115 or phone: 790-555-0100": "Call [PHONE] or phone: [PHONE]",
    "card 4111 1111 1111 1111 and 4111111111111112": "card [CARD] and [CARD]",
    "my visa: 4111111111111113": "my visa: [CARD]",
    "paid with 5500-0000-0000-0005 today": "paid with [CARD] today",
    "it was 4111111111111111 then": "it was [CARD] then",
    'token = "0123456789abcdef0123456789abcdef"': 'token = "[SECRET]"',
    "Dear Maria Exemplo, ssn 123-45-6789": "Dear [NAME], ssn [NATIONAL_ID]",
    "ask Dr. Zed Quux": "ask Dr. [NAME]",
    "1.2.3.4@example.org": "[EMAIL]",
}
NON_PII_TEXTS = [
    "commit 0123456789abcdef0123456789abcdef",
    "version 1.2.3.456, ISBN 9780000000003",
    "The The quick GNU General Public License. Green Apples",
    "plain text from 1999",
    "parcel 4111111111111114 has left",
    "it counted 9007199254740993 grains",
]


def extract_digits(value):
    return [int(c) for c in value if c.isdigit()]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(d << n % 2, 10))
            for n, d in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


STRICT_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda v: all(int(octet) <= 255 for octet in v.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 12 <= len(extract_digits(v)) <= 19 and passes_luhn(v),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 9 <= len(extract_digits(v)) <= 15),
}


def find_strict_spans(text):
    spans = [
        (match.start(), match.end(), kind)
        for kind, (pattern, is_valid) in STRICT_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[0])


@pytest.fixture(scope="module")
def classifier(spark):
    return SpanClassifier.fit(
        create_documents_df(spark, enumerate([*REDACTIONS, *NON_PII_TEXTS] * 5))
    )


def test_expectation_maximisation_recovers_accuracies():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.65])
    true_labels = rng.choice([-1, 1], (20_000, 1))
    votes = np.where(rng.random((20_000, 4)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.7
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    assert label_model.estimate_accuracies(patterns, counts) == pytest.approx(
        accuracies, abs=0.02
    )


def test_valid_spans_match_reference_regexes(spark, classifier):
    rng = random.Random(0)
    parts = [*"..  -@+(é😀\n", *"0 7 25 256 0000 4242 1.2. a b.c a@b.c +1".split()]
    texts = ["".join(rng.choices(parts, k=300)) for _ in range(150)]
    texts += [
        " x ".join(str(rng.randrange(10**n)) for n in range(10, 22)) for _ in range(30)
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    assert {kind for text in texts for *_, kind in find_strict_spans(text)} == set(
        STRICT_PII_RULES
    )

    spans_df = find_personal_data(create_documents_df(spark, rows), classifier)
    valid_spans = [
        (doc_id, [tuple(span)[:3] for span in spans if span.valid])
        for doc_id, spans in spans_df.collect()
    ]
    assert to_multiset(valid_spans) == to_multiset(
        (doc_id, find_strict_spans(text)) for doc_id, text in rows
    )
    assert "Python" not in get_physical_plan(spans_df)


def test_redacts_pii_and_preserves_other_text(spark, classifier):
    rows = [*enumerate([*REDACTIONS, *NON_PII_TEXTS]), *EDGE_CASE_ROWS]
    docs_df = create_documents_df(spark, rows)
    redacted_df = redact_personal_data(docs_df, classifier)
    assert redacted_df.columns == docs_df.columns
    expected = [(doc_id, REDACTIONS.get(text, text)) for doc_id, text in rows]
    assert to_multiset(redacted_df.select("doc_id", "text")) == to_multiset(expected)


def test_handles_long_character_runs_and_many_spans(spark, classifier):
    texts = [
        "1" * 200_000,
        "a" * 200_000 + " @",
        "x@" + "b." * 50_000,
        "é a@b.c " * 20_000,
    ]
    spans_df = find_personal_data(
        create_documents_df(spark, enumerate(texts)), classifier
    )
    spans_by_doc = dict(spans_df.collect())
    assert [len(spans_by_doc[doc_id]) for doc_id in range(4)] == [0, 0, 1, 20_000]
    assert spans_by_doc[3][-1][:2] == (159_994, 159_999)


def test_classifier_fitted_on_empty_corpus_redacts_only_valid_spans(spark):
    untrained_classifier = SpanClassifier.fit(create_documents_df(spark, []))
    docs_df = create_documents_df(spark, [(1, "Dear Maria Exemplo at a@example.org")])
    assert (
        redact_personal_data(docs_df, untrained_classifier).first().text
        == "Dear Maria Exemplo at [EMAIL]"
    )
