"""Test regex and tagger-based PII detection. All names, addresses and numbers are fictitious."""

import hashlib
import re
from random import Random

import pytest

from leasewatch.llm.personal_data import PATTERNS, fit_tagger
from leasewatch.llm.personal_data_examples import EXAMPLES_SCHEMA, generate_examples
from leasewatch.llm.spans import find_pattern_spans, build_span_report
from leasewatch.llm.text import TextBlock
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df
from tests.support.compare import assert_same_rows
from tests.support.rows import make_df


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_tagger(generate_examples(spark))


def values(text, spans):
    return [(span.kind, text[span.start : span.end]) for span in spans]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("é a.b@c.example. x@y", [("email", "a.b@c.example")]),
        ("a@b.c_d@e.f", [("email", "a@b.c"), ("email", "_d@e.f")]),
        ("192.0.2.0255 192.0.2.256", [("ip", "192.0.2.0255")]),
        ("999.192.0.2.1", []),
        ("4111-1111 1111-1111, 4111111111111112", [("card", "4111-1111 1111-1111")]),
        ("1234 4111111111111111", []),
        ("+1 (202) 555-0143. +1 555 0143", [("phone", "+1 (202) 555-0143")]),
    ],
)
def test_matches_are_validated_and_never_retried(text, expected):
    assert values(text, find_pattern_spans([text], PATTERNS)[0]) == expected


def test_run_skipping_preserves_matches_and_scans_long_runs_in_linear_time():
    rng = Random(0)
    for text in ("".join(rng.choices("a_@..112 ", k=40)) for _ in range(2000)):
        for pattern in PATTERNS:
            expected = [
                m.span() for m in re.finditer(pattern.regex, text) if pattern.accept(m)
            ]
            assert [span[1:3] for span in pattern.find(text)] == expected
    text = "7" * 300_000 + " a@b.example " + "0" * 5000 + ".0.2.1"
    assert [span.kind for span in find_pattern_spans([text], PATTERNS)[0]] == [
        "email",
        "ip",
    ]


def test_held_out_examples_are_tagged_accurately(spark, tagger):
    examples = generate_examples(spark, 400, seed=1).collect()
    predictions = tagger.spans(TextBlock([example.text for example in examples]))
    actual = {(i, *span[:3]) for i, spans in enumerate(predictions) for span in spans}
    expected = {
        (i, *span) for i, example in enumerate(examples) for span in example.spans
    }
    assert len(actual & expected) > 0.95 * max(len(actual), len(expected))


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Please ask Dr. Zorba Quill about it.", [("name", "Zorba Quill")]),
        (
            "They moved to 221 Nowhere Street last year.",
            [("address", "221 Nowhere Street")],
        ),
        ("You can call (202) 555-0143 until noon.", [("phone", "(202) 555-0143")]),
        ("The form says SSN 000-12-3456 at the top.", [("account", "000-12-3456")]),
        ("New York had 8 million people in 2020. Plan B. See version 2.4.1.", []),
    ],
)
def test_tagger_detects_pii_missed_by_patterns(tagger, text, expected):
    assert values(text, tagger.spans(TextBlock([text]))[0]) == expected


def test_redaction_masks_pattern_and_tagger_spans(spark, tagger):
    docs_df = make_documents_df(
        spark, [(1, "Write to Mrs Quill at zq@host.example today."), (2, None)]
    )
    redacted_df = docs_df.select("doc_id", tagger.redacted("text", "#"))
    assert_same_rows(redacted_df, [(1, "Write to Mrs # at # today."), (2, None)])


def test_report_covers_all_rows_without_truncating_text(spark, tagger):
    padding = "𠮷 " * 200_000
    rows = [*EDGE_CASE_ROWS, (1, f"{padding}192.0.2.1@host.example")]
    report_df = build_span_report(tagger.scan(make_documents_df(spark, rows)), PATTERNS)
    base_sha256 = hashlib.sha256(b"email:400000:400022,ip:400000:400009").hexdigest()
    clean_rows = [
        (doc_id, 0, 0, 0, 0, hashlib.sha256().hexdigest())
        for doc_id, _ in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        report_df.drop("spans", "n_added"), [*clean_rows, (1, 1, 1, 0, 0, base_sha256)]
    )


@pytest.mark.parametrize(
    "examples", [[], [(None, None), ("a b", [None, ("name", None, 1)])]]
)
def test_tagger_falls_back_to_patterns_without_valid_labels(spark, examples):
    text = "Mr Quill a@b.example"
    (spans,) = fit_tagger(make_df(spark, EXAMPLES_SCHEMA, examples)).spans(
        TextBlock([text])
    )
    assert values(text, spans) == [("email", "a@b.example")]
