"""Tests for window entropy and secret detection. All keys and passwords here are fake."""

import hashlib
import math
import string
from collections import Counter
from random import Random

import numpy as np
import pytest

from leasewatch.llm.secret_scan import (
    ALLOW_LIST,
    PATTERNS,
    SecretScanner,
    window_entropies,
)
from leasewatch.llm.spans import build_span_report
from leasewatch.llm.text import TextBlock
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df
from tests.support.compare import assert_same_rows

KEY = "q8Zr2LxV0bN7mKp4Wt9YhC3sJd6F"
HEX = "9f3a71c0e5b2d8461a7c30fe"


@pytest.mark.parametrize(
    ("size", "window"), [(0, 4), (3, 4), (4, 4), (500, 1), (500, 20)]
)
def test_window_entropies_match_brute_force(size, window):
    symbols = np.random.default_rng(0).geometric(0.2, size)
    counters = [
        Counter(symbols[start : start + window]) for start in range(size - window + 1)
    ]
    expected = [
        -sum(n / window * math.log2(n / window) for n in counts.values())
        for counts in counters
    ]
    assert window_entropies(symbols, window).tolist() == pytest.approx(
        expected, abs=1e-8
    )


def scan_secrets(text, scanner=SecretScanner()):
    (spans,) = scanner.spans(TextBlock([text]))
    return [(span.kind, text[span.start : span.end]) for span in spans]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("my API_Key' : 'correct.horse' x", [("assign", "API_Key' : 'correct.horse")]),
        ("password=elevenchars ſecret=correct.horse", []),
        (f"AKIA{'Z' * 14} AKIA{'Z' * 13}", [("access", f"AKIA{'Z' * 14}")]),
        (f"é{'a' * 16} {'a' * 15}", [("hex", "a" * 16)]),
        (f"Bearer {KEY}.", [("entropy", KEY)]),
        (HEX.upper(), [("entropy", HEX.upper())]),
        (f"{'z' * 900}{KEY}{'z' * 900}", [("entropy", f"{'z' * 900}{KEY}{'z' * 900}")]),
        ("QuickBrownFoxJumpsOverLazyDog2 src/main/quick_brown-fox/Jumps42", []),
        (f"{KEY}EXAMPLE sha256-{KEY} 3f2b8c1e-9d47-4a60-b5e3-7c08f1a92d64", []),
    ],
)
def test_scanner_applies_patterns_entropy_and_allow_list(text, expected):
    assert scan_secrets(text) == expected


def test_allow_list_suppresses_entropy_matches_but_not_pattern_matches():
    scanner = SecretScanner(allow_list=(*ALLOW_LIST, KEY, HEX))
    assert scan_secrets(f"{KEY} {HEX}", scanner) == [("hex", HEX)]


def test_detects_random_keys_with_high_recall():
    rng = Random(0)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=32))
        for _ in range(500)
    ]
    assert np.mean(list(map(bool, SecretScanner().spans(TextBlock(keys))))) > 0.97


def test_reports_and_redaction_cover_every_row(spark):
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_ROWS, (1, f"𠮷 token={HEX} or {KEY}")]
    )
    scanner = SecretScanner()
    pattern_spans = "assign:2:32,hex:8:32"
    all_spans = f"{pattern_spans},entropy:8:32,entropy:36:64"
    expected = [
        (doc_id, 0, 0, 0, hashlib.sha256().hexdigest(), "", 0)
        for doc_id, _ in EDGE_CASE_ROWS
    ]
    expected.append(
        (1, 1, 0, 1, hashlib.sha256(pattern_spans.encode()).hexdigest(), all_spans, 2)
    )
    assert_same_rows(build_span_report(scanner.scan(docs_df), PATTERNS), expected)
    redacted_df = docs_df.select("doc_id", scanner.redacted("text", "#"))
    assert_same_rows(redacted_df, [*EDGE_CASE_ROWS, (1, "𠮷 # or #")])
