"""Detect credentials using known patterns and sliding-window Shannon entropy."""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from leasewatch.llm.arrays import offsets, owners, concat_ranges
from leasewatch.llm.spans import Pattern, Span, SpanFinder, merge_spans
from leasewatch.llm.text import TextBlock

PATTERNS = (
    Pattern(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 12,
    ),
    Pattern("access", "AKIA[A-Z0-9]{14,}"),
    Pattern("hex", "[0-9a-f]{16,}"),
)


class CharacterClass(NamedTuple):
    """Rule that flags a run of ``alphabet`` if any ``window`` characters have entropy >= ``bits``."""

    alphabet: str
    window: int
    bits: float


# Hexadecimal, upper-case and Base64 keys. Random windows average 3.4, 3.8 and 4.2 bits per character.
CHARACTER_CLASSES = (
    CharacterClass(string.hexdigits, 20, 3.0),
    CharacterClass(string.ascii_uppercase + string.digits, 20, 3.5),
    CharacterClass(string.ascii_letters + string.digits + "+/_-", 24, 4.0),
)

_IDENTIFIER = "(?:(?:[A-Z]?[a-z]+|[A-Z]+)?(?:[A-Z][a-z]{2,})*[0-9]{0,4}|[0-9]+)"

# High-entropy false positives: words, numbers, identifiers and paths; UUIDs; Subresource Integrity
# hashes; sequential letters or digits; and placeholders.
ALLOW_LIST = (
    f"{_IDENTIFIER}(?:[+/_-]{_IDENTIFIER})*",
    "(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})",
    "sha(?:256|384|512)-.*",
    "(?i:.*(?:abcdefgh|0123456789).*)",
    "(?i:.*(?:example|placeholder|changeme|dummy|xxxxx).*)",
)

# Entropy terms use fixed-point integers so running sums do not accumulate rounding error.
_FIXED_POINT_SCALE = 1 << 32


@dataclass(frozen=True)
class SecretScanner(SpanFinder):
    """Secret detector with configurable patterns and entropy thresholds.

    ``allow_list`` contains RE2 expressions. A full match on a run suppresses its entropy finding,
    but never suppresses a match from ``patterns``.
    """

    patterns: tuple[Pattern, ...] = PATTERNS
    classes: tuple[CharacterClass, ...] = CHARACTER_CLASSES
    allow_list: tuple[str, ...] = ALLOW_LIST

    def spans(self, block: TextBlock) -> list[list[Span]]:
        """Return the secret spans in each text. High-entropy runs are reported in full as ``entropy``."""
        candidates = [
            finding
            for char_class in self.classes
            for finding in _find_high_entropy_runs(block, char_class)
        ]
        values = [block.texts[row][span.start : span.end] for row, span in candidates]
        allow_regex = f"^(?:{'|'.join(self.allow_list)})$"
        allowed_mask = pc.match_substring_regex(
            pa.array(values, pa.string()), allow_regex
        ).to_pylist()
        findings = [
            finding
            for finding, is_allowed in zip(candidates, allowed_mask)
            if not is_allowed
        ]
        return merge_spans(block.texts, self.patterns, findings)


def window_entropies(symbols: np.ndarray, window_size: int) -> np.ndarray:
    """Return the entropy in bits of each sliding window of ``window_size`` symbols.

    With counts c in a window of length w, the entropy is log w - sum(c log c) / w. Each step changes
    only the counts of the outgoing and incoming symbols, so the sum is maintained as a running
    total with two updates per step, regardless of window size.
    """
    num_symbols = len(symbols)
    order = np.argsort(symbols, kind="stable")
    sorted_keys = symbols[order].astype(np.int64) * (num_symbols + window_size) + order
    rank = np.arange(num_symbols)
    incoming_counts, outgoing_counts = np.empty((2, num_symbols), np.int64)
    incoming_counts[order] = (
        rank + 1 - np.searchsorted(sorted_keys, sorted_keys - window_size, side="right")
    )
    outgoing_counts[order] = (
        np.searchsorted(sorted_keys, sorted_keys + window_size) - rank
    )

    counts = np.arange(window_size + 1)
    terms = np.rint(
        counts * np.log2(np.maximum(counts, 1)) * _FIXED_POINT_SCALE
    ).astype(np.int64)
    increments = np.diff(terms, prepend=0)
    deltas = increments[incoming_counts]
    deltas[window_size:] -= increments[outgoing_counts[:-window_size]]
    return np.log2(window_size) - np.cumsum(deltas)[window_size - 1 :] / (
        _FIXED_POINT_SCALE * window_size
    )


def _find_high_entropy_runs(
    block: TextBlock, char_class: CharacterClass
) -> Iterator[tuple[int, Span]]:
    """Yield ``(row, span)`` for each ``char_class`` run where any window meets the entropy threshold."""
    runs = block.runs_of(lambda character: character in char_class.alphabet)
    candidate_indices = np.flatnonzero(runs.ends - runs.starts >= char_class.window)
    candidates = block.located(
        runs.starts[candidate_indices], runs.ends[candidate_indices]
    )
    lengths = candidates.ends - candidates.starts
    entropies = window_entropies(
        block.codes[concat_ranges(candidates.starts, lengths)], char_class.window
    )
    window_counts = lengths - char_class.window + 1
    is_high_entropy = (
        entropies[concat_ranges(offsets(lengths)[:-1], window_counts)]
        >= char_class.bits
    )
    text_indices = candidates.owners
    for run_idx in np.unique(owners(window_counts)[is_high_entropy]):
        start = int(candidates.starts[run_idx] - block.bounds[text_indices[run_idx]])
        yield int(text_indices[run_idx]), Span(
            "entropy", start, start + int(lengths[run_idx])
        )
