"""Utilities for matching, reporting and redacting labelled text spans."""

import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leasewatch.llm.frames import apply_text_udf
from leasewatch.llm.text import TextBlock

SPANS_TYPE = "array<struct<kind string, start int, end int, by_pattern boolean>>"


class Span(NamedTuple):
    """A labelled half-open text range ``[start, end)``, measured in code points."""

    kind: str
    start: int
    end: int
    by_pattern: bool = False


class Pattern(NamedTuple):
    """Rule that finds the leftmost non-overlapping matches of ``regex`` that pass ``accept``.

    ``skip`` matches a run where a failed match at the first character rules out a match starting
    anywhere else in it. Skipping these runs keeps the search linear even when they are long.
    """

    kind: str
    regex: str
    accept: Callable[[re.Match], bool] = bool
    skip: str | None = None

    def find(self, text: str) -> Iterator[Span]:
        search_regex = (
            f"{self.regex}|(?P<skipped>{self.skip})" if self.skip else self.regex
        )
        for match in re.finditer(search_regex, text, re.ASCII):
            if match.lastgroup != "skipped" and self.accept(match):
                yield Span(self.kind, *match.span(), by_pattern=True)


class SpanFinder(ABC):
    """Base class for span detectors. Texts are processed independently, so no shuffle is needed."""

    @abstractmethod
    def spans(self, block: TextBlock) -> list[list[Span]]:
        """Return the spans in each text, sorted by start offset. Spans may overlap."""

    def scan(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``spans`` for each row, including duplicates. Null text has no spans."""
        return docs.select(
            "doc_id", apply_text_udf(self.spans, SPANS_TYPE, "text").alias("spans")
        )

    def redacted(self, text: Column | str, mask: str = "[REDACTED]") -> Column:
        """Replace every span with ``mask``. Nulls and texts without spans are left unchanged."""

        def redact_block(block: TextBlock) -> list[str | None]:
            texts_with_spans = zip(block.texts, self.spans(block))
            return [
                mask_spans(text, spans, mask) if spans else None
                for text, spans in texts_with_spans
            ]

        return F.coalesce(apply_text_udf(redact_block, "string", text), text)


def find_pattern_spans(
    texts: list[str], patterns: Sequence[Pattern]
) -> list[list[Span]]:
    """Return the pattern spans in each text. A fast RE2 prefilter skips texts with no match."""
    text_array = pa.array(texts, pa.large_string())
    spans_by_text = [[] for _ in texts]
    for pattern in patterns:
        for row in np.flatnonzero(pc.match_substring_regex(text_array, pattern.regex)):
            spans_by_text[row].extend(pattern.find(texts[row]))
    return spans_by_text


def merge_spans(
    texts: list[str],
    patterns: Sequence[Pattern],
    extra_spans: Iterable[tuple[int, Span]],
) -> list[list[Span]]:
    """Combine each text's pattern spans with ``extra_spans``, sorted by start, then pattern order.

    If an extra span duplicates a pattern span, only the pattern span is kept.
    """
    spans_by_text = [
        {span[:3]: span for span in spans}
        for spans in find_pattern_spans(texts, patterns)
    ]
    for row, span in extra_spans:
        spans_by_text[row].setdefault(span[:3], span)
    kind_rank = {pattern.kind: i for i, pattern in enumerate(patterns)}
    return [
        sorted(
            spans.values(),
            key=lambda span: (
                span.start,
                kind_rank.get(span.kind, len(kind_rank)),
                span,
            ),
        )
        for spans in spans_by_text
    ]


def mask_spans(text: str, spans: Iterable[Span], mask: str) -> str:
    """Replace each group of overlapping spans with one ``mask``. Spans must be sorted by start."""
    kept_segments, position = [], 0
    for span in spans:
        if span.start >= position:
            kept_segments.append(text[position : span.start])
        position = max(position, span.end)
    return mask.join([*kept_segments, text[position:]])


def build_span_report(
    scan_results: DataFrame, patterns: Sequence[Pattern]
) -> DataFrame:
    """Flatten ``(doc_id, spans)`` for an audit log.

    Returns pattern span counts by kind, a digest of the pattern spans (``base_sha256``), all spans
    as comma-separated ``kind:start:end`` entries, and the count of non-pattern spans (``n_added``).
    """
    pattern_spans = F.filter("spans", lambda span: span.by_pattern)
    return scan_results.select(
        "doc_id",
        *(
            _count_spans(pattern_spans, pattern.kind).alias(f"n_{pattern.kind}")
            for pattern in patterns
        ),
        F.sha2(_format_spans(pattern_spans), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size(pattern_spans)).cast("bigint").alias("n_added"),
    )


def _count_spans(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda span: span.kind == kind)).cast("bigint")


def _format_spans(spans: Column) -> Column:
    entries = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(entries, ",")
