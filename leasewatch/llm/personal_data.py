"""Detect personal data (PII) with validated regex patterns and a conditional random field (CRF).

The patterns match fixed formats. The CRF labels tokens using their shapes, their neighbours' shapes
and a few cue words, adding names, street addresses and numbers in less regular formats.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from leasewatch.llm.arrays import GOLDEN, combine_hashes, distinct, find_nonzero_runs
from leasewatch.llm.crf import ChainModel, fit_crf
from leasewatch.llm.frames import bounded_sample, clean_text
from leasewatch.llm.spans import Pattern, Span, SpanFinder, merge_spans
from leasewatch.llm.text import TextBlock, Tokens


def _extract_digits(match: re.Match) -> str:
    return re.sub("[^0-9]", "", match[0])


def _is_ip_address(match: re.Match) -> bool:
    octets = [octet.lstrip("0").zfill(3) for octet in match[0].split(".")]
    return all(len(octet) == 3 and octet <= "255" for octet in octets)


def _is_card_number(match: re.Match) -> bool:
    """Return whether the match has a valid card number length and passes the Luhn check."""
    digits = _extract_digits(match)
    weighted = (int(digit) << (i % 2) for i, digit in enumerate(reversed(digits)))
    return (
        14 <= len(digits) <= 19
        and sum(value // 10 + value % 10 for value in weighted) % 10 == 0
    )


_EMAIL_LOCAL_PART = "[A-Za-z0-9._%+-]+"

PATTERNS = (
    Pattern(
        "email",
        _EMAIL_LOCAL_PART + r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        skip=_EMAIL_LOCAL_PART,
    ),
    Pattern("ip", r"[0-9]+(?:\.[0-9]+){3}", _is_ip_address, skip="[0-9]+"),
    Pattern("card", "[0-9](?:[ -]?[0-9])+", _is_card_number),
    Pattern(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(_extract_digits(match)) <= 15,
    ),
)

# Words the CRF uses as lexical features in addition to shape: titles, street types and field labels.
CUE_WORDS = (
    "mr mrs ms dr prof madame monsieur mme herr frau señor señora dear name "
    "street avenue road lane boulevard rue calle "
    "phone tel call fax mobile card ssn iban passport born birth at dot "
    "version order isbn page"
)

_SLOT_BITS = 15

# Each feature template combines the exact attributes or coarse shapes of tokens at these offsets.
_EXACT_TEMPLATES = ((0,), (-1,), (1,), (-2,), (2,), (-1, 0), (0, 1))
_SHAPE_TEMPLATES = ((), (0,), (-1, 0, 1))
_CONTEXT_RADIUS = 2

_LOWER, _UPPER, _DIGIT, _OTHER = 1, 2, 4, 8


@dataclass(frozen=True)
class PersonalDataTagger(SpanFinder):
    """PII tagger with BIO states: 0 is outside; for kind k, 2k + 1 is begin and 2k + 2 is inside."""

    kinds: tuple[str, ...]
    chain: ChainModel
    patterns: tuple[Pattern, ...] = PATTERNS

    def spans(self, block: TextBlock) -> list[list[Span]]:
        """Return the PII spans in each text. The CRF never removes or changes a pattern match."""
        return merge_spans(block.texts, self.patterns, self._tagged(block))

    def _tagged(self, block: TextBlock) -> Iterator[tuple[int, Span]]:
        tokens = block.tokens()
        states = self.chain.decode(*_extract_features(block, tokens), tokens.bounds)
        text_indices = tokens.owners
        span_ids = (np.cumsum(states & 1) + text_indices + 1) * (states > 0)
        for start_token, end_token in zip(*find_nonzero_runs(span_ids)):
            text_offset = block.bounds[text_indices[start_token]]
            start = int(tokens.starts[start_token] - text_offset)
            end = int(tokens.ends[end_token - 1] - text_offset)
            yield text_indices[start_token], Span(
                self.kinds[(states[start_token] - 1) // 2], start, end
            )


def fit_tagger(examples: DataFrame, max_examples: int = 5_000) -> PersonalDataTagger:
    """Train on up to ``max_examples`` short texts labelled with ``spans`` (kind, start, end).

    A null ``spans`` value means the text has no PII. Spans with a null field are ignored. If there
    are no labelled spans, the tagger returns only pattern matches.
    """
    rows = bounded_sample(
        examples.select(clean_text(), "spans"), max_examples, "text"
    ).collect()
    labelled_spans = [
        (row, Span(span.kind, span.start, span.end))
        for row, example in enumerate(rows)
        for span in example.spans or ()
        if span and None not in tuple(span)
    ]
    kinds = tuple(sorted({span.kind for _, span in labelled_spans}))
    block = TextBlock([example.text for example in rows])
    tokens = block.tokens()
    states = np.zeros(len(tokens.starts), np.int64)
    for row, span in labelled_spans:
        start, end = block.bounds[row] + np.clip(
            [span.start, span.end], 0, len(block.texts[row])
        )
        span_states = states[
            tokens.ends.searchsorted(start + 1) : tokens.starts.searchsorted(end)
        ]
        span_states[:] = 2 * kinds.index(span.kind) + 2
        span_states[:1] -= 1

    from_state, to_state = np.indices((2 * len(kinds) + 1,) * 2)
    transition_mask = (
        (to_state == 0)
        | (to_state % 2 == 1)
        | (from_state == to_state)
        | (from_state == to_state - 1)
    )
    features, context_ids = _extract_features(block, tokens)
    crf = fit_crf(
        features[:, context_ids],
        states,
        tokens.bounds,
        transition_mask,
        1 << _SLOT_BITS,
    )
    return PersonalDataTagger(kinds, crf.rounded())


def _extract_features(
    block: TextBlock, tokens: Tokens
) -> tuple[np.ndarray, np.ndarray]:
    """Return hashed feature indices per template and distinct context, and each token's context ID.

    Context windows are zero-padded at text boundaries.
    """
    positions = np.arange(len(tokens.starts)) + _CONTEXT_RADIUS * (tokens.owners + 1)
    shape_hashes, exact_hashes = np.zeros(
        (2, len(positions) + _CONTEXT_RADIUS * (len(block) + 1)), np.uint64
    )
    shape_hashes[positions], exact_hashes[positions] = _hash_token_attributes(
        block, tokens
    )

    def hash_template(
        attributes: np.ndarray, template: Sequence[int], indices: np.ndarray
    ) -> np.ndarray:
        hashes = np.zeros(len(indices), np.uint64)
        for offset in template:
            hashes += attributes.take(indices + offset)
            hashes *= GOLDEN
        return hashes

    unique_indices, context_ids = distinct(
        hash_template(
            exact_hashes, range(-_CONTEXT_RADIUS, _CONTEXT_RADIUS + 1), positions
        )
    )
    features = [
        hash_template(exact_hashes, template, positions[unique_indices])
        for template in _EXACT_TEMPLATES
    ]
    features += [
        hash_template(shape_hashes, template, positions[unique_indices])
        for template in _SHAPE_TEMPLATES
    ]
    feature_indices = combine_hashes(
        np.stack(features), np.arange(len(features))[:, None]
    ) >> (64 - _SLOT_BITS)
    return feature_indices.view(np.int64), context_ids


def _hash_token_attributes(
    block: TextBlock, tokens: Tokens
) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of each token's coarse shape and exact attributes.

    The shape encodes the character classes present, the class of the first character, and whether
    the token is directly adjacent to the previous one. The exact attributes add the length of a
    number, the first punctuation mark or the cue word.
    """
    char_classes = block.per_character(_character_class)
    class_mask = np.bitwise_or.reduceat(char_classes, tokens.starts).astype(np.int64)
    is_adjacent = tokens.starts == np.roll(tokens.ends, 1)
    shape_hashes = combine_hashes(
        class_mask << 1 | is_adjacent, char_classes[tokens.starts]
    )

    lengths = tokens.ends - tokens.starts
    detail = np.minimum(lengths, np.where(class_mask & _DIGIT, 24, 2))
    detail = np.where(class_mask == _OTHER, block.codes[tokens.starts], detail).view(
        np.uint64
    )
    cue_block = TextBlock([CUE_WORDS])
    token_hashes = block.hashes(tokens)
    is_cue = np.isin(token_hashes, cue_block.hashes(cue_block.words()))
    return shape_hashes, combine_hashes(
        shape_hashes, np.where(is_cue, token_hashes, detail)
    )


def _character_class(character: str) -> int:
    if character.isalpha():
        return _UPPER if character.isupper() else _LOWER
    return _DIGIT if character.isdigit() else 0 if character.isspace() else _OTHER
