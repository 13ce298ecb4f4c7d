"""Span-level language identification.

A word's script determines its candidate languages. Candidates are scored with naive Bayes over
character n-grams, and Viterbi decoding finds the best label sequence with a penalty for each
language switch. Training aggregates counts over all texts without shuffling the text itself.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leasewatch.llm.arrays import (
    GOLDEN,
    combine_hashes,
    distinct,
    list_sums,
    offsets,
    concat_ranges,
    find_runs,
)
from leasewatch.llm.frames import clean_text, apply_text_udf, aggregate_table
from leasewatch.llm.text import TextBlock, Tokens
from leasewatch.llm.viterbi import viterbi_decode_sparse, to_fixed_point

UNDETERMINED = "und"

# The main Unicode ranges of each script. A mixed-script word is assigned the script listed last.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
}

# Script ID 0 is reserved for non-letters, and 1 for letters of unlisted scripts.
_NUM_SCRIPTS = len(SCRIPT_RANGES) + 2

# N-grams are hashed into a fixed-size table: half a megabyte to broadcast per language.
_SLOT_BITS = 17
_LONGEST_GRAM = 4
_MAX_LANGUAGES = 256
_EXCLUDED_SCORE = -1e4

_PREDICTION_TYPE = "struct<lang string, score double, spans array<struct<lang string, start bigint, end bigint>>>"


@dataclass(frozen=True)
class LanguageModel:
    """Holds log probabilities ``weights[slot, language]`` and the candidate mask ``writes[script, language]``.

    Each word's penalty against a candidate is capped at ``max_word_penalty``, so outweighing
    ``switch_penalty`` takes several words rather than a single name or loanword.
    """

    languages: tuple[str, ...]
    weights: Broadcast
    writes: np.ndarray
    switch_penalty: float = 12.0
    max_word_penalty: float = 8.0

    def identify(self, text: Column | str = "text") -> Column:
        """Return a struct of the text's primary ``lang``, a ``score`` from 0 to 1, and its ``spans``.

        The primary language covers the most letters, with ties broken alphabetically. The score is its
        fraction of the letters, each weighted by the probability of its span's label. Returns ``und``
        with score 0 if the text is null or has no letters, or if the model has no languages.
        """
        return apply_text_udf(self._identify, _PREDICTION_TYPE, text)

    def _identify(self, block: TextBlock) -> pa.StructArray | list:
        num_languages = len(self.languages)
        if not num_languages:
            return [(UNDETERMINED, 0.0, [])] * len(block)
        words, scripts = _words_with_letters(block)
        ngrams = _distinct_ngrams(block, words, block.hashes(words))
        emissions = self._word_scores(ngrams, scripts[ngrams.words])
        word_scores = emissions.take(ngrams.of_word, axis=0)
        default_labels = list_sums(word_scores, words.bounds).argmax(axis=1)
        transitions = to_fixed_point((np.eye(num_languages) - 1) * self.switch_penalty)
        labels = viterbi_decode_sparse(
            default_labels,
            ngrams.of_word,
            to_fixed_point(emissions),
            transitions,
            words.bounds,
        )

        word_rows = words.owners
        span_starts, span_ends = find_runs(word_rows * num_languages + labels)
        span_rows = word_rows[span_starts]
        span_labels = labels[span_starts]
        bounds = np.append(span_starts, len(labels))
        span_scores = list_sums(word_scores, bounds).astype(float)
        odds = np.exp(span_scores - span_scores.max(axis=1, keepdims=True))
        confidence = odds[np.arange(len(span_labels)), span_labels] / odds.sum(axis=1)
        lengths = list_sums(words.ends - words.starts, bounds)
        letter_counts, weighted_counts = np.zeros((2, len(block), num_languages))
        np.add.at(letter_counts, (span_rows, span_labels), lengths)
        np.add.at(weighted_counts, (span_rows, span_labels), lengths * confidence)
        primary_labels = letter_counts.argmax(axis=1)
        score = weighted_counts[np.arange(len(block)), primary_labels] / np.maximum(
            letter_counts.sum(axis=1), 1
        )

        names = pa.array([*self.languages, UNDETERMINED])
        start, end = (
            np.stack([words.starts[span_starts], words.ends[span_ends - 1]])
            - block.bounds[span_rows]
        )
        spans = pa.ListArray.from_arrays(
            np.searchsorted(span_starts, words.bounds).astype(np.int32),
            pa.StructArray.from_arrays(
                [names.take(span_labels), start, end], ["lang", "start", "end"]
            ),
        )
        lang = names.take(np.where(words.counts > 0, primary_labels, num_languages))
        return pa.StructArray.from_arrays(
            [lang, score, spans], ["lang", "score", "spans"]
        )

    def _word_scores(self, ngrams: "_Grams", scripts: np.ndarray) -> np.ndarray:
        """Score each language relative to the best candidate for each distinct word."""
        by_letter = self.weights.value.take(ngrams.slots[0], axis=0)
        for slots in ngrams.slots[1:]:
            by_letter += self.weights.value.take(slots, axis=0)
        by_language = list_sums(by_letter, ngrams.bounds).T.copy() / len(ngrams.slots)
        is_candidate = self.writes.T.take(scripts, axis=1)
        scores = np.where(is_candidate, by_language, -np.inf)
        relative_scores = np.maximum(
            scores - scores.max(axis=0), -self.max_word_penalty
        )
        return np.where(is_candidate, relative_scores, _EXCLUDED_SCORE).T.copy()


def fit_language_model(
    docs: DataFrame, min_script_share: float = 0.01
) -> LanguageModel:
    """Train on the ``text`` of every row with a non-null ``lang``, without deduplicating.

    A language is a candidate for scripts that make up at least ``min_script_share`` of its words. A
    script with no candidates falls back to all languages. Raises ``ValueError`` on over 256 languages.
    """
    labelled = docs.filter(F.col("lang").isNotNull()).select("lang", clean_text())
    names = labelled.select("lang").distinct().orderBy("lang").limit(_MAX_LANGUAGES + 1)
    languages = tuple(name for (name,) in names.collect())
    if len(languages) > _MAX_LANGUAGES:
        raise ValueError(f"A model holds at most {_MAX_LANGUAGES} languages.")

    def add_counts(table: np.ndarray, batch: pa.RecordBatch, block: TextBlock) -> None:
        words, scripts = _words_with_letters(block)
        language_ids = (
            pc.index_in(batch["lang"], pa.array(languages)).to_numpy().astype(np.int64)
        )
        base_offsets = np.repeat(language_ids * table.shape[1], words.counts)
        np.add.at(table.ravel(), base_offsets + scripts, 1)
        ngrams = _distinct_ngrams(
            block, words, combine_hashes(block.hashes(words), base_offsets)
        )
        lengths = np.diff(ngrams.bounds)
        base_offsets = np.repeat(base_offsets[ngrams.words] + _NUM_SCRIPTS, lengths)
        frequencies = np.repeat(np.bincount(ngrams.of_word), lengths)
        for slots in ngrams.slots:
            np.add.at(table.ravel(), base_offsets + slots, frequencies)

    table = aggregate_table(
        labelled, (len(languages), _NUM_SCRIPTS + (1 << _SLOT_BITS)), add_counts
    )
    script_counts = table[:, :_NUM_SCRIPTS]
    ngram_counts = table[:, _NUM_SCRIPTS:]
    candidate_mask = (_normalise_counts(script_counts) >= min_script_share).T
    candidate_mask[~candidate_mask.any(axis=1)] = True
    # A shared probability floor keeps unseen n-grams from favouring languages with little training data.
    weights = np.log(
        _normalise_counts(ngram_counts) + 0.01 / (1 << _SLOT_BITS)
    ).T.astype(np.float32, "C")
    return LanguageModel(
        languages, docs.sparkSession.sparkContext.broadcast(weights), candidate_mask
    )


class _Grams(NamedTuple):
    """Hashed n-grams of one word per distinct key. ``bounds`` splits ``slots[length - 1]`` by word."""

    words: np.ndarray
    of_word: np.ndarray
    slots: np.ndarray
    bounds: np.ndarray


def _distinct_ngrams(block: TextBlock, words: Tokens, keys: np.ndarray) -> _Grams:
    """Hash the left-padded n-grams ending at each letter and at the end of each distinct word."""
    unique_indices, inverse = distinct(keys)
    lengths = words.ends[unique_indices] - words.starts[unique_indices] + 1
    bounds = offsets(lengths)
    letters = block.folded().take(concat_ranges(words.starts[unique_indices], lengths))
    letters[bounds[1:] - 1] = ord(" ")
    hashes = np.zeros_like(letters)
    slots = np.empty((_LONGEST_GRAM, len(letters)), np.int64)
    for length in range(_LONGEST_GRAM):
        hashes = np.roll(hashes, 1)
        hashes[bounds[:-1]] = length * GOLDEN % (1 << 64)
        hashes += letters
        hashes *= GOLDEN
        slots[length] = hashes >> (64 - _SLOT_BITS)
    return _Grams(unique_indices, inverse, slots, bounds)


def _words_with_letters(block: TextBlock) -> tuple[Tokens, np.ndarray]:
    """Return the words that contain at least one letter, and their script IDs."""
    words = block.words()
    scripts = np.maximum.reduceat(block.per_character(_get_script), words.starts)
    indices = np.flatnonzero(scripts)
    return block.located(words.starts[indices], words.ends[indices]), scripts[indices]


def _get_script(character: str) -> int:
    if not character.isalpha():
        return 0
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), start=2):
        if any(first <= ord(character) <= last for first, last in ranges):
            return script_id
    return 1


def _normalise_counts(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
