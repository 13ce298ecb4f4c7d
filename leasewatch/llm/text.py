"""Vectorised tokenization and hashing of texts stored as arrays of code points."""

import unicodedata
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from leasewatch.llm.arrays import GOLDEN, mix_hash, find_nonzero_runs, offsets, owners

BLOCK_BYTES = 1 << 18

# Per-row overhead added to the text size, so the byte limit also caps the rows per block.
_ROW_BYTES = 256

_SPACE, _PUNCTUATION, _WORD = range(3)


class Tokens(NamedTuple):
    """Token spans in a block. Text ``i`` has the tokens from ``bounds[i]`` to ``bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        return owners(self.counts)


class TextBlock:
    """A batch of newline-terminated texts concatenated into one code point array, ``codes``."""

    def __init__(self, texts: list[str]):
        self.texts = texts
        self.bounds = offsets([len(text) + 1 for text in texts])
        encoded = "\n".join([*texts, ""]).encode("utf-32-le")
        self.codes = np.frombuffer(encoded, np.uint32).astype(np.intp)
        self._alphabet = np.flatnonzero(np.bincount(self.codes)).tolist()

    def __len__(self) -> int:
        return len(self.texts)

    def per_character(
        self, func: Callable[[str], int], dtype: type = np.uint8
    ) -> np.ndarray:
        """Map ``func`` over the block's characters, calling it once per distinct character."""
        lookup = np.zeros(max(self._alphabet, default=0) + 1, dtype)
        lookup[self._alphabet] = [func(chr(code)) for code in self._alphabet]
        return lookup.take(self.codes)

    def words(self) -> Tokens:
        """Return the word spans: runs of letters, digits and combining marks."""
        return self.runs_of(lambda character: _classify_character(character) == _WORD)

    def tokens(self) -> Tokens:
        """Return the spans of words and punctuation runs."""
        return self.runs_of(_classify_character)

    def runs_of(self, classify: Callable[[str], int]) -> Tokens:
        """Return runs of characters with the same nonzero class. Newlines must map to zero."""
        return self.located(*find_nonzero_runs(self.per_character(classify)))

    def located(self, starts: np.ndarray, ends: np.ndarray) -> Tokens:
        """Build ``Tokens`` from spans in ascending order, assigning each span to its text."""
        return Tokens(starts, ends, np.searchsorted(starts, self.bounds))

    def folded(self) -> np.ndarray:
        """Return the lowercased code points, preserving positions."""
        return self.per_character(
            lambda character: ord(character.lower()[0]), np.uint64
        )

    def hashes(self, tokens: Tokens) -> np.ndarray:
        """Compute a case-insensitive 64-bit polynomial hash of each token using prefix sums."""
        size = len(self.codes)
        powers = np.cumprod(np.broadcast_to(np.uint64(GOLDEN), size))
        terms = self.folded()
        terms *= powers
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(terms, out=sums[1:])
        aligned_hashes = (sums[tokens.ends] - sums[tokens.starts]) * powers[
            size - 1 - tokens.starts
        ]
        return mix_hash(aligned_hashes * pow(GOLDEN, -size, 1 << 64) + 1)


def ngrams(hashes: np.ndarray, tokens: Tokens, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and first token index of every n-gram that lies within a single text."""
    count = max(len(hashes) - n + 1, 0)
    ngram_hashes = hashes[:count].copy()
    for shift in range(1, n):
        ngram_hashes *= GOLDEN
        ngram_hashes += hashes[shift : shift + count]
    text_indices = tokens.owners
    starts = np.flatnonzero(text_indices[:count] == text_indices[n - 1 :])
    return mix_hash(ngram_hashes[starts]), starts


def iter_blocks(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[slice, TextBlock]]:
    """Split non-null texts into CPU-cache-sized blocks, yielding ``(row_slice, block)`` pairs."""
    for row_slice in iter_block_slices(texts, BLOCK_BYTES):
        yield row_slice, TextBlock(texts[row_slice].to_pylist())


def iter_block_slices(
    texts: pa.Array | pa.ChunkedArray, target_bytes: int
) -> Iterator[slice]:
    """Iterate over consecutive row slices of about ``target_bytes`` each."""
    block_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy() + _ROW_BYTES, dtype=np.int64)
        // target_bytes
    )
    starts = np.unique(block_ids, return_index=True)[1].tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def _classify_character(character: str) -> int:
    if unicodedata.category(character)[0] in "LMN":
        return _WORD
    return _SPACE if character.isspace() else _PUNCTUATION
