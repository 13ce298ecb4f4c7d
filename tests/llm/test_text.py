"""Test batched tokenization and hashing against per-text results."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from leasewatch.llm.arrays import compress_ints, decompress_ints
from leasewatch.llm.text import TextBlock, iter_block_slices, ngrams
from tests.llm.corpus import plain_words


@settings(deadline=None)
@given(st.lists(st.text("aAbéÉ1𠮷 \n.!", max_size=12), max_size=6))
def test_word_hashes_ignore_position_and_ngrams_respect_text_boundaries(texts):
    block = TextBlock(texts)
    actual = block.words()
    expected = list(map(plain_words, texts))
    assert actual.counts.tolist() == list(map(len, expected))

    all_words = sum(expected, [])
    hashes = block.hashes(actual)
    word_blocks = [TextBlock([word]) for word in all_words]
    assert hashes.tolist() == [
        word_block.hashes(word_block.words())[0] for word_block in word_blocks
    ]
    assert len(set(hashes)) == len(set(all_words))

    trigrams = [
        trigram for words in expected for trigram in zip(words, words[1:], words[2:])
    ]
    trigram_hashes, _ = ngrams(hashes, actual, 3)
    assert (len(trigram_hashes), len(set(trigram_hashes))) == (
        len(trigrams),
        len(set(trigrams)),
    )


def test_blocks_cover_every_row_once():
    texts = pa.array(["", "x" * 5000, "y", *["z" * 300] * 20])
    assert [
        row
        for block_slice in iter_block_slices(texts, 2000)
        for row in range(23)[block_slice]
    ] == list(range(23))
    assert not list(iter_block_slices(texts[:0], 2000))


@settings(deadline=None)
@given(st.lists(st.integers(-(2**63), 2**63 - 1)))
def test_integer_compression_round_trips(values):
    assert decompress_ints(compress_ints(np.array(values, np.int64))).tolist() == values
