"""Text encoding with a public tokenizer, cached so that cost scales with distinct words."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

ID_TYPE = np.dtype("<u4")

# Matches a word of Latin letters with optional trailing punctuation.
_PLAIN_WORD = "^(?P<stem>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<tail>[!-/:-@]*)$"
_PROBE_TEXT = "The Cat's hat,  it's RED!!\n\tÉté: 12.5% (naïve)... don't' stop "
_CACHED_WORDS, _LONGEST_CACHED = 1_000_000, 32
_WORDS_PER_CALL = 200


class Encoder:
    """Produces the same token IDs as the tokenizer's own ``encode`` without special tokens.

    A tokenizer that lowercases, drops whitespace and splits letters from punctuation encodes each
    word independently, so token IDs are stored per word in a bounded cache. Other tokenizers are
    detected with a probe text and fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[str, bytes] = {}
        probe = pa.array([_PROBE_TEXT])
        self.by_word = self._encode_words(probe) == self._encode_whole(probe)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the token IDs of each non-null text as little-endian unsigned 32-bit integers."""
        return self._encode_words(texts) if self.by_word else self._encode_whole(texts)

    def _encode_whole(self, texts: pa.Array) -> list[bytes]:
        encodings = (
            self._tokenizer.encode(t.as_py(), add_special_tokens=False) for t in texts
        )
        return [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]

    def _encode_words(self, texts: pa.Array) -> list[bytes]:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.values.dictionary_encode()
        matches = pc.extract_regex(words.dictionary, _PLAIN_WORD)
        stems = pc.coalesce(
            pc.ascii_lower(pc.struct_field(matches, "stem")), words.dictionary
        )
        punctuation = pc.struct_field(matches, "tail").fill_null("")
        ids = pc.binary_join_element_wise(
            self._look_up(stems), self._look_up(punctuation), b""
        )
        ids_by_text = pa.ListArray.from_arrays(
            word_lists.offsets, ids.take(words.indices)
        )
        return pc.binary_join(ids_by_text, b"").to_pylist()

    def _look_up(self, words: pa.Array) -> pa.Array:
        dict_encoded = words.dictionary_encode()
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self._known.get, distinct_words))
        cache_misses = [index for index, cached in enumerate(ids) if cached is None]
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            indices = cache_misses[start : start + _WORDS_PER_CALL]
            for index, encoded in zip(
                indices, self._encode_each([distinct_words[i] for i in indices])
            ):
                ids[index] = encoded
                if len(distinct_words[index]) <= _LONGEST_CACHED:
                    self._known[distinct_words[index]] = encoded
        # Evict the most recently added words first, since they tend to be the rarest.
        while len(self._known) > _CACHED_WORDS:
            self._known.popitem()
        return pa.array(ids, pa.binary()).take(dict_encoded.indices)

    def _encode_each(self, words: list[str]) -> list[bytes]:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, ID_TYPE).tobytes()
        token_offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        byte_offsets = (token_offsets * ID_TYPE.itemsize).tolist()
        return [ids[start:end] for start, end in zip(byte_offsets, byte_offsets[1:])]
