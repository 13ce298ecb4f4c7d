"""Test token IDs against the reference tokenizer, and the packing heuristic and its efficiency."""

import os
from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from leasewatch.llm import packing
from leasewatch.llm.token_ids import ID_TYPE, Encoder
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, make_text
from tests.support.compare import assert_same_rows, collect_rows


def read_tokenizer_definition(filename=packing.TOKENIZER_FILE):
    return Path(os.environ["TOKENIZER_DIR"], filename).read_text("utf-8")


def encode_to_bytes(tokenizer, text):
    return np.array(
        tokenizer.encode(text or "", add_special_tokens=False).ids, ID_TYPE
    ).tobytes()


@pytest.mark.parametrize(
    ("name", "by_word"), [(packing.TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_reference_tokenizer(name, by_word, monkeypatch):
    monkeypatch.setattr("leasewatch.llm.token_ids._CACHED_WORDS", 100)
    fragments = [
        *"aJÉßİΣ7.,'!<=東🙂   \n\x1c\xa0\u030c\u0338",
        "'S",
        "Cat",
        "<|endoftext|>",
        "<|END",
    ]
    rng = Random(0)
    encoder = Encoder(read_tokenizer_definition(name))
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    assert encoder.by_word == by_word
    for _ in range(2):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(1500)
        ]
        expected = [encode_to_bytes(tokenizer, text) for text in texts[1:]]
        assert encoder.encode(pa.array(texts)[1:]) == expected


def test_each_placement_minimizes_sum_of_squares():
    def sum_of_squares(gaps, sequence_id, length):
        new_gaps = [gap - length * (i == sequence_id) for i, gap in enumerate(gaps)]
        return sum(count**2 for gap, count in Counter(new_gaps).items() if gap)

    lengths = sorted(Random(0).choices(range(1, 21), k=300), reverse=True)
    gaps = []
    for length, sequence_id, offset in zip(
        lengths, *packing.pack_sum_of_squares(lengths, 20)
    ):
        candidate_costs = [
            sum_of_squares(gaps, n, length)
            for n, gap in enumerate(gaps)
            if gap >= length
        ]
        if candidate_costs:
            assert sum_of_squares(gaps, sequence_id, length) == min(candidate_costs)
        else:
            gaps.append(20)
        assert offset == 20 - gaps[sequence_id]
        gaps[sequence_id] -= length
    assert min(gaps) >= 0
    with pytest.raises(ValueError, match="fits no sequence"):
        packing.pack_sum_of_squares([21], 20)


def test_documents_round_trip_through_densely_packed_sequences(spark):
    rng = Random(0)
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    rows = [(doc_id, make_text(doc_id, rng.randint(1, 50))) for doc_id in range(600)]
    rows += [(700, "a " * 127), (701, "a " * 128), *EDGE_CASE_ROWS]
    pieces_df = packing.tokenize_into_pieces(
        make_documents_df(spark, rows), capacity=128
    )
    packed_df = packing.pack_pieces(pieces_df, capacity=128, pieces_per_lot=900)

    expected = []
    for doc_id, text in rows:
        ids = encode_to_bytes(tokenizer, text) + bytes(4)
        chunks = [ids[start : start + 512] for start in range(0, len(ids), 512)]
        expected += [
            (doc_id, n, 128 * n, len(chunk) // 4, chunk)
            for n, chunk in enumerate(chunks)
        ]
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)

    sequences = defaultdict(bytes)
    for sequence_id, offset, ids in sorted(
        collect_rows(packed_df.select("sequence_id", "offset", "ids"))
    ):
        assert 4 * offset == len(sequences[sequence_id])
        sequences[sequence_id] += ids
    sizes = list(map(len, sequences.values()))
    assert max(sizes) == 512 and len(sizes) < 1.01 * sum(sizes) / 512
    expected_sequences = [
        (sequence_id, len(ids) // 4, ids) for sequence_id, ids in sequences.items()
    ]
    assert_same_rows(packing.build_training_sequences(packed_df), expected_sequences)
