"""Pack tokenized documents into training sequences using sum-of-squares bin packing.

See Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (2006). The algorithm balances
the number of open sequences across remaining capacities, so a later piece is likely to find a gap
that it fills exactly.
"""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leasewatch.llm.frames import clean_text, cast_to_bigint, materialize
from leasewatch.llm.text import iter_block_slices
from leasewatch.llm.token_ids import ID_TYPE, Encoder
from leasewatch.operators.partitioning import hash_repartition

SEQUENCE_LENGTH = 2048
TOKENIZER_FILE = "word_bpe_49k.json"

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_LONGEST_FIRST = [
    ("length", "descending"),
    ("doc_id", "ascending"),
    ("piece", "ascending"),
]
_BYTES_PER_CALL = 4 << 20


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_LENGTH,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each row, append ``eos_token_id`` and split into pieces of up to ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian unsigned 32-bit integers). Null or empty text produces one piece
    containing only ``eos_token_id``. Duplicate rows and rows with a null ID are processed normally.

    The tokenizer file is read on the driver, from ``$TOKENIZER_DIR`` by default.
    """
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": path.read_text("utf-8")}
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(_PIECES_SCHEMA))
    eos_bytes = np.array([eos_token_id], ID_TYPE).tobytes()

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
        worker_cache = tokenizer_broadcast.value
        if "encoder" not in worker_cache:
            worker_cache["encoder"] = Encoder(worker_cache["definition"])
        for batch in batches:
            for row_slice in iter_block_slices(batch["text"], _BYTES_PER_CALL):
                encoded = worker_cache["encoder"].encode(batch["text"][row_slice])
                pieces = [
                    (doc_id, *piece)
                    for doc_id, ids in zip(
                        batch["doc_id"][row_slice].to_pylist(), encoded
                    )
                    for piece in _split_token_ids(ids + eos_bytes, capacity)
                ]
                yield pa.record_batch(list(zip(*pieces)), schema=arrow_schema)

    return docs.select(cast_to_bigint(), clean_text()).mapInArrow(
        tokenize_batches, _PIECES_SCHEMA
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, pieces_per_lot: int = 20_000
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, filling sequences contiguously from 0.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` between 1 and ``capacity``; other
    columns pass through. Pieces are hashed into buckets of about ``pieces_per_lot`` rows. Buckets
    are packed independently, so each may add about one sequence compared with a global packing.
    """
    # A materialized surrogate ID distinguishes duplicate rows and is stable across retries.
    indexed = pieces.drop("sequence_id", "offset")
    indexed = materialize(
        indexed.withColumn("sequence_id", F.monotonically_increasing_id()), "pieces"
    )
    num_buckets = max(1, -(-indexed.count() // pieces_per_lot))

    def pack_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by(_LONGEST_FIRST)
        sequence_indices, offsets = pack_sum_of_squares(
            bucket["length"].to_pylist(), capacity
        )
        sequence_ids = pa.array(
            sequence_indices * num_buckets + bucket["sequence_id"].to_numpy()
        )
        bucket = bucket.drop_columns("sequence_id").append_column(
            "sequence_id", sequence_ids
        )
        return bucket.append_column("offset", pa.array(offsets))

    # Before packing, sequence_id holds the bucket ID, which is also the ID of its first sequence.
    bucketed = indexed.withColumn(
        "sequence_id", F.pmod(F.xxhash64("sequence_id"), F.lit(num_buckets))
    )
    schema = bucketed.withColumn("offset", F.col("sequence_id")).schema
    return (
        hash_repartition(bucketed, "sequence_id")
        .groupBy("sequence_id")
        .applyInArrow(pack_bucket, schema)
    )


def build_training_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its total ``length`` and concatenated ``ids``."""
    concatenated_ids = F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)")
    return packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), concatenated_ids.alias("ids")
    )


def pack_sum_of_squares(
    lengths: list[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in input order and return the sequence index and offset of each.

    Let n(g) be the number of open sequences with remaining capacity g. Each piece is placed to
    minimize the sum of n(g) squared, with ties broken by best fit. A new sequence is opened only
    when the piece fits in no existing one: the whole bucket is known up front and sorted by
    descending length, so no sequences need to be reserved for later pieces.
    """
    open_counts = np.zeros(capacity + 1, np.int64)
    open_sequences = [[] for _ in open_counts]
    sequence_indices, offsets = np.empty((2, len(lengths)), np.int64)
    num_sequences = 0
    for piece_idx, length in enumerate(lengths):
        if not 0 < length <= capacity:
            raise ValueError(
                f"A piece of {length} tokens fits no sequence of {capacity}."
            )
        residual_gaps = np.flatnonzero(open_counts[length:] > 0)
        if len(residual_gaps):
            cost_increase = (2 * open_counts[residual_gaps] + 1) * (residual_gaps > 0)
            gap = (
                residual_gaps[
                    np.argmin(cost_increase - 2 * open_counts[residual_gaps + length])
                ]
                + length
            )
            sequence_idx = open_sequences[gap].pop()
            open_counts[gap] -= 1
        else:
            gap = capacity
            sequence_idx = num_sequences
            num_sequences = num_sequences + 1
        sequence_indices[piece_idx], offsets[piece_idx] = sequence_idx, capacity - gap
        if gap > length:
            open_sequences[gap - length].append(sequence_idx)
            open_counts[gap - length] += 1
    return sequence_indices, offsets


def _split_token_ids(
    ids: bytes, capacity: int
) -> Iterator[tuple[int, int, int, bytes]]:
    bytes_per_piece = capacity * ID_TYPE.itemsize
    for piece_idx, byte_offset in enumerate(range(0, len(ids), bytes_per_piece)):
        piece_bytes = ids[byte_offset : byte_offset + bytes_per_piece]
        yield piece_idx, piece_idx * capacity, len(
            piece_bytes
        ) // ID_TYPE.itemsize, piece_bytes
