"""Split texts into anchored pieces and find duplicate windows among them.

A window is a substring of the requested length, and its anchor (minimizer) is the k-gram within it
that has the smallest hash. A piece is a run of consecutive windows that share an anchor.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from leasewatch.llm import arrays
from leasewatch.llm.arrays import (
    GOLDEN,
    mix_hash,
    find_nonzero_runs,
    offsets,
    owners,
    concat_ranges,
    find_runs,
)
from leasewatch.llm.suffix_array import SYMBOL_BYTES, substring_classes
from leasewatch.llm.text import iter_block_slices

DOC_KEY_TYPE = "struct<doc_id bigint, version bigint>"
PIECES_SCHEMA = f"doc {DOC_KEY_TYPE}, anchor bigint, digest bigint, start int, size int, lead int, times int"
PACKETS_SCHEMA = "anchor bigint, part bigint, windows binary"
REPEATED_SCHEMA = "anchor bigint, digest bigint, first bigint, last bigint"

_BLOCK_BYTES = 1 << 16

# Sentinel digest for windows in a packet that are already known duplicates within their own shard.
_RESOLVED = 0


def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[rows]
        for batch in batches
        for rows in iter_block_slices(batch["data"], _BLOCK_BYTES)
    )


def extract_pieces(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield metadata for each text's pieces. ``lead`` is the anchor's byte offset in the piece.

    Consecutive identical pieces in periodic text collapse into one row, counted in ``times``.
    """
    for batch in split_batches(batches):
        texts = batch["data"].to_pylist()
        data = b"".join(texts)
        bounds = offsets(list(map(len, texts)))
        hashes, anchor_positions = _find_anchors(data, length)
        for start, end in zip(bounds, bounds[1:]):
            anchor_positions[max(start, end - length + 1) : end] = -1
        starts, ends = find_nonzero_runs(anchor_positions + 1)
        sizes = ends - starts + length - 1
        row_idx = np.searchsorted(bounds, starts, side="right") - 1
        digests = _compute_digests(data, starts, starts + sizes)
        pieces = pa.record_batch(
            {
                "doc": batch["doc"].take(row_idx),
                "anchor": mix_hash(hashes[anchor_positions[starts]]).view(np.int64),
                "digest": digests,
                "start": (starts - bounds[row_idx]).astype(np.int32),
                "size": sizes.astype(np.int32),
                "lead": (anchor_positions[starts] - starts).astype(np.int32),
            }
        )
        run_starts, ends = find_runs(arrays.combine_hashes(digests, row_idx))
        yield pieces.take(run_starts).append_column(
            "times", pa.array(ends - run_starts, pa.int32())
        )


def search_shard(shard: pa.Table, length: int) -> pa.Table:
    """Return packets of windows, each encoded as (anchor, piece digest, offset, window digest).

    One packet holds the first and last duplicate window of every piece. The others hold the
    distinct windows of split anchors, keyed so that identical windows land in the same group.
    """
    anchors, digests, copies, sizes, leads, parts = (
        shard[name].to_numpy()
        for name in ("anchor", "digest", "copies", "size", "lead", "parts")
    )
    # Align every anchor to a symbol boundary so that identical windows split into the same symbols.
    left_pad = -leads % SYMBOL_BYTES
    right_pad = (leads - sizes) % SYMBOL_BYTES
    padded = zip(left_pad.tolist(), shard["data"].to_pylist(), right_pad.tolist())
    data = b"".join(bytes(left) + piece + bytes(right) for left, piece, right in padded)
    piece_idx = owners(sizes - length + 1)
    offset = concat_ranges(0, sizes - length + 1)
    starts = (offsets(left_pad + sizes + right_pad)[:-1] + left_pad)[piece_idx] + offset
    _, class_ids = np.unique(
        substring_classes(data, starts, length), return_inverse=True
    )

    def encode_packet(windows: np.ndarray, window_digests: np.ndarray | int) -> bytes:
        fields = (
            anchors[piece_idx[windows]],
            digests[piece_idx[windows]],
            offset[windows],
            window_digests,
        )
        return arrays.compress_ints(np.stack(np.broadcast_arrays(*fields)))

    duplicates = np.flatnonzero(
        np.bincount(class_ids, copies[piece_idx])[class_ids] > 1
    )
    run_starts, run_ends = find_runs(piece_idx[duplicates])
    endpoints = duplicates[np.column_stack([run_starts, run_ends - 1]).ravel()]
    packets = [(0, shard["shard"][0].as_py(), encode_packet(endpoints, _RESOLVED))]

    split_idx = np.flatnonzero(parts[piece_idx] > 1)
    split_idx = np.sort(split_idx[arrays.distinct(class_ids[split_idx])[0]])
    split_digests = _compute_digests(
        data, starts[split_idx], starts[split_idx] + length
    )
    anchor = anchors[piece_idx[split_idx]]
    part = split_digests % parts[piece_idx[split_idx]]
    order = np.lexsort((part, anchor))
    for start, end in zip(*find_runs(arrays.combine_hashes(anchor, part)[order])):
        group = order[start:end]
        packets.append(
            (
                anchor[group[0]],
                part[group[0]],
                encode_packet(split_idx[group], split_digests[group]),
            )
        )
    return pa.table(list(map(list, zip(*packets))), ["anchor", "part", "windows"])


def repeated_windows(packets: pa.Table) -> pa.Table:
    """Return each piece's first and last window that is duplicated within or across shards."""
    decoded = [
        arrays.decompress_ints(payload).reshape(4, -1)
        for payload in packets["windows"].to_pylist()
    ]
    *windows, window_digests = np.hstack(decoded)
    _, class_ids, shard_counts = np.unique(
        window_digests, return_inverse=True, return_counts=True
    )
    windows = pa.table(windows, ["anchor", "digest", "offset"])
    by_piece = windows.filter(
        (window_digests == _RESOLVED) | (shard_counts[class_ids] > 1)
    ).group_by(["anchor", "digest"], use_threads=False)
    endpoints = by_piece.aggregate([("offset", "min"), ("offset", "max")])
    return endpoints.rename_columns({"offset_min": "first", "offset_max": "last"})


def _compute_digests(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    digests = [
        xxh3_64_intdigest(data[a:b]) for a, b in zip(starts.tolist(), ends.tolist())
    ]
    return np.array(digests, np.uint64).view(np.int64)


def _find_anchors(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the k-gram hash at each byte and the position of each window's leftmost minimizer.

    K-grams span up to a third of a window. Both hashes and minima are computed by doubling.
    """
    padded = data + bytes(length)
    hashes = mix_hash(np.ndarray(len(padded) - 7, "<u8", padded, strides=1).copy())
    gram_size = 8
    while 6 * gram_size <= length:
        hashes = (hashes ^ hashes >> 32)[:-gram_size] * GOLDEN + hashes[gram_size:]
        gram_size *= 2
    minima = hashes & 0xFFFFFFFF00000000 | np.arange(len(hashes), dtype=np.uint64)
    span, grams_per_window = 1, length - gram_size + 1
    while span < grams_per_window:
        step = min(span, grams_per_window - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return hashes, (minima[: len(data)] & 0xFFFFFFFF).view(np.int64)
