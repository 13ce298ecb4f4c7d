"""Aggregate per-key counts across the corpus and return the totals to each sender.

A sender emits its distinct keys and their counts as compressed packets, one per key range. The
range's owner sums the counts and responds in each packet's key order, so responses omit the keys.
Each key is sent once per sender regardless of its frequency, at a fraction of the size of a row.

With many senders, an all-to-all exchange would produce nearly empty packets. Packets are then
routed through relays, which merge the requests and split the responses.
"""

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from leasewatch.llm.arrays import offsets, compress_ints, find_runs, decompress_ints
from leasewatch.operators.partitioning import hash_repartition

PACKETS_SCHEMA = (
    "topic bigint, sender bigint, receiver bigint, keys binary, counts binary"
)
_RESPONSES_SCHEMA = "topic bigint, sender bigint, receiver bigint, counts binary"


@dataclass(frozen=True)
class KeyCountAggregator:
    """Sums ``columns`` counts per 64-bit key and topic across ``senders``, numbered from 0.

    No participant sends or receives more than ``max_packets`` packets per topic.
    """

    senders: int
    columns: int
    max_packets: int

    @property
    def hops(self) -> int:
        return next(
            hops
            for hops in count(1)
            if max(self.max_packets, 2) ** hops >= self.senders
        )

    def packets(
        self, topic: int, sender: int, keys: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        """Build packets from distinct, ascending ``keys`` and their ``counts[column, key]``."""
        return self._packets(topic, sender, keys, counts, self.hops - 1)

    def totals(self, responses: pa.Table) -> np.ndarray:
        """Decode a sender's responses for one topic into totals shaped like the counts it sent."""
        return self._joined_counts(responses.sort_by("receiver"))

    def pass_on(self, received: pa.Table, hops_left: int) -> pa.Table:
        """Aggregate the packets a relay received into packets for the next hop."""
        keys, counts, _ = self._merged(received)
        topic, relay = (received[name][0].as_py() for name in ("topic", "receiver"))
        return self._packets(topic, relay, keys, counts, hops_left - 1)

    def reply(self, received: pa.Table, responses: pa.Table | None) -> pa.Table:
        """Respond to each packet. Owners use the summed counts; relays use the next hop's ``responses``."""
        _, counts, packet_indices = self._merged(received)
        totals = counts if responses is None else self.totals(responses)
        payloads = pa.array(
            [compress_ints(totals.take(indices, axis=1)) for indices in packet_indices]
        )
        return received.drop_columns(["keys", "counts"]).append_column(
            "counts", payloads
        )

    def _packets(
        self,
        topic: int,
        sender: int,
        keys: np.ndarray,
        counts: np.ndarray,
        hops_left: int,
    ) -> pa.Table:
        """Build one hop's packets. Each hop replaces one digit of the sender ID with the key owner's."""
        base = int(np.ceil(self.senders ** (1 / self.hops)))
        owner = (keys >> 32) * base**self.hops >> 32
        stride = base**hops_left
        receiver = (
            sender
            + (owner.view(np.int64) // stride % base - sender // stride % base) * stride
        )
        rows = []
        for start, end in zip(*find_runs(receiver)):
            deltas = np.diff(keys[start:end], prepend=np.uint64(0))
            rows.append(
                (
                    topic,
                    sender,
                    receiver[start],
                    compress_ints(deltas),
                    compress_ints(counts[:, start:end]),
                )
            )
        types = [pa.int64()] * 3 + [pa.binary()] * 2
        fields = pa.struct(
            zip(["topic", "sender", "receiver", "keys", "counts"], types)
        )
        return pa.Table.from_struct_array(pa.array(rows, fields))

    def _merged(
        self, packets: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Return the distinct keys, their summed counts, and each packet's indices into those keys."""
        packet_keys = [
            np.cumsum(decompress_ints(deltas, np.uint64))
            for deltas in packets["keys"].to_pylist()
        ]
        keys, inverse = np.unique(np.concatenate(packet_keys), return_inverse=True)
        sums = [np.bincount(inverse, column) for column in self._joined_counts(packets)]
        packet_indices = np.split(inverse, offsets(list(map(len, packet_keys)))[1:-1])
        return keys, np.array(sums, np.int64), packet_indices

    def _joined_counts(self, rows: pa.Table) -> np.ndarray:
        parts = (
            decompress_ints(packed).reshape(self.columns, -1)
            for packed in rows["counts"].to_pylist()
        )
        return np.hstack([np.empty((self.columns, 0), np.int64), *parts])


def compute_responses(
    packets: DataFrame, aggregator: KeyCountAggregator, hops_done: int = 0
) -> DataFrame:
    """Return one response row per packet, to be delivered to its ``sender``."""
    by_receiver = _group_packets(packets, "receiver")
    hops_left = aggregator.hops - hops_done - 1
    if not hops_left:
        return by_receiver.applyInArrow(
            lambda received: aggregator.reply(received, None), _RESPONSES_SCHEMA
        )
    forwarded = by_receiver.applyInArrow(
        lambda received: aggregator.pass_on(received, hops_left), PACKETS_SCHEMA
    )
    responses_by_sender = _group_packets(
        compute_responses(forwarded, aggregator, hops_done + 1), "sender"
    )
    return by_receiver.cogroup(responses_by_sender).applyInArrow(
        lambda received, responses: aggregator.reply(received, responses),
        _RESPONSES_SCHEMA,
    )


def _group_packets(packets: DataFrame, endpoint_col: str) -> GroupedData:
    return hash_repartition(packets, "topic", endpoint_col).groupBy(
        "topic", endpoint_col
    )
