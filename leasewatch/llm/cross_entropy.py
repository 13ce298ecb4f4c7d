"""Score documents by cross-entropy difference (Moore and Lewis, 2010).

The target and background n-gram models share the same order, smoothing and full-corpus vocabulary.
Nothing is pruned, so the counts are too large for a single machine and are never collected.

1. Hash-partition documents into shards of a few megabytes and count the n-grams in each shard.
2. Sum the counts by n-gram and send each shard the global totals for its n-grams.
3. Score each shard's tokens using those totals.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasewatch.llm.arrays import combine_hashes, list_sums, offsets, owners
from leasewatch.llm.frames import (
    clean_text,
    cast_to_bigint,
    get_shuffle_partitions,
    materialize,
)
from leasewatch.llm.key_totals import (
    PACKETS_SCHEMA,
    KeyCountAggregator,
    compute_responses,
)
from leasewatch.llm.text import iter_blocks
from leasewatch.operators.joins import lookup_join
from leasewatch.operators.partitioning import hash_repartition

_LOSSES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, target_loss double, background_loss double"
)

_END_OF_TEXT = 1


@dataclass(frozen=True)
class NgramModel:
    """Jelinek-Mercer interpolation up to ``order``, shared by the target and background models.

    Each order assigns ``weight`` to its relative frequency and the rest to the next lower order,
    backing off entirely when the context is unseen. Unigrams are interpolated with the corpus-wide
    frequency, which makes both models proper distributions over the same vocabulary.
    """

    order: int = 2
    weight: float = 0.6

    def __post_init__(self):
        if self.order < 1 or not 0 < self.weight < 1:
            raise ValueError(
                "The order must be at least 1 and the weight between 0 and 1."
            )


def cross_entropy_difference(
    docs: DataFrame,
    targets: DataFrame,
    model: NgramModel = NgramModel(),
    lot_bytes: int = 5 << 20,
    max_packets: int = 10_000,
) -> DataFrame:
    """Score every row of ``docs``. A lower ``score`` means the row is closer to the target.

    The target model is trained on documents whose ``doc_id`` is in ``targets``, and the background
    model on all documents. Scoring is leave-one-out, so target rows get no advantage. Returns
    ``doc_id``, ``n_tokens``, ``target_loss`` and ``background_loss`` in bits per token, and their
    difference. Results do not depend on the shard size (``lot_bytes``) or on the per-shard packet
    limit (``max_packets``).

    Tokens are lowercased words and punctuation runs, followed by an end-of-text token, which is the
    only token of a null or empty text. Duplicate rows are counted each time, and a row with a null
    id is never a target.
    """
    rows, num_shards = _assign_shards(docs, targets, lot_bytes)
    by_shard = hash_repartition(rows, "lot").groupBy("lot")
    aggregator = KeyCountAggregator(
        senders=num_shards, columns=2, max_packets=max_packets
    )
    counts = by_shard.applyInArrow(
        lambda shard: _count_ngrams(_TokenShard(shard), model.order, aggregator),
        PACKETS_SCHEMA,
    )
    by_sender = hash_repartition(
        compute_responses(counts, aggregator), "sender"
    ).groupBy("sender")
    losses = by_shard.cogroup(by_sender).applyInArrow(
        lambda shard, responses: _compute_losses(
            _TokenShard(shard), model, aggregator, responses
        ),
        _LOSSES_SCHEMA,
    )
    return losses.withColumn("score", F.col("target_loss") - F.col("background_loss"))


def _assign_shards(
    docs: DataFrame, targets: DataFrame, lot_bytes: int
) -> tuple[DataFrame, int]:
    """Return rows of ``doc_id``, ``text`` and ``lot`` (the shard id), and the number of shards.

    Rows are sharded by id, or by text if the id is null. Rows of a hot key that would overflow a
    shard are redistributed by a unique row id, which is materialized to stay stable across retries.
    """
    texts = docs.select(cast_to_bigint(), clean_text())
    texts = texts.withColumn("key", F.coalesce("doc_id", F.xxhash64("text")))
    key_sizes = texts.groupBy("key").agg(
        F.count("*").alias("rows"), F.sum(F.octet_length("text") + 64).alias("bytes")
    )
    is_hot = (F.col("rows") > 1) & (F.col("bytes") > lot_bytes)
    total_bytes, has_hot_keys = key_sizes.agg(
        F.zeroifnull(F.sum("bytes")), F.bool_or(is_hot)
    ).first()
    num_shards = max(get_shuffle_partitions(docs), total_bytes // lot_bytes)

    # Send each target id to its document's shard as a marker row with null text to avoid a shuffle.
    markers = (
        targets.select(cast_to_bigint())
        .dropna()
        .distinct()
        .withColumn("key", F.col("doc_id"))
    )
    if has_hot_keys:
        hot_keys = materialize(key_sizes.filter(is_hot).select("key"), "hot-keys")
        hot_rows = texts.join(hot_keys, "key", "semi").withColumn(
            "key", F.monotonically_increasing_id()
        )
        hot_rows = materialize(hot_rows, "hot-rows")
        texts = texts.join(hot_keys, "key", "anti").unionByName(hot_rows)
        markers = markers.unionByName(
            lookup_join(hot_rows.drop("text"), markers, ["doc_id"], "semi")
        )
    rows = texts.unionByName(markers, allowMissingColumns=True)
    return (
        rows.select(
            "doc_id", "text", F.pmod(F.xxhash64("key"), F.lit(num_shards)).alias("lot")
        ),
        num_shards,
    )


class _TokenShard:
    """The hashed ``tokens`` of one shard's documents, concatenated into a flat array."""

    def __init__(self, rows: pa.Table):
        docs = rows.filter(pc.is_valid(rows["text"]))
        target_ids = rows["doc_id"].filter(pc.is_null(rows["text"])).combine_chunks()
        hashes = [np.empty(0, np.uint64)]
        lengths = [np.empty(0, np.int64)]
        for _, block in iter_blocks(docs["text"]):
            tokens = block.tokens()
            hashes.append(
                np.insert(block.hashes(tokens), tokens.bounds[1:], _END_OF_TEXT)
            )
            lengths.append(tokens.counts + 1)
        self.number = rows["lot"][0].as_py()
        self.doc_ids = docs["doc_id"]
        self.tokens = np.concatenate(hashes)
        self.lengths = np.concatenate(lengths)
        self.bounds = offsets(self.lengths)
        self.in_target = np.repeat(
            pc.is_in(self.doc_ids, target_ids).to_numpy(), self.lengths
        )

    def grams(self, order: int) -> Iterator[np.ndarray]:
        """Yield the left-padded n-gram hash ending at each token, for n from 0 to ``order``."""
        grams = np.zeros_like(self.tokens)
        yield grams
        for padding in range(order):
            context = np.roll(grams, 1)
            context[self.bounds[:-1]] = padding
            grams = combine_hashes(context, self.tokens)
            yield grams


def _count_ngrams(
    shard: _TokenShard, order: int, aggregator: KeyCountAggregator
) -> pa.Table:
    """Return packets of a shard's target and background n-gram counts, with n as the topic."""
    packets = []
    for length, grams in enumerate(shard.grams(order)):
        unique_grams, background_counts = np.unique(grams, return_counts=True)
        target_grams, target_counts = np.unique(
            grams[shard.in_target], return_counts=True
        )
        counts = np.stack([np.zeros_like(background_counts), background_counts])
        counts[0, np.searchsorted(unique_grams, target_grams)] = target_counts
        packets.append(aggregator.packets(length, shard.number, unique_grams, counts))
    return pa.concat_tables(packets)


def _compute_losses(
    shard: _TokenShard,
    model: NgramModel,
    aggregator: KeyCountAggregator,
    responses: pa.Table,
) -> pa.Table:
    """Compute each document's mean loss per token. Array rows 0 and 1 are target and background."""
    first_idx = shard.bounds[:-1]
    last_idx = shard.bounds[1:] - 1
    topic = responses["topic"].to_numpy()
    counts_by_length = (
        _lookup_ngram_counts(
            shard, grams, aggregator.totals(responses.filter(topic == length))
        )
        for length, grams in enumerate(shard.grams(model.order))
    )
    context_counts, corpus_size = next(counts_by_length)
    for length, (counts, corpus_counts) in enumerate(counts_by_length, start=1):
        if length == 1:
            probs, doc_counts = (
                np.tile(corpus_counts / corpus_size, (2, 1)),
                counts[:, last_idx],
            )
        for prob, count, context_count in zip(probs, counts, context_counts):
            prob += (
                model.weight
                * (context_count > 0)
                * (count / np.maximum(context_count, 1) - prob)
            )
        # The next order's context is the n-gram ending at the previous token, or the start of text.
        context_counts = np.roll(counts, 1, axis=1)
        context_counts[:, first_idx] = doc_counts
    target_loss, background_loss = (
        list_sums(-np.log2(p), shard.bounds) / shard.lengths for p in probs
    )
    names = ["doc_id", "n_tokens", "target_loss", "background_loss"]
    return pa.table([shard.doc_ids, shard.lengths, target_loss, background_loss], names)


def _lookup_ngram_counts(
    shard: _TokenShard, grams: np.ndarray, totals: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each token's leave-one-out n-gram counts in both corpora, and its full corpus count."""
    _, gram_idx = np.unique(grams, return_inverse=True)
    doc_gram_keys = owners(shard.lengths) * len(grams) + gram_idx
    _, inverse, in_doc_counts = np.unique(
        doc_gram_keys, return_inverse=True, return_counts=True
    )
    (target_counts, corpus_counts), in_doc_counts = (
        totals.take(gram_idx, axis=1),
        in_doc_counts[inverse],
    )
    return (
        np.stack(
            [
                target_counts - in_doc_counts * shard.in_target,
                corpus_counts - in_doc_counts,
            ]
        ),
        corpus_counts,
    )
