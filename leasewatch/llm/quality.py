"""Document quality classifier based on random-indexing word vectors.

Every token has a fixed sparse random index vector. Its word vector is the sum of the index vectors
of its neighbours over the whole corpus (Kanerva et al., 2000). A document's word vectors are pooled
and passed to a small neural network that outputs a calibrated probability. No text is shuffled.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leasewatch.llm.arrays import combine_hashes, matrix_to_list_array
from leasewatch.llm.frames import (
    bounded_sample,
    clean_text,
    apply_text_udf,
    aggregate_table,
)
from leasewatch.llm.network import Network, fit_network
from leasewatch.llm.text import TextBlock

KEEP_THRESHOLD = 0.3

# Tokens are hashed to rows of a fixed-size table, so the broadcast is 8 MB for any corpus.
_ROW_BITS, _DIMENSIONS = 15, 64
_INDEX_ENTRIES = 2
_NUM_FEATURES = _DIMENSIONS + 3

# Pseudo-count that shrinks pooled features toward zero, so short texts do not become outliers.
_NEUTRAL_TOKENS = 8


@dataclass(frozen=True)
class QualityModel:
    vectors: Broadcast
    network: Network

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the text is high quality. Null and empty texts score the same."""

        def predict_proba(block: TextBlock) -> np.ndarray:
            return self.network.probabilities(pool_features(block, self.vectors.value))

        return apply_text_udf(predict_proba, "double", text)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    hidden_units: int = 32,
) -> QualityModel:
    """Fit word vectors on all ``docs`` and train the network on up to ``max_examples`` of them.

    ``labels`` has ``doc_id`` and ``quality`` (1 for high quality, 0 for low). Other values and null
    IDs are ignored, and conflicting labels resolve to 0. Examples are deduplicated by ``doc_id``.
    If there are no training examples, every score is 0.5.
    """
    vectors = docs.sparkSession.sparkContext.broadcast(fit_word_vectors(docs))
    valid_labels = labels.filter(F.col("quality").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    resolved_labels = valid_labels.groupBy("doc_id").agg(
        F.min("quality").alias("quality")
    )
    sampled_labels = F.broadcast(
        bounded_sample(resolved_labels, max_examples, "doc_id")
    )
    features_col = apply_text_udf(
        lambda block: matrix_to_list_array(pool_features(block, vectors.value)),
        "array<float>",
        "text",
    )
    examples = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .select("doc_id", "quality", features_col.alias("pool"))
        .groupBy("doc_id", "quality")
        .agg(F.min("pool").alias("pool"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        examples["pool"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_FEATURES)
    )
    network = fit_network(features, examples["quality"].to_numpy(), hidden_units)
    return QualityModel(vectors, network)


def fit_word_vectors(docs: DataFrame) -> np.ndarray:
    """Return one context vector per hash bucket, centred on the corpus mean and L2-normalized."""
    shape = (1 << _ROW_BITS, _DIMENSIONS + 1)
    table = aggregate_table(docs.select(clean_text()), shape, _add_contexts)
    context_sums = table[:, :-1]
    neighbour_counts = table[:, -1:]
    centred = context_sums - neighbour_counts * (
        context_sums.sum(axis=0) / max(neighbour_counts.sum(), 1)
    )
    norms = np.linalg.norm(centred, axis=1, keepdims=True)
    return (centred / np.maximum(norms, 1e-9)).astype(np.float32)


def pool_features(block: TextBlock, vectors: np.ndarray) -> np.ndarray:
    """Return each text's mean word vector, vector similarity at lags 1 and 2, and log token count."""
    tokens = block.tokens()
    features = np.zeros((len(block), _NUM_FEATURES), np.float32)
    for doc_features, row_indices in zip(
        features,
        np.split(_hash_to_row_indices(block.hashes(tokens)), tokens.bounds[1:-1]),
    ):
        embeddings = vectors.take(row_indices, axis=0)
        doc_features[:_DIMENSIONS] = np.ones(len(embeddings), np.float32) @ embeddings
        doc_features[_DIMENSIONS:-1] = np.vdot(
            embeddings[1:], embeddings[:-1]
        ), np.vdot(embeddings[2:], embeddings[:-2])
    features *= np.sqrt(_DIMENSIONS) / (tokens.counts[:, None] + _NEUTRAL_TOKENS)
    features[:, -1] = np.log1p(tokens.counts) / 8
    return features


def _hash_to_row_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _ROW_BITS)).view(np.int64)


def _add_contexts(table: np.ndarray, _: pa.RecordBatch, block: TextBlock) -> None:
    """Add both neighbours' index vectors to each token's row and update its neighbour count.

    Tokens use different index vectors as left and right neighbours, which encodes word order.
    """
    tokens = block.tokens()
    hashes = block.hashes(tokens)
    text_indices = tokens.owners
    is_same_text = text_indices[1:] == text_indices[:-1]
    left = hashes[:-1][is_same_text]
    right = hashes[1:][is_same_text]
    for side, (token_hashes, neighbour_hashes) in enumerate(
        [(left, right), (right, left)]
    ):
        row_starts = _hash_to_row_indices(token_hashes) * table.shape[1]
        index_hashes = combine_hashes(neighbour_hashes, side).view(np.int64)
        np.add.at(table.ravel(), row_starts + _DIMENSIONS, 1)
        for entry in range(_INDEX_ENTRIES):
            dimension = (index_hashes >> (16 * entry)) & (_DIMENSIONS - 1)
            np.add.at(table.ravel(), row_starts + dimension, (-1) ** entry)
