"""Connected components by iterative graph contraction.

In each iteration, every task contracts its edges into stars. When tasks assign different centres
to the same node, those centres are linked to form the next, smaller graph. Centres are chosen by a
hash that changes each iteration, so even a long chain shrinks geometrically. Any partitioning of
the edges is valid, which lets Spark spread a high-degree node's edges over many tasks.
"""

import sys
from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasewatch.operators.blocks import get_block_size
from leasewatch.operators.joins import lookup_join
from leasewatch.storage.scratch import checkpoint

# Pickle this module by value so that the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of Arrow batches a task holds in memory: two million edges by default.
_BATCHES_PER_CHUNK = 200


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected ``(src, dst)`` edges with its ``component``.

    Nodes are non-null integers or strings. The label is an arbitrary node of the component.
    """
    node_type = dict(edges.dtypes)["src"]
    labels_by_level = []
    edges = edges.hint("rebalance", "src")
    for level in count():
        ranked_edges = edges.select(
            "src",
            "dst",
            F.xxhash64(F.lit(level), "src"),
            F.xxhash64(F.lit(level), "dst"),
        )
        stars = checkpoint(
            ranked_edges.mapInArrow(
                _contract_to_stars, f"node {node_type}, centre {node_type}"
            )
        )
        labels_by_level.append(
            stars.groupBy("node").agg(F.min("centre").alias("component"))
        )
        centre_edges = (
            stars.groupBy("node")
            .agg(F.collect_set("centre").alias("centres"))
            .select(
                F.array_min("centres").alias("src"), F.explode("centres").alias("dst")
            )
        )
        edges = checkpoint(centre_edges.filter(F.col("src") != F.col("dst")).distinct())
        num_edges = edges.count()
        if not num_edges:
            break
        # If the remaining edges fit in one block, coalesce them to finish in a single iteration.
        fits_in_block = num_edges <= get_block_size(edges)
        edges = edges.coalesce(1) if fits_in_block else edges.hint("rebalance", "src")

    labels = labels_by_level.pop()
    for level_labels in reversed(labels_by_level):
        label_mapping = labels.toDF("component", "merged_into")
        labels = lookup_join(level_labels, label_mapping, ["component"], "left").select(
            "node", F.coalesce("merged_into", "component").alias("component")
        )
    return labels


def with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``. An isolated node is its own component."""
    labelled_df = lookup_join(nodes, connected_components(edges), ["node"], "left")
    return labelled_df.withColumn("component", F.coalesce("component", "node"))


def edges_by_shared_key(members: DataFrame) -> DataFrame:
    """Build edges linking the ``node`` values that share a ``key``, as a star rather than all pairs."""
    members = checkpoint(members.select("key", "node"))
    centres = members.groupBy("key").agg(
        F.min("node").alias("src"), F.count("*").alias("size")
    )
    joined_df = lookup_join(members, centres.filter(F.col("size") > 1), ["key"])
    return joined_df.filter(F.col("src") != F.col("node")).select(
        "src", F.col("node").alias("dst")
    )


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-ranked node of its component within each chunk of edges."""
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        src, dst, src_rank, dst_rank = pa.Table.from_batches(chunk).columns
        endpoints = pa.concat_arrays(src.chunks + dst.chunks).dictionary_encode()
        nodes = endpoints.dictionary
        indices = endpoints.indices.to_numpy()
        ranks = np.empty(len(nodes), np.int64)
        ranks[indices] = np.concatenate([src_rank.to_numpy(), dst_rank.to_numpy()])
        by_rank = np.argsort(ranks)
        centres = _min_component_labels(
            *np.split(np.argsort(by_rank)[indices], 2), len(nodes)
        )
        yield pa.record_batch(
            {"node": nodes.take(by_rank), "centre": nodes.take(by_rank[centres])}
        )


def _min_component_labels(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label nodes 0 to ``num_nodes`` - 1 with the smallest node ID in their component."""
    parent = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        roots_differ = parent[src] != parent[dst]
        src = parent[src[roots_differ]]
        dst = parent[dst[roots_differ]]
    return parent
