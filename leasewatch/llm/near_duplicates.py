"""Near-duplicate document clustering using LSH over BagMinHash signatures of word shingles.

Two texts share an edge if the weighted Jaccard similarity of their shingle counts meets the
threshold, and clusters are the connected components. Every edge is verified on the exact counts.
Buckets are neither capped nor expanded into all pairs:

1. Deduplicate identical texts into one node.
2. Compare each member of a bucket with the bucket's most central member.
3. Where a bucket still spans several clusters, find the edges between them with an exact prefix filter.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leasewatch.llm.arrays import (
    GOLDEN,
    combine_hashes,
    to_list_array,
    list_sums,
    offsets,
    concat_ranges,
    find_runs,
)
from leasewatch.llm.bag_minhash import Bags, compute_signatures
from leasewatch.llm.frames import (
    clean_text,
    cast_to_bigint,
    apply_text_udf,
    materialize,
)
from leasewatch.llm.text import TextBlock, ngrams
from leasewatch.operators.components import connected_components
from leasewatch.operators.joins import lookup_join
from leasewatch.operators.partitioning import hash_repartition
from leasewatch.operators.ranking import top_n_per_group

# Prevents rounding error from dropping a pair that is exactly at the threshold.
_EPSILON = 1e-9

# Broadcast up to this many 40-byte join keys to avoid shuffling non-candidate texts.
_MAX_BROADCAST_KEYS = 1_000_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate similarity criteria and LSH settings for candidate generation.

    A pair with similarity s shares no bucket with probability (1 - s ** rows) ** bands: by default
    6 in 100,000 at the threshold, and 3 in 10 million at 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    rows: int = 6

    def bags(self, block: TextBlock) -> Bags:
        """Count each text's shingles. A text shorter than ``shingle_words`` forms a single shingle."""
        words = block.words()
        hashes = block.hashes(words)
        shingles, _ = ngrams(hashes, words, self.shingle_words)
        sizes = np.maximum(words.counts - self.shingle_words + 1, 0)
        short_rows = np.flatnonzero((words.counts > 0) & (sizes == 0))
        lengths = words.counts[short_rows]
        positional_hashes = combine_hashes(
            hashes[concat_ranges(words.bounds[short_rows], lengths)],
            concat_ranges(0, lengths),
        )
        shingles = np.insert(
            shingles,
            offsets(sizes)[short_rows],
            list_sums(positional_hashes, offsets(lengths)),
        )
        sizes[short_rows] = 1
        bounds = offsets(sizes)
        for text_shingles in np.split(shingles, bounds[1:-1]):
            text_shingles.sort()
        text_salts = np.repeat(np.arange(len(block), dtype=np.uint64) * GOLDEN, sizes)
        starts, ends = find_runs(shingles + text_salts)
        return Bags(shingles[starts], ends - starts, np.searchsorted(starts, bounds))

    def buckets(self, block: TextBlock) -> pa.ListArray:
        """Return one LSH bucket per signature band for each text, or none for a text without words."""
        bags = self.bags(block)
        has_words = np.diff(bags.bounds) > 0
        signature_size = self.bands * self.rows
        # Cast to float32 to drop the low bits, where logarithm results can differ between CPUs.
        signatures = (
            compute_signatures(bags, signature_size)[has_words]
            .astype(np.float32)
            .view(np.uint32)
        )
        buckets = (
            combine_hashes(signatures, np.arange(signature_size))
            .reshape(-1, self.rows)
            .sum(axis=1)
        )
        return to_list_array(buckets, offsets(has_words * self.bands))

    def occurrences(self, block: TextBlock) -> pa.ListArray:
        """Expand each bag into a set of numbered occurrences, so set overlap equals multiset overlap."""
        elements, weights, bounds = self.bags(block)
        occurrence_hashes = combine_hashes(
            np.repeat(elements, weights), concat_ranges(0, weights)
        )
        return to_list_array(occurrence_hashes, offsets(weights)[bounds])


def find_duplicate_clusters(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per ``doc_id`` with its ``class_id``, the smallest ``doc_id`` in its cluster.

    Word comparison ignores case and punctuation. A text without words matches only identical
    texts, treating null as empty. Rows with a null ID are dropped. If an ID has several texts,
    the one with the smallest SHA-256 is used.
    """
    texts = docs.filter(F.col("doc_id").isNotNull()).select(
        cast_to_bigint(), clean_text()
    )
    texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    buckets = apply_text_udf(config.buckets, "array<bigint>", "text")
    signatures = texts.select(
        "doc_id", F.struct("digest", buckets.alias("buckets")).alias("text")
    )
    signatures = (
        signatures.groupBy("doc_id")
        .agg(F.min("text").alias("text"))
        .select("doc_id", "text.*")
    )
    signatures = materialize(signatures, "signatures")
    nodes = signatures.groupBy("digest").agg(
        F.min("doc_id").alias("node"), F.any_value("buckets").alias("buckets")
    )
    nodes = materialize(nodes, "distinct-texts")

    members = materialize(_find_shared_buckets(nodes), "buckets")
    bags = materialize(_compute_member_bags(members, nodes, texts, config), "bags")
    clusters = _cluster_nodes(members, bags, config.threshold - _EPSILON)
    clusters_by_digest = nodes.join(clusters, "node", "left").select(
        "digest", F.coalesce("class_id", "node").alias("class_id")
    )
    return lookup_join(signatures, clusters_by_digest, ["digest"]).select(
        "doc_id", "class_id"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each cluster, plus all rows with a null ID.

    If an ID has several rows, keep the one whose text was used for clustering, since the others
    may be duplicates from any cluster. Ties between identical texts are broken by the other columns.
    """
    canonical_ids = find_duplicate_clusters(docs, config).filter(
        F.col("doc_id") == F.col("class_id")
    )
    rows = docs.select("doc_id", F.struct("*").alias("row")).join(
        canonical_ids, "doc_id", "semi"
    )
    tiebreaker = F.col("row").withField("text", F.isnull("row.text")).cast("string")
    order = [F.sha2(clean_text("row.text"), 256), tiebreaker]
    deduplicated = top_n_per_group(rows, ["doc_id"], order, "place", 1).select("row.*")
    return docs.filter(F.col("doc_id").isNull()).union(deduplicated)


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``node``, ``bucket`` and bucket size (``members``) for buckets with more than one member."""
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("members"))
    return lookup_join(members, sizes.filter(F.col("members") > 1), ["bucket"])


def _compute_member_bags(
    members: DataFrame, nodes: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Recompute the ``bag`` from the text of each ``node`` that shares a bucket."""
    join_keys = ["node", "digest"]
    candidates = materialize(
        nodes.join(members.select("node").distinct(), "node").select(join_keys),
        "candidates",
    )
    if candidates.count() <= _MAX_BROADCAST_KEYS:
        candidates = F.broadcast(candidates)
    candidate_texts = hash_repartition(
        texts.withColumnRenamed("doc_id", "node").join(candidates, join_keys), "node"
    )
    bag = apply_text_udf(config.occurrences, "array<bigint>", "text")
    return candidate_texts.dropDuplicates(join_keys).select("node", bag.alias("bag"))


def _cluster_nodes(members: DataFrame, bags: DataFrame, threshold: float) -> DataFrame:
    """Assign a ``class_id`` to every ``node`` that has at least one edge."""
    pivot_clusters = materialize(
        connected_components(_verified(_pivot_pairs(members), bags, threshold)), "stars"
    )
    labelled = members.join(pivot_clusters, "node", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "node"))
    bucket_flags = labelled.groupBy("bucket").agg(
        ((F.count("*") > 2) & (F.min("component") < F.max("component"))).alias(
            "is_mixed"
        )
    )
    unresolved = lookup_join(
        labelled, bucket_flags.filter("is_mixed"), ["bucket"]
    ).select("node", "component")
    pairs = _prefix_filter_pairs(
        hash_repartition(bags, "node").join(unresolved.distinct(), "node"), threshold
    )
    edges = _verified(pairs, bags, threshold).union(
        pivot_clusters.select("component", "node")
    )
    components = materialize(connected_components(edges), "components")
    cluster_ids = components.groupBy("component").agg(F.min("node").alias("class_id"))
    return lookup_join(components, cluster_ids, ["component"]).select(
        "node", "class_id"
    )


def _pivot_pairs(members: DataFrame) -> DataFrame:
    """Pair each bucket member with the pivot: the member whose buckets have the largest total size.

    Among edited copies, the pivot is the one closest to the original, so it matches most of the others.
    """
    total_bucket_size = F.sum("members").over(Window.partitionBy("node"))
    ranked = members.select(
        "bucket", F.struct(total_bucket_size.alias("met"), "node").alias("rank")
    )
    pivots = ranked.groupBy("bucket").agg(F.max("rank").node.alias("src"))
    pairs = lookup_join(members, pivots, ["bucket"]).select(
        "src", F.col("node").alias("dst")
    )
    return pairs.filter(F.col("src") != F.col("dst")).distinct()


def _prefix_filter_pairs(bags: DataFrame, threshold: float) -> DataFrame:
    """Generate cross-component candidate pairs, including every such pair that meets the threshold.

    Elements are sorted by ascending frequency. The overlap of two bags is bounded by each bag's
    suffix length from their first shared element, so each element implies a maximum size for a
    matching bag, its ``reach``. Boilerplate shared by many texts sorts last and yields no candidates.
    """
    sized = bags.withColumn("size", F.size("bag"))
    elements = sized.select(
        "node", "component", "size", F.explode("bag").alias("element")
    )
    frequencies = (
        elements.groupBy("element", "component")
        .count()
        .groupBy("element")
        .agg(
            F.sum("count").alias("uses"),
            F.max(F.struct("count", "component")).alias("main"),
        )
        .filter(F.col("uses") > F.col("main.count"))
    )
    suffix_length = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("uses"), "element")
    )
    prefixes = lookup_join(elements, frequencies, ["element"]).select(
        *elements.columns,
        F.floor(suffix_length * (1 + 1 / threshold) - F.col("size")).alias("reach"),
        (F.col("component") == F.col("main.component")).alias("in_main"),
    )
    prefixes = materialize(
        prefixes.filter(F.col("reach") >= F.col("size") * threshold), "prefixes"
    )

    # Only bags outside an element's main component probe for matches. Join on the distinct sizes
    # first to avoid a join explosion when many bags fall just below the threshold.
    join_keys = ["element", "size", "reach"]
    probes = prefixes.filter("NOT in_main").selectExpr(
        "element",
        "node AS src",
        "component AS own",
        "size AS own_size",
        "reach AS own_reach",
    )
    size_matches = lookup_join(
        probes, prefixes.select(join_keys).distinct(), ["element"]
    ).filter("own_reach >= size AND reach >= own_size")
    pairs = size_matches.join(prefixes, join_keys).filter("in_main OR own < component")
    return pairs.select("src", F.col("node").alias("dst")).distinct()


def _verified(pairs: DataFrame, bags: DataFrame, threshold: float) -> DataFrame:
    """Return the ``(src, dst)`` pairs whose exact weighted Jaccard similarity meets the threshold."""
    # Pivots are hot ``src`` keys. Join on ``src`` last so row sizes let Spark split the skewed partitions.
    for endpoint in ("dst", "src"):
        pairs = lookup_join(pairs, bags.toDF(endpoint, f"{endpoint}_bag"), [endpoint])
    union_size = F.size(F.array_union("src_bag", "dst_bag"))
    is_similar = F.size("src_bag") + F.size("dst_bag") >= union_size * (1 + threshold)
    return pairs.filter(is_similar).select("src", "dst")
