"""Similarity joins for strings and sets that avoid all-pairs comparison."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leasewatch.functions.sketches import minhash_sketch
from leasewatch.operators.components import connected_components
from leasewatch.operators.joins import lookup_join
from leasewatch.operators.screening import find_candidate_bands
from leasewatch.storage.scratch import checkpoint

_EPSILON = 1e-9

# Expected number of sampled members for a bucket at the hot-bucket threshold.
_HOT_BUCKET_SAMPLE_COUNT = 10

# Maximum number of bucket IDs (eight bytes each) to broadcast.
_MAX_BROADCAST_BUCKETS = 1_000_000

# Approximate size of the largest bucket whose bitmaps are compared in a single task.
_MAX_SCREENED_MEMBERS = 20_000

# Number of tokens ranked by frequency per hot bucket. All others are treated as equally rare.
_RANKED_TOKENS = 1_000

# Set-level columns included in every posting.
_POSTING_COLUMNS = ("size", "id", "low_bits", "high_bits")


class BandingConfig(NamedTuple):
    """MinHash LSH banding parameters, which alone determine which similar pairs are missed.

    The false negative rate at similarity s is (1 - s ** hashes) ** bands: by default 0.9% at 0.8
    and 0.04% at 0.85. Longer bands reduce random collisions but need more bands for the same recall.
    """

    bands: int = 20
    hashes: int = 7


def one_edit_edges(df: DataFrame, text: str, keys: Sequence[str]) -> DataFrame:
    """Return edges connecting the ``node`` IDs of distinct strings at edit distance 1, per group.

    Each string is indexed by itself and by all of its single-character deletions. Two strings
    differ by an insertion if one is a deletion variant of the other, and by a substitution if they
    are equal after deleting the same position. Each variant yields at most one edge, enough to
    connect its bucket, and bucket size is bounded by the alphabet.
    """
    position = F.col("place")
    variant = F.when(position == 0, F.col(text)).otherwise(
        F.overlay(text, F.lit(""), position, 1)
    )
    variants = df.withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.length(text)))
    ).select(*keys, "node", "place", variant.alias("rest"))
    # Use a 128-bit fingerprint as the bucket key to keep rows small regardless of string length.
    fingerprint = F.xxhash64(*keys, "rest"), F.xxhash64(F.lit(1), "rest", *keys)
    bucket_window = Window.partitionBy(*fingerprint).orderBy("place", "node")
    is_insertion = F.first("place").over(bucket_window) == 0
    is_substitution = F.lag("place").over(bucket_window) == position
    neighbour = F.when(is_insertion, F.first("node").over(bucket_window))
    neighbour = neighbour.when(is_substitution, F.lag("node").over(bucket_window))
    edges = variants.select(neighbour.alias("src"), F.col("node").alias("dst"))
    return edges.filter(F.col("src") != F.col("dst"))


def find_similar_pairs(
    sets: DataFrame,
    threshold: float,
    banding: BandingConfig = BandingConfig(),
    crowded_above: int = 500,
) -> DataFrame:
    """Return pairs ``(id_a, id_b, similarity)`` with Jaccard similarity of at least ``threshold``.

    MinHash banding (Broder 1997) generates candidates. Hot buckets are never truncated: they are
    split by prefix filtering (Chaudhuri et al. 2006), which preserves recall. A bitmap filter
    (Sandes et al. 2020) prunes most sets before the join and most candidates during it, and the
    rest are verified exactly. Whether a pair is found depends only on its two sets.

    Args:
        sets: A unique integer ``id`` and its ``tokens``, a non-empty array of distinct integers.
            The input is read several times, so IDs must be stable. Deduplicate heavily repeated
            sets first.
        threshold: Minimum similarity, strictly between 0 and 1.
        banding: LSH banding parameters. Identical sets are found under any configuration.
        crowded_above: Approximate size above which a bucket is considered hot and is split.
    """
    sketched = _prefilter_sketches(sets, threshold, banding)
    postings = _split_hot_buckets(_postings(sketched), threshold, crowded_above)
    candidates = _candidate_pairs(postings, postings, F.expr("a.id < b.id"), threshold)
    return _measured(candidates, sketched, threshold)


def find_spanning_edges(
    sets: DataFrame,
    threshold: float,
    banding: BandingConfig = BandingConfig(),
    crowded_above: int = 500,
) -> DataFrame:
    """Return sparse edges ``(src, dst)`` with the same components as ``find_similar_pairs``.

    Each bucket member is first compared with a pivot, the bucket's smallest member, and matches are
    contracted into connected components. Only sets that share a bucket but not a component are then
    compared pairwise, so a cluster of similar sets needs just a few comparisons per member.
    """
    sketched = _prefilter_sketches(sets, threshold, banding)
    postings = _postings(sketched).select(*_POSTING_COLUMNS, "band", "bucket")
    pivots = postings.groupBy("bucket").agg(
        F.min(F.struct(*_POSTING_COLUMNS)).alias("a"), F.count("*").alias("members")
    )
    with_pivots = checkpoint(
        lookup_join(postings, pivots.filter(F.col("members") > 1), ["bucket"])
    )
    non_pivots = with_pivots.withColumn("b", F.struct(*_POSTING_COLUMNS)).filter(
        "a.id <> b.id"
    )
    pivot_pairs = non_pivots.filter(_may_be_similar(threshold)).selectExpr(
        "a.id AS id_a", "b.id AS id_b"
    )
    components = checkpoint(
        connected_components(_verify_edges(pivot_pairs.distinct(), sketched, threshold))
    )

    labelled = non_pivots.select("id", "band", "bucket").join(
        components.toDF("id", "star"), "id", "left"
    )
    mixed_postings = _filter_mixed_buckets(
        labelled.withColumn("star", F.coalesce("star", "id"))
    )
    bands = mixed_postings.groupBy("id", "star").agg(
        F.collect_list("band").alias("bands")
    )
    unresolved_sets = bands.join(sketched.select("id", "tokens"), "id")
    postings = _postings(checkpoint(_with_sketches(unresolved_sets, banding)))
    postings = checkpoint(
        _filter_mixed_buckets(_split_hot_buckets(postings, threshold, crowded_above))
    )
    is_cross_component = F.expr("b.in_largest OR a.star < b.star")
    candidates = _candidate_pairs(
        postings.filter("NOT in_largest"), postings, is_cross_component, threshold
    )
    return _verify_edges(candidates, sketched, threshold).union(
        components.select("component", "node")
    )


def _with_sketches(sets: DataFrame, banding: BandingConfig) -> DataFrame:
    sketch = minhash_sketch(F.col("tokens"), *banding)
    sketched = sets.withColumns({"size": F.size("tokens"), "sketch": sketch})
    return sketched.select(*sets.columns, "size", "sketch.*")


def _prefilter_sketches(
    sets: DataFrame, threshold: float, banding: BandingConfig
) -> DataFrame:
    """Return the sketches and candidate ``bands`` of sets that may have a match.

    Sampling only identifies buckets that are too large to screen and does not affect the results.
    """
    sets = sets.select("id", "tokens")
    sample, max_sample_count = _sample_ids(sets, _MAX_SCREENED_MEMBERS)
    buckets = _with_sketches(sample, banding).select(
        F.explode("buckets").alias("bucket")
    )
    oversized_df = (
        buckets.groupBy("bucket").count().filter(F.col("count") > max_sample_count)
    )
    oversized_buckets = [row.bucket for row in oversized_df.collect()]
    bands = find_candidate_bands(
        _with_sketches(sets, banding),
        sets.count(),
        banding.bands,
        _max_difference_ratio(threshold),
        oversized_buckets,
    )
    return checkpoint(_with_sketches(sets.join(bands, "id"), banding))


def _sample_ids(df: DataFrame, bucket_size: int) -> tuple[DataFrame, float]:
    """Return an ID sample for detecting buckets of ``bucket_size``, and their expected size in it."""
    fraction = min(1.0, _HOT_BUCKET_SAMPLE_COUNT / bucket_size)
    sample = df.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < fraction * (1 << 20))
    return sample, bucket_size * fraction


def _postings(sketched: DataFrame) -> DataFrame:
    """Explode ``bands`` into one row per set and ``band``, with the corresponding ``bucket``."""
    postings = sketched.withColumn("band", F.explode("bands")).drop("bands")
    return postings.withColumn("bucket", F.get("buckets", F.col("band")))


def _filter_mixed_buckets(postings: DataFrame) -> DataFrame:
    """Keep buckets that span multiple components, flagging the largest one with ``in_largest``."""
    largest_components = (
        postings.groupBy("bucket", "star")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "star")).alias("largest"),
            F.count("*").alias("stars"),
        )
        .filter(F.col("stars") > 1)
    )
    in_largest = (F.col("star") == F.col("largest.star")).alias("in_largest")
    return lookup_join(postings, largest_components, ["bucket"]).select(
        *postings.columns, in_largest
    )


def _split_hot_buckets(
    postings: DataFrame, threshold: float, crowded_above: int
) -> DataFrame:
    """Split hot buckets and drop the token and bucket arrays from the postings.

    No postings are discarded. Sampling only estimates which buckets are hot and which tokens are
    frequent in them; it does not affect which pairs are found.
    """
    sample, max_sample_count = _sample_ids(postings, crowded_above)
    bucket_sizes = sample.groupBy("bucket").count()
    hot_buckets = checkpoint(
        bucket_sizes.filter(F.col("count") > max_sample_count).drop("count")
    )

    unsplit = postings.withColumn("earlier", F.array().cast("array<bigint>"))
    unsplit = unsplit.drop("tokens", "buckets", "band")
    num_hot_buckets = hot_buckets.count()
    if not num_hot_buckets:
        return unsplit
    if num_hot_buckets <= _MAX_BROADCAST_BUCKETS:
        hot_buckets = F.broadcast(hot_buckets)
    common_tokens = _common_tokens(lookup_join(sample, hot_buckets, ["bucket"], "semi"))
    split = _split_by_rare_tokens(
        lookup_join(postings, hot_buckets, ["bucket"], "semi"), common_tokens, threshold
    )
    return lookup_join(unsplit, hot_buckets, ["bucket"], "anti").union(
        split.select(unsplit.columns)
    )


def _common_tokens(postings: DataFrame) -> DataFrame:
    """Return each bucket's most frequent tokens as ``common``, in ascending order of frequency."""
    counts = (
        postings.withColumn("token", F.explode("tokens"))
        .groupBy("bucket", "token")
        .count()
    )
    rank = F.row_number().over(
        Window.partitionBy("bucket").orderBy(F.desc("count"), "token")
    )
    ranked = counts.withColumn("place", rank).filter(F.col("place") <= _RANKED_TOKENS)
    common_tokens = F.sort_array(
        F.collect_list(F.struct("place", "token")), asc=False
    ).token
    return ranked.groupBy("bucket").agg(common_tokens.alias("common"))


def _split_by_rare_tokens(
    postings: DataFrame, common_tokens: DataFrame, threshold: float
) -> DataFrame:
    """Split each bucket by prefix filtering, with one sub-bucket per locally rare token.

    A set lacks at most ``1 - threshold`` of a similar set's tokens, so under a consistent token
    ordering, the prefixes of two similar sets overlap. Each posting lists its set's ``earlier``
    buckets so that a pair is emitted only from the first bucket it shares.
    """
    unranked = F.sort_array(F.array_except("tokens", "common"))
    ranked = F.array_except("common", F.array_except("common", "tokens"))
    max_missing = F.floor(F.col("size") * (1 - threshold + _EPSILON)).cast("int")
    prefix = F.slice(F.concat(unranked, ranked), 1, max_missing + 1)
    earlier_buckets = F.concat(
        F.slice("buckets", 1, F.col("band")), F.slice("parts", 1, F.col("place"))
    )
    return (
        lookup_join(postings, common_tokens, ["bucket"])
        .withColumn(
            "parts", F.transform(prefix, lambda token: F.xxhash64("bucket", token))
        )
        .select(
            *postings.columns, "parts", F.posexplode("parts").alias("place", "part")
        )
        .withColumn("earlier", earlier_buckets)
        .withColumn("bucket", F.col("part"))
    )


def _max_difference_ratio(threshold: float) -> float:
    """Return the maximum symmetric difference of two similar sets, relative to their summed sizes."""
    return (1 - threshold) / (1 + threshold) + _EPSILON


def _may_be_similar(threshold: float) -> Column:
    """Test ``a`` and ``b`` by bitmap Hamming distance, a lower bound on their symmetric difference."""
    hamming_distance = F.expr(
        "bit_count(a.low_bits ^ b.low_bits) + bit_count(a.high_bits ^ b.high_bits)"
    )
    return hamming_distance <= F.expr("a.size + b.size") * _max_difference_ratio(
        threshold
    )


def _candidate_pairs(
    a: DataFrame, b: DataFrame, condition: Column, threshold: float
) -> DataFrame:
    """Return the pairs that share a bucket, satisfy ``condition`` and pass the bitmap filter."""
    return (
        a.alias("a")
        .join(b.alias("b").hint("merge"), "bucket")
        .filter(
            condition
            & _may_be_similar(threshold)
            & ~F.arrays_overlap("a.earlier", "b.earlier")
        )
        .select(F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b"))
        .distinct()
    )


def _measured(
    candidates: DataFrame, sketched: DataFrame, threshold: float
) -> DataFrame:
    """Compute exact Jaccard ``similarity`` and return the candidates that meet the threshold."""
    tokens = sketched.select("id", "tokens")
    pairs = lookup_join(candidates, tokens.toDF("id_a", "tokens_a"), ["id_a"])
    pairs = lookup_join(pairs, tokens.toDF("id_b", "tokens_b"), ["id_b"])
    intersection_size = F.size(F.array_intersect("tokens_a", "tokens_b"))
    similarity = intersection_size / (
        F.size("tokens_a") + F.size("tokens_b") - intersection_size
    )
    similar_pairs = pairs.filter(similarity >= threshold)
    return similar_pairs.select("id_a", "id_b", similarity.alias("similarity"))


def _verify_edges(
    candidates: DataFrame, sketched: DataFrame, threshold: float
) -> DataFrame:
    return (
        _measured(candidates, sketched, threshold)
        .select("id_a", "id_b")
        .toDF("src", "dst")
    )
