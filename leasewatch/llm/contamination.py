"""Detect benchmark items in training documents, including edited or reworded copies.

Rare word n-grams from the items serve as seeds. A single corpus scan extracts the passages around
candidate seeds, a join pairs them with their items, and Smith-Waterman alignment verifies each
pair. Only these passages are shuffled, and only a size-bounded Bloom filter is broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leasewatch.llm.alignment import MATCH, local_alignments
from leasewatch.llm.arrays import to_list_array, find_runs
from leasewatch.llm.frames import (
    clean_text,
    cast_to_bigint,
    apply_text_udf,
    materialize,
    iter_text_blocks,
)
from leasewatch.llm.text import TextBlock, ngrams
from leasewatch.operators.joins import lookup_join
from leasewatch.operators.partitioning import hash_repartition

# Cap the Bloom filter at this many 64-bit cells (32 MB), regardless of benchmark size.
_MAX_FILTER_CELLS = 1 << 22

# Search for an alignment within this many item lengths on either side of the seeds.
_CONTEXT_FACTOR = 2


@dataclass(frozen=True)
class ContaminationRules:
    """Thresholds for selecting seed n-grams and for flagging an alignment as a leak.

    An n-gram is common if it appears in more than ``max_items`` distinct items, or if each of its
    words makes up at least ``common_share`` of the benchmark and occurs more than ``max_items``
    times. All other n-grams are seeds, and the rarer half of each item is always included. Rarity
    is measured within the benchmark, so an item that leaked into many documents is still detected.

    An alignment scores +2 per matching word and -1 per substitution, insertion or deletion. It is a
    leak if it reaches the score of an exact copy of ``min_share`` of the item. That length is
    clamped between ``min_words`` (or the full length of a shorter item) and ``enough_words``.
    """

    seed_words: int = 3
    max_items: int = 10
    common_share: float = 0.002
    min_share: float = 0.5
    min_words: int = 8
    enough_words: int = 13

    def needed_score(self, item_length: Column) -> Column:
        required_words = F.greatest(item_length * self.min_share, F.lit(self.min_words))
        return MATCH * F.least(required_words, F.lit(self.enough_words), item_length)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return the best alignment for each pair of ``doc_id`` and leaked ``item_id``.

    ``similarity`` is ``score`` divided by the score of an exact copy. ``start`` and ``end`` are the
    match's code point offsets in the document. Word comparison ignores case and punctuation.
    Items shorter than a seed, including null items, never match. Rows that share an id, including
    a null id, are reported as one.
    """
    items = materialize(_tokenize_benchmark(benchmark, rules), "items")
    unique_items = items.drop("item_id").dropDuplicates(["item"])
    seeds = materialize(select_rare_seeds(unique_items, rules), "seeds")
    context_words = _CONTEXT_FACTOR * (
        items.agg(F.max(F.size("words"))).first()[0] or 1
    )
    passages = materialize(
        _extract_candidate_passages(docs, seeds, rules.seed_words, context_words),
        "passages",
    )

    hits = passages.select("passage", F.inline(F.arrays_zip("seeds", "places")))
    pairs = (
        lookup_join(hits.withColumnRenamed("seeds", "seed"), seeds, ["seed"])
        .groupBy("passage", "item")
        .agg(F.min("places").alias("first_seed"), F.max("places").alias("last_seed"))
        .join(passages.drop("seeds", "places"), "passage")
    )
    pairs = hash_repartition(
        lookup_join(pairs, unique_items.select("item", "words"), ["item"]),
        "passage",
        "item",
    )
    aligned = pairs.mapInArrow(
        _align, "doc_id bigint, item bigint, score bigint, start bigint, end bigint"
    )
    score, size = F.col("score"), F.col("size")
    item_sizes = items.select(
        "item", "item_id", F.size("words").alias("size")
    ).distinct()
    leaks = lookup_join(aligned, item_sizes, ["item"]).filter(
        score >= rules.needed_score(size)
    )
    similarity = (score / (MATCH * size)).alias("similarity")
    best = F.max(F.struct("score", similarity, "start", "end")).alias("best")
    return (
        leaks.groupBy("doc_id", "item_id")
        .agg(best)
        .select("doc_id", "item_id", "best.*")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Drop rows whose ``doc_id`` has a leak. Rows with a null id use a text hash as the join key."""
    join_key = F.coalesce(docs["doc_id"], F.xxhash64(docs["text"]))
    leaks = find_contamination(
        docs.select(join_key.alias("doc_id"), "text"), benchmark, rules
    )
    contaminated_ids = materialize(leaks.select("doc_id").distinct(), "leaked")
    return docs.join(
        contaminated_ids, join_key == contaminated_ids["doc_id"], "left_anti"
    )


def select_rare_seeds(items: DataFrame, rules: ContaminationRules) -> DataFrame:
    """Select distinct (``seed``, ``item``) pairs from each item's hashed ``words`` and ``grams``."""
    words = items.select("item", F.posexplode(F.arrays_zip("words", "grams"))).select(
        "item",
        "pos",
        F.col("col.words").alias("word"),
        F.col("col.grams").alias("seed"),
    )
    common_threshold = max(rules.max_items + 1, rules.common_share * words.count())
    word_counts = words.groupBy("word").agg(F.count("*").alias("uses"))
    item_counts = words.groupBy("seed").agg(F.count_distinct("item").alias("holders"))

    item_window = Window.partitionBy("item")
    gram_window = item_window.orderBy("pos").rowsBetween(0, rules.seed_words - 1)
    grams = lookup_join(words, word_counts, ["word"]).withColumn(
        "uses", F.min("uses").over(gram_window)
    )
    grams = lookup_join(grams.filter(F.col("seed").isNotNull()), item_counts, ["seed"])
    is_rare = (F.col("holders") <= rules.max_items) & (F.col("uses") < common_threshold)
    in_rarer_half = (
        F.percent_rank().over(item_window.orderBy("holders", "uses", "seed")) <= 0.5
    )
    seeds = grams.withColumn("is_seed", is_rare | in_rarer_half).filter("is_seed")
    return seeds.select("seed", "item").distinct()


def _tokenize_benchmark(benchmark: DataFrame, rules: ContaminationRules) -> DataFrame:
    """Hash each item into ``words`` and ``grams``. Items with identical words share an ``item`` key."""

    def tokenize(block: TextBlock) -> pa.StructArray:
        words = block.words()
        hashes = block.hashes(words)
        grams, positions = ngrams(hashes, words, rules.seed_words)
        gram_lists = to_list_array(grams, np.searchsorted(positions, words.bounds))
        return pa.StructArray.from_arrays(
            [to_list_array(hashes, words.bounds), gram_lists], ["words", "grams"]
        )

    hashed = apply_text_udf(
        tokenize, "struct<words array<bigint>, grams array<bigint>>", "text"
    )
    items = benchmark.select("item_id", hashed.alias("hashed")).select(
        "item_id", "hashed.*"
    )
    return items.withColumn("item", F.xxhash64("words"))


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a Bloom filter that sets two bits per seed. Saturation affects speed, not results."""
    num_cells = min(_MAX_FILTER_CELLS, 8 << seeds.count().bit_length())
    cells = seeds.groupBy(F.expr(f"(seed >>> 12) & {num_cells - 1}").alias("cell")).agg(
        F.expr("bit_or((1L << (seed & 63)) | (1L << ((seed >>> 6) & 63)))").alias(
            "bits"
        )
    )
    nonzero_cells = cells.toArrow()
    bloom = np.zeros(num_cells, np.int64)
    bloom[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return bloom.view(np.uint64)


def _might_contain(bloom: np.ndarray, grams: np.ndarray) -> np.ndarray:
    cells = bloom.take((grams >> 12).view(np.int64) & (len(bloom) - 1))
    return (cells >> (grams & 63)) & (cells >> ((grams >> 6) & 63)) & 1 == 1


def _extract_candidate_passages(
    docs: DataFrame, seeds: DataFrame, seed_words: int, context_words: int
) -> DataFrame:
    """Return each cluster of candidate seeds with the text within ``context_words`` words of it."""
    bloom = docs.sparkSession.sparkContext.broadcast(_build_bloom_filter(seeds))

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block in iter_text_blocks(batches):
            words = block.words()
            grams, positions = ngrams(block.hashes(words), words, seed_words)
            hits = np.flatnonzero(_might_contain(bloom.value, grams))
            grams, positions = grams[hits], positions[hits]
            row_idx = np.searchsorted(words.bounds, positions, side="right") - 1
            run_starts, run_ends = find_runs(
                positions - (positions - words.bounds[row_idx]) % context_words
            )
            row_idx, bounds = row_idx[run_starts], np.append(run_starts, len(hits))
            low = np.maximum(
                positions[run_starts] - context_words, words.bounds[row_idx]
            )
            high = np.minimum(
                positions[run_ends - 1] + context_words, words.bounds[row_idx + 1]
            )
            start, end = (
                np.stack([words.starts[low], words.ends[high - 1]])
                - block.bounds[row_idx]
            )
            texts = [block.texts[i][a:b] for i, a, b in zip(row_idx, start, end)]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "start": start,
                    "text": pa.array(texts, pa.string()),
                    "seeds": to_list_array(grams, bounds),
                    "places": to_list_array(
                        positions - np.repeat(low, run_ends - run_starts), bounds
                    ),
                }
            )

    schema = "doc_id bigint, start bigint, text string, seeds array<bigint>, places array<bigint>"
    passages = docs.select(cast_to_bigint(), clean_text()).mapInArrow(
        extract_passages, schema
    )
    return passages.withColumn("passage", F.monotonically_increasing_id())


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Align each item against the region of its passage around their shared seeds."""
    for batch, block in iter_text_blocks(batches):
        words = block.words()
        hashes = block.hashes(words).view(np.int64)
        items = batch["words"].to_numpy(zero_copy_only=False)
        context_words = _CONTEXT_FACTOR * batch["words"].value_lengths().to_numpy()
        low = words.bounds[:-1] + np.maximum(
            batch["first_seed"].to_numpy() - context_words, 0
        )
        high = words.bounds[:-1] + np.minimum(
            batch["last_seed"].to_numpy() + context_words, words.counts
        )
        score, start, end = local_alignments(
            items, [hashes[a:b] for a, b in zip(low, high)]
        ).T
        doc_offset = batch["start"].to_numpy() - block.bounds[:-1]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "item": batch["item"],
                "score": score,
                "start": doc_offset + words.starts[low + start],
                "end": doc_offset + words.ends[low + end - 1],
            }
        )
