"""Approximate maximum inner product search using multiple shifted Hilbert curves.

Queries and candidates are range-sorted together along each curve. Each query scores the candidates
within a window around its position, and the top results from all curves are merged by exact score.
The required window size depends on the data, so it is estimated: a bounded sample of queries is
searched by brute force, and the smallest window that achieves the target recall is used. The window
is narrow for clustered vectors and wide for uniformly distributed ones.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasewatch.llm.arrays import matrix_to_list_array, concat_ranges, find_runs
from leasewatch.llm.frames import bounded_sample, cast_to_bigint, materialize
from leasewatch.llm.hilbert import fit_curves
from leasewatch.operators.joins import lookup_join
from leasewatch.operators.partitioning import hash_repartition
from leasewatch.operators.ranking import top_n_per_group, with_row_numbers

_MATCHES_SCHEMA = "query_id bigint, vec_id bigint, score double"
_QUERY_BATCH_SIZE = 128


@dataclass(frozen=True)
class CurveSearchConfig:
    """Settings for an index of ``curves`` Hilbert curves, fitted on at most ``fit_rows`` vectors.

    ``window`` is the number of positions searched on each side. If unset, it is tuned to achieve
    ``recall`` on at most ``probes`` sampled queries. Each task buffers ``segment_rows``
    candidates at a time, which does not affect the results.
    """

    curves: int = 16
    recall: float = 0.97
    window: int | None = None
    probes: int = 256
    fit_rows: int = 4096
    segment_rows: int = 4096
    seed: int = 0


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    config: CurveSearchConfig = CurveSearchConfig(),
) -> DataFrame:
    """Return the approximate top ``k`` candidates for each query, excluding the query's own ID.

    Both inputs have ``vec_id`` and ``embedding``. The output has ``query_id``, 1-based ``rank``,
    ``vec_id`` and ``score``, the double-precision inner product. Ties go to the smaller ``vec_id``.

    Rows are dropped if their ID is null, or their vector is null, zero, or contains a null or
    non-finite component. Shorter vectors are zero-padded. If an ID has several vectors,
    the lexicographically smallest is used.
    """
    queries = materialize(_clean_vectors(queries), "queries")
    candidates = _clean_vectors(candidates)
    # Identical queries are searched once, and only the lowest IDs among identical candidates can be
    # returned. Fetch k + 1 results throughout, since they may include the query's own row.
    unique_queries = queries.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"))
    pruned_candidates = top_n_per_group(
        candidates, ["embedding"], ["vec_id"], "copy", k + 1
    ).drop("copy")
    points = unique_queries.withColumn("is_query", F.lit(True))
    points = materialize(
        points.unionByName(pruned_candidates.withColumn("is_query", F.lit(False))),
        "points",
    )
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)
    )
    num_points, dim, max_norm = points.agg(
        F.count("*"), F.max(F.size("embedding")), F.sqrt(F.max(squared_norm))
    ).first()

    matches = queries.sparkSession.createDataFrame([], _MATCHES_SCHEMA)
    if num_points:
        ranked_points = materialize(
            _with_curve_ranks(points, dim, max_norm, config), "places"
        )
        window = config.window or _estimate_window(ranked_points, dim, k + 1, config)
        matches = _search_windows(
            ranked_points, num_points, dim, k + 1, window, config.segment_rows
        )
    return _expand_results(_top_k_per_query(matches.distinct(), k + 1), queries, k)


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    by_id = vectors.filter(is_valid).groupBy(cast_to_bigint("vec_id"))
    return by_id.agg(F.min("embedding").alias("embedding"))


def _with_curve_ranks(
    points: DataFrame, dim: int, max_norm: float, config: CurveSearchConfig
) -> DataFrame:
    """Add a ``places`` column with each point's 1-based rank along each curve."""
    sample = bounded_sample(points, config.fit_rows, "vec_id", "is_query").toArrow()
    unit_vectors = _project_to_sphere(
        sample["embedding"], sample["is_query"], dim, max_norm
    )
    curves = fit_curves(unit_vectors, config.curves, config.seed)

    @F.arrow_udf("array<bigint>")
    def compute_curve_keys(embedding: pa.Array, is_query: pa.Array) -> pa.Array:
        return matrix_to_list_array(
            curves.keys(_project_to_sphere(embedding, is_query, dim, max_norm))
        )

    id_cols = ["vec_id", "is_query"]
    keys = materialize(
        points.select(
            *id_cols, compute_curve_keys("embedding", "is_query").alias("keys")
        ),
        "keys",
    )
    entries = keys.select(*id_cols, F.posexplode("keys").alias("curve", "key"))
    ranked = with_row_numbers(entries, ["curve"], ["key", *id_cols], "place")
    ranks = F.sort_array(F.collect_list(F.struct("curve", "place"))).place
    return points.join(ranked.groupBy(*id_cols).agg(ranks.alias("places")), id_cols)


def _project_to_sphere(
    embedding: pa.Array, is_query: pa.Array, dim: int, max_norm: float
) -> np.ndarray:
    """Map vectors to the unit sphere so that the nearest candidate has the largest inner product.

    Queries are normalised. Candidates are divided by ``max_norm`` and augmented to unit length.
    """
    vectors = _to_matrix(embedding, dim) / max_norm
    norms = np.linalg.norm(vectors, axis=1)
    vectors /= np.where(np.asarray(is_query) & (norms > 0), norms, 1)[:, None]
    return np.column_stack(
        [vectors, np.sqrt(np.maximum(1 - (vectors**2).sum(axis=1), 0))]
    )


def _estimate_window(
    ranked_points: DataFrame, dim: int, k: int, config: CurveSearchConfig
) -> int:
    """Estimate the smallest window that achieves the target recall on sampled queries, across all curves."""
    sample = bounded_sample(
        ranked_points.filter("is_query"), config.probes, "vec_id"
    ).toArrow()
    probes = ranked_points.sparkSession.sparkContext.broadcast(sample)

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        queries = _Points(probes.value, dim)
        for batch in batches:
            candidates = _Points(batch, dim)
            for query_idx, candidate_idx, matches in _top_k_pairs(
                queries, candidates, k
            ):
                rank_distance = np.abs(
                    queries.places[query_idx] - candidates.places[candidate_idx]
                ).min(axis=1)
                yield matches.append_column("apart", pa.array(rank_distance))

    pairs = ranked_points.filter("NOT is_query").mapInArrow(
        brute_force_search, f"{_MATCHES_SCHEMA}, apart bigint"
    )
    required_window = (
        _top_k_per_query(pairs, k).agg(F.percentile("apart", config.recall)).first()[0]
    )
    return max(int(np.ceil(required_window or 0)), 4 * k)


def _search_windows(
    ranked_points: DataFrame,
    num_points: int,
    dim: int,
    k: int,
    window: int,
    segment_rows: int,
) -> DataFrame:
    """Return each query's top ``k`` matches in every curve segment that its window overlaps."""
    segments_per_curve = num_points // segment_rows + 1
    entries = ranked_points.select(
        "vec_id", "is_query", "embedding", F.posexplode("places")
    )
    radius = F.when(F.col("is_query"), window).otherwise(0)
    first_segment = F.floor(F.greatest(F.col("col") - radius, F.lit(0)) / segment_rows)
    last_segment = F.floor(
        F.least(F.col("col") + radius, F.lit(num_points)) / segment_rows
    )
    curve_offset = F.col("pos").cast("bigint") * segments_per_curve
    entries = entries.select(
        "vec_id",
        "is_query",
        "embedding",
        F.array("col").alias("places"),
        F.explode(
            F.sequence(curve_offset + first_segment, curve_offset + last_segment)
        ).alias("segment"),
    )

    def search_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Candidates sort first within a segment, so buffer them and then stream the queries.
        for _, chunks in groupby(
            _split_by_role(batches), lambda chunk: chunk["segment"][0].as_py()
        ):
            candidate_chunks = []
            for chunk in chunks:
                if not chunk["is_query"][0].as_py():
                    candidate_chunks.append(chunk)
                elif candidate_chunks:
                    candidates = _Points(pa.Table.from_batches(candidate_chunks), dim)
                    for _, _, matches in _top_k_pairs(
                        _Points(chunk, dim), candidates, k, window
                    ):
                        yield matches

    ordered = hash_repartition(entries, "segment").sortWithinPartitions(
        "segment", "is_query"
    )
    return ordered.mapInArrow(search_segments, _MATCHES_SCHEMA)


def _split_by_role(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        group_keys = 2 * np.asarray(batch["segment"]) + np.asarray(batch["is_query"])
        for start, end in zip(*find_runs(group_keys)):
            yield batch[start:end]


def _top_k_per_query(pairs: DataFrame, k: int) -> DataFrame:
    return top_n_per_group(pairs, ["query_id"], [F.desc("score"), "vec_id"], "rank", k)


def _expand_results(top_matches: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Join results back to all queries with the same embedding, excluding self-matches."""
    nearest = F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score")))
    queries = queries.withColumnRenamed("vec_id", "query_id")
    results = (
        top_matches.groupBy("query_id")
        .agg(nearest.alias("nearest"))
        .join(queries, "query_id")
    )
    non_self_matches = F.filter(
        "nearest", lambda neighbour: neighbour.vec_id != F.col("query_id")
    )
    joined = lookup_join(queries, results.drop("query_id"), ["embedding"])
    return joined.select(
        "query_id", F.posexplode(F.slice(non_self_matches, 1, k))
    ).select("query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", "col.score")


class _Points:
    """A batch of points as NumPy arrays: ``ids``, ``vectors`` and ``places`` (curve ranks)."""

    def __init__(self, rows: pa.RecordBatch | pa.Table, dim: int):
        self.ids = np.asarray(rows["vec_id"])
        self.vectors = _to_matrix(rows["embedding"], dim)
        self.places = np.asarray(pc.list_flatten(rows["places"])).reshape(
            max(len(rows), 1), -1
        )


def _top_k_pairs(
    queries: _Points, candidates: _Points, k: int, window: int | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray, pa.RecordBatch]]:
    """Yield query indices, candidate indices and scored pairs for each query's top ``k`` in the window.

    A matrix product selects a shortlist. Its rounding depends on the layout, so the shortlist is
    rescored in a fixed summation order, giving each pair the same score on every curve and machine.
    """
    max_norm = np.linalg.norm(candidates.vectors, axis=1).max()
    kth = max(len(candidates.ids) - k, 0)
    for batch_start in range(0, len(queries.ids), _QUERY_BATCH_SIZE):
        batch_slice = slice(batch_start, batch_start + _QUERY_BATCH_SIZE)
        approx_scores = queries.vectors[batch_slice] @ candidates.vectors.T
        if window is not None:
            approx_scores[
                np.abs(queries.places[batch_slice] - candidates.places.T) > window
            ] = -np.inf
        tolerance = (
            1e-12 * max_norm * np.linalg.norm(queries.vectors[batch_slice], axis=1)
        )
        cutoff = np.partition(approx_scores, kth, axis=1)[:, kth] - tolerance
        query_idx, candidate_idx = np.nonzero(
            (approx_scores >= cutoff[:, None]) & (approx_scores > -np.inf)
        )
        query_idx, scores = query_idx + batch_start, np.zeros(len(query_idx))
        for query_coords, candidate_coords in zip(
            queries.vectors.T, candidates.vectors.T
        ):
            scores += query_coords[query_idx] * candidate_coords[candidate_idx]
        starts, ends = find_runs(query_idx)
        order = np.lexsort((candidates.ids[candidate_idx], -scores, query_idx))
        top_k_idx = order[concat_ranges(starts, np.minimum(ends - starts, k))]
        query_idx = query_idx[top_k_idx]
        candidate_idx = candidate_idx[top_k_idx]
        columns = [
            queries.ids[query_idx],
            candidates.ids[candidate_idx],
            scores[top_k_idx],
        ]
        yield query_idx, candidate_idx, pa.record_batch(
            columns, ["query_id", "vec_id", "score"]
        )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dim))
    value_mask = np.arange(dim) < np.asarray(pc.list_value_length(vectors))[:, None]
    matrix[value_mask] = np.asarray(pc.list_flatten(vectors))
    return matrix
