"""Test local alignment against reference Smith-Waterman, and detection of injected leaks."""

import numpy as np

from leasewatch.llm import contamination
from leasewatch.llm.alignment import GAP, MATCH, MISMATCH, local_alignments
from leasewatch.llm.contamination import (
    ContaminationRules,
    find_contamination,
    select_rare_seeds,
)
from leasewatch.llm.tables import SCHEMAS
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_text,
    with_clashing_columns,
    words,
)
from tests.support.compare import column, collect_rows
from tests.support.rows import make_df


def smith_waterman(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, j in np.ndindex(len(item), len(passage)):
        diagonal = scores[i, j] + (MATCH if item[i] == passage[j] else MISMATCH)
        scores[i + 1, j + 1] = max(
            0, diagonal, scores[i, j + 1] + GAP, scores[i + 1, j] + GAP
        )
    return scores.max()


def test_alignment_score_is_optimal_and_attained_within_reported_span():
    rng = np.random.default_rng(0)
    items = [rng.integers(5, size=rng.integers(1, 12)) for _ in range(150)]
    passages = [rng.integers(5, size=rng.integers(0, 25)) for _ in items]
    for item, passage, alignment in zip(
        items, passages, local_alignments(items, passages)
    ):
        score, start, end = alignment
        assert (
            score
            == smith_waterman(item, passage)
            == smith_waterman(item, passage[start:end])
        )


def test_detects_exact_edited_and_partial_copies_but_not_incidental_overlap(
    spark, monkeypatch
):
    # An undersized seed filter must not affect the results.
    monkeypatch.setattr(contamination, "_MAX_FILTER_CELLS", 8)
    item = words("item", 40)
    short_item = make_text("short", 4)
    copies = {
        1: ", ".join(item).upper(),
        2: " ".join("changed" if i % 5 == 3 else word for i, word in enumerate(item)),
        3: " ".join([*item[:10], *item[13:25], "as", "they", "say", *item[25:]]),
        4: " ".join(item[20:35]),
        5: " ".join(item[5:11]),
        6: " ".join(reversed(item)),
        7: short_item,
    }
    prefixes = {
        doc_id: make_text(doc_id, 30_000 if doc_id == 1 else 50) + " 𠮷 "
        for doc_id in copies
    }
    rows = [
        (doc_id, f"{prefixes[doc_id]}{copy}. {make_text(-doc_id)}")
        for doc_id, copy in copies.items()
    ]
    rows += [(doc_id, copies[2]) for doc_id in range(100, 400)] + [
        rows[1],
        *EDGE_CASE_ROWS,
    ]
    items = [(10, " ".join(item))] * 2 + [
        (11, short_item),
        (None, short_item),
        (12, None),
        (13, item[0]),
    ]
    benchmark_df = with_clashing_columns(make_df(spark, SCHEMAS["benchmark"], items))

    actual = collect_rows(
        find_contamination(make_documents_df(spark, rows), benchmark_df)
    )
    expected = {
        (1, 10): 80,
        (2, 10): 56,
        (3, 10): 68,
        (4, 10): 30,
        (7, 11): 8,
        (7, None): 8,
    }
    expected |= {(doc_id, 10): 56 for doc_id in range(100, 400)}
    assert (
        len(actual) == len(expected) and {row[:2]: row[2] for row in actual} == expected
    )
    for doc_id, *_, start, end in actual:
        assert dict(rows)[doc_id][start:end] == copies.get(doc_id, copies[2])


def test_seeds_exclude_template_shared_by_many_items(spark):
    unique_words = [list(range(100 * item, 100 * item + 10)) for item in range(1, 30)]
    rows = [
        (word_ids[0], [1, 2, 3, 4, *word_ids], [-1, -2, *word_ids])
        for word_ids in unique_words
    ]
    items_df = make_df(
        spark, "item bigint, words array<bigint>, grams array<bigint>", rows
    )
    assert column(select_rare_seeds(items_df, ContaminationRules()), "seed") == sum(
        unique_words, []
    )
