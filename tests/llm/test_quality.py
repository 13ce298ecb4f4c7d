"""Test the quality classifier on held-out documents. Low-quality text is deliberately corrupted."""

import zlib
from random import Random

import numpy as np
import pytest

from leasewatch.llm import queries
from leasewatch.llm.network import fit_temperature, fit_network
from leasewatch.llm.quality import fit_quality_model, pool_features, fit_word_vectors
from leasewatch.llm.tables import SCHEMAS, read_table
from leasewatch.llm.text import TextBlock
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_text,
    with_clashing_columns,
    write_corpus,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.rows import make_df


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).normal(size=(1500, 2))
    labels = (points.prod(axis=1) > 0).astype(int)
    network = fit_network(points[:1000], labels[:1000], hidden_units=16)
    assert np.mean((network.probabilities(points[1000:]) > 0.5) == labels[1000:]) > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 5000)
    labels = (rng.random(5000) < 1 / (1 + np.exp(-logits))).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_words_in_similar_contexts_have_similar_vectors(spark):
    texts = ["the cat sleeps", "the dog sleeps", "we sing loudly", make_text(0, 500)]
    vectors = fit_word_vectors(make_documents_df(spark, list(enumerate(texts))))
    cat, dog, sing = pool_features(TextBlock(["cat", "Dog", "sing"]), vectors)[:, :-3]
    assert np.allclose(cat, dog) and cat @ sing < 0.5 * cat @ cat


def test_held_out_documents_are_classified_accurately(spark, data_dir):
    scores_df = queries.quality_scores(spark, data_dir).where("held_out")
    eval_pdf = scores_df.join(
        read_table(spark, data_dir, "labels"), "doc_id"
    ).toPandas()
    recall_by_class = (
        (eval_pdf.predicted == eval_pdf.quality).groupby(eval_pdf.quality).mean()
    )
    assert recall_by_class[0] > 0.8 and recall_by_class[1] > 0.95


def test_held_out_labels_do_not_affect_scores(spark, tmp_path_factory):
    rng = Random(0)
    labels = [(doc_id, rng.randint(0, 1)) for doc_id in range(100)]
    rows = [
        (doc_id, make_text(doc_id).replace(" ", " " if label else "!! "))
        for doc_id, label in labels
    ]
    flipped_labels = [
        (doc_id, label ^ (zlib.crc32(b"%d" % doc_id) % 5 == 0))
        for doc_id, label in labels
    ]
    results = [
        queries.quality_scores(
            spark,
            write_corpus(
                tmp_path_factory.mktemp("corpus"), documents=rows, labels=label_rows
            ),
        ).toArrow()
        for label_rows in (labels, flipped_labels)
    ]
    assert_same_rows(*results)
    assert_same_rows(results[0].select(["doc_id", "predicted"]), labels)


def test_edge_case_rows_get_neutral_score_without_valid_labels(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    labels_df = make_df(
        spark, SCHEMAS["labels"], [(None, 1), (900, None), (901, 7), (5, 1)]
    )
    score_col = fit_quality_model(docs_df, with_clashing_columns(labels_df)).score()
    assert collect_rows(docs_df.select(score_col)) == [(0.5,)] * len(EDGE_CASE_ROWS)
