"""Test that the built-in corpus queries keep their output schemas, even on empty tables."""

from hashlib import sha256

import pytest
from pyspark.sql.types import StructType

from leasewatch.llm import queries
from leasewatch.llm.cli import main
from tests.llm.corpus import make_text, write_corpus
from tests.support.compare import assert_same_rows, column

SPANS_SCHEMA = "base_sha256 string, spans string, n_added long"

EXPECTED_SCHEMAS = {
    queries.cross_entropy_scores: (
        "doc_id long, n_tokens long, target_loss double, background_loss double, score double"
    ),
    queries.hilbert_neighbours: "query_id long, rank int, vec_id long, score double",
    queries.near_duplicates: "doc_id long, class_id long",
    queries.personal_data: (
        f"doc_id long, n_email long, n_ip long, n_card long, n_phone long, {SPANS_SCHEMA}"
    ),
    queries.packed_sequences: (
        "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, "
        "offset long"
    ),
    queries.benchmark_leaks: (
        "doc_id long, item_id long, score long, similarity double, start long, end long"
    ),
    queries.secrets: f"doc_id long, n_assign long, n_access long, n_hex long, {SPANS_SCHEMA}",
    queries.repeated_passages: (
        "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    ),
    queries.quality_scores: "doc_id long, held_out boolean, score double, predicted int",
    queries.languages: (
        "doc_id long, held_out boolean, lang_pred string, score double, "
        "spans array<struct<lang string, start long, end long>>"
    ),
}


@pytest.mark.parametrize("query", queries.QUERIES)
def test_empty_tables_return_empty_result_with_expected_schema(spark, tmp_path, query):
    result_df = query(spark, write_corpus(tmp_path))
    assert (
        result_df.schema.simpleString()
        == StructType.fromDDL(EXPECTED_SCHEMAS[query]).simpleString()
    )
    assert result_df.collect() == []


def test_repeated_passage_threshold_counts_bytes_not_words(spark, tmp_path):
    short = make_text("short", 55)
    long = make_text("long", 90)
    clean = make_text("clean", 300)
    assert len(short) < 400 <= len(long)
    texts = [f"<{long}>", f"[{long}]", f"<{short}>", f"[{short}]", clean]
    retained_texts = ["<>", "[]", *texts[2:]]
    expected = [
        (
            doc_id,
            len(text),
            len(text) - len(retained),
            int(text != retained),
            sha256(retained).hexdigest(),
        )
        for doc_id, (text, retained) in enumerate(
            zip(map(str.encode, texts), map(str.encode, retained_texts))
        )
    ]
    corpus_dir = write_corpus(tmp_path, documents=list(enumerate(texts)))
    assert_same_rows(queries.repeated_passages(spark, corpus_dir), expected)


def test_cli_writes_query_result(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, documents=[(1, "plain"), (2, "f" * 16)])
    main(["secrets", "--data", corpus_dir, "--output", f"{corpus_dir}/result"])
    assert column(spark.read.parquet(f"{corpus_dir}/result"), "spans") == [
        "",
        "hex:0:16",
    ]
