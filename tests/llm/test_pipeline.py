"""Test the corpus pipeline with a case injected for each stage. The test password is fake."""

import corpus_pipeline
from leasewatch.llm.frames import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, make_text, write_corpus
from tests.support.compare import collect_rows

CLEAN_DOCS = [(doc_id, make_text(doc_id)) for doc_id in range(60)]
LOW_QUALITY_DOCS = [
    (doc_id, make_text(doc_id).replace(" ", " ### ")) for doc_id in range(60, 90)
]
INJECTED_DOCS = [
    (100, make_text(0)),
    (101, f"{make_text(1)} postscript"),
    (102, f"{make_text(102)} {make_text('question', 20)}"),
    (103, f"{make_text(103)} password=made-up-for-the-test"),
]


def write_pipeline_corpus(corpus_dir):
    return write_corpus(
        corpus_dir,
        documents=CLEAN_DOCS + LOW_QUALITY_DOCS + INJECTED_DOCS,
        labels=[(doc_id, int(doc_id < 60)) for doc_id in range(85)],
        benchmark=[(0, make_text("question", 20))],
    )


def collect_doc_ids(docs_df):
    return {doc_id for (doc_id,) in collect_rows(docs_df.select("doc_id"))}


def test_each_stage_handles_injected_documents_and_edge_cases(spark, tmp_path):
    corpus_dir = write_pipeline_corpus(tmp_path)
    docs_df = make_documents_df(
        spark, CLEAN_DOCS + LOW_QUALITY_DOCS + INJECTED_DOCS + EDGE_CASE_ROWS
    )
    expected_dtypes, dropped_ids = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        stage_input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, corpus_dir), name)
        dropped_ids[name] = collect_doc_ids(stage_input_df) - collect_doc_ids(docs_df)
    assert dropped_ids == {
        "quality": set(range(60, 90)),
        "near_duplicates": {100, 101, 901},
        "decontamination": {102},
        "secrets": set(),
        "packing": set(),
    }
    redacted = f"{make_text(103)} [REDACTED]"
    retained_df = stage_input_df.filter("doc_id IN (103, 900, 905)").select(
        "doc_id", "text", "n_chars"
    )
    assert sorted(collect_rows(retained_df)) == [
        (103, redacted, len(redacted)),
        (900, None, None),
        (905, make_text("repeated"), len(make_text("repeated"))),
    ]


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
