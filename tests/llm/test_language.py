"""Test language spans on three synthetic languages, and held-out accuracy on the sample corpus."""

from random import Random

import pytest

from leasewatch.llm import queries
from leasewatch.llm.language import fit_language_model
from leasewatch.llm.tables import read_table
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, write_corpus
from tests.support.compare import assert_same_rows

SYLLABLES = {
    "aa": ["ka", "li", "mo", "nu", "ta", "re"],
    "bb": ["sch", "ung", "ver", "eit", "ta", "re"],
    "cc": ["да", "но", "ми", "ру"],
}


def make_language_text(lang, num_words, seed=0):
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def identify(spark):
    rows = [
        (seed, make_language_text(lang, 100, seed), lang)
        for lang in SYLLABLES
        for seed in range(1, 9)
    ]
    model = fit_language_model(
        make_documents_df(spark, [*rows, (0, None, "aa"), *EDGE_CASE_ROWS])
    )

    def identify_languages(*texts):
        docs_df = make_documents_df(spark, list(enumerate(texts)))
        return [
            prediction
            for _, prediction in sorted(
                docs_df.select("doc_id", model.identify()).collect()
            )
        ]

    return identify_languages


def test_splits_multilingual_text_at_language_boundaries(identify):
    parts = [
        ("aa", make_language_text("aa", 10)),
        ("bb", make_language_text("bb", 40_000)),
        ("cc", make_language_text("cc", 1)),
    ]
    text = ". ".join(part for _, part in parts)
    (prediction,) = identify(text)
    assert [
        (span.lang, text[span.start : span.end]) for span in prediction.spans
    ] == parts
    assert prediction.lang == "bb" and 0.99 < prediction.score < 1


def test_single_foreign_word_starts_new_span_only_if_script_differs(identify):
    context = make_language_text("aa", 10)
    latin, cyrillic = identify(
        f"{context} schungver {context}", f"{context} дано {context}"
    )
    assert [span.lang for span in latin.spans] == ["aa"]
    assert [span.lang for span in cyrillic.spans] == ["aa", "cc", "aa"]


def test_only_texts_without_letters_are_undetermined(identify):
    *no_letters, unknown_script = identify(None, "", "12 ½ ?!", "\u0301", "東京")
    assert no_letters == [("und", 0.0, [])] * 4
    assert unknown_script.lang in SYLLABLES and 0 < unknown_script.score < 0.9


def test_held_out_documents_are_excluded_from_training(spark, tmp_path):
    corpus_dir = write_corpus(
        tmp_path, documents=[(5, "held out", "aa"), (0, "unlabelled")]
    )
    predictions_df = queries.languages(spark, corpus_dir).drop("spans")
    assert_same_rows(predictions_df, [(5, True, "und", 0.0), (0, False, "und", 0.0)])


def test_held_out_documents_are_identified_accurately(spark, data_dir):
    predictions_df = queries.languages(spark, data_dir).where("held_out").drop("spans")
    eval_pdf = predictions_df.join(
        read_table(spark, data_dir, "documents"), "doc_id"
    ).toPandas()
    assert (eval_pdf.lang_pred == eval_pdf.lang).mean() > 0.98
    assert eval_pdf.score.between(0, 1).all()
