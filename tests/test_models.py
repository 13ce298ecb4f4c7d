"""Tests for model quality on held-out data and for data leakage."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from leasewatch.jobs.predictions import (
    write_renewal_predictions,
    write_type_predictions,
)
from leasewatch.models.lease_types import predict_lease_types
from leasewatch.models.renewals import predict_renewals
from leasewatch.queries import inference
from leasewatch.queries.periods import TRAINING_END
from leasewatch.rules import DEFAULT_RULES
from leasewatch.sources.tables import read_table
from leasewatch.storage.tables import load_table
from tests.support.compare import assert_same_rows, column, collect_rows, run_sql
from tests.support.rows import make_cells, make_df, sheet_rows, utc


def test_predicts_type_for_every_lease_outside_training_set(spark, any_dir):
    expected_sql = """
        SELECT portfolio_id, row_no, if(type_label = type_code, 'impute', 'test') AS role, type_code
        FROM result WHERE role = 'impute' OR row_no % 5 = 0"""
    predictions = inference.lease_type_imputation(spark, any_dir)
    leases_df = predictions.drop("predicted_code", "p_commercial")
    assert_same_rows(leases_df, run_sql(any_dir, "dated_leases", expected_sql))
    for *_, code, probability in collect_rows(predictions):
        assert code in DEFAULT_RULES.type_codes and 0 <= probability <= 1


def test_type_model_beats_majority_baseline_on_test_set(spark, data_dir, tmp_path):
    predictions = write_type_predictions(
        read_table(spark, data_dir, "status_rows"), str(tmp_path)
    )
    test_pdf = predictions.where("role = 'test'").toPandas()
    report = load_table(spark, f"{tmp_path}/type_accuracy").first()
    assert report.accuracy == pytest.approx(
        (test_pdf.type_code == test_pdf.predicted_code).mean()
    )
    assert report.accuracy > report.majority_share + 0.4
    assert ((test_pdf.p_commercial - (test_pdf.type_code == "4")) ** 2).mean() < 0.05


def test_type_model_ignores_test_labels_and_tolerates_malformed_cells(spark):
    # Synthetic malformed values for the rent and start date columns.
    malformed_values = ["NaN", "-5", "0", "Infinity", "1e999", "12,5", "", None]
    sheet = [
        make_cells(
            {0: "M", 11: text, 17: "B" if row_no % 5 else "4", 18: text, 19: "1/1/2030"}
        )
        for row_no, text in enumerate(malformed_values * 5)
    ]
    predictions = predict_lease_types(
        make_df(spark, "status_rows", sheet_rows({1: sheet}))
    )
    assert column(predictions, "predicted_code") == ["B"] * 8


def test_predictions_are_null_without_training_data(spark):
    sheet = [make_cells({0: "M", 17: code, 19: "1/1/2030"}) for code in ("B", None)]
    predictions = predict_lease_types(
        make_df(spark, "status_rows", sheet_rows({1: sheet}))
    )
    expected = [(1, 0, "test", "B", None, None), (1, 1, "impute", "nan", None, None)]
    assert_same_rows(predictions, expected)


def test_every_case_after_training_period_has_probability_and_actual_outcome(
    spark, any_dir
):
    expected_sql = """
        SELECT portfolio_id, exported_at, row_no, mandate_id, tenant,
               if(next_at IS NULL, NULL, coalesce(next_end > end_date, false))
        FROM result WHERE exported_at >= TIMESTAMPTZ '2023-10-01 00:00:00+00'"""
    predictions = inference.renewal_prediction(spark, any_dir)
    assert_same_rows(
        predictions.drop("p_extended"), run_sql(any_dir, "notice_cases", expected_sql)
    )
    assert all(
        0 <= probability <= 1 for probability in column(predictions, "p_extended")
    )


def test_renewal_model_meets_auc_threshold_without_temporal_leakage(
    spark, data_dir, tmp_path
):
    export_rows = read_table(spark, data_dir, "export_rows")
    predictions = write_renewal_predictions(export_rows, TRAINING_END, str(tmp_path))
    positive_scores, negative_scores = (
        np.array(column(predictions.where(F.col("extended") == outcome), "p_extended"))
        for outcome in (True, False)
    )
    auc = (np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1) / 2
    assert auc > 0.65
    report = load_table(spark, f"{tmp_path}/renewal_quality").first()
    assert report.roc_auc == pytest.approx(auc, abs=0.01)

    is_before_cutoff = F.col("exported_at") < utc("2024-01-01")
    backtest_df = predict_renewals(export_rows.where(is_before_cutoff), TRAINING_END)
    full_history_scores = {
        row[:3]: row[-1] for row in collect_rows(predictions.where(is_before_cutoff))
    }
    assert {row[:3]: row[-1] for row in collect_rows(backtest_df)} == pytest.approx(
        full_history_scores, abs=1e-6
    )
