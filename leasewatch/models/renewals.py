"""Prediction of which tenancies in notice will have been extended by the next export."""

from datetime import datetime

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leasewatch.functions.dates import utc_date
from leasewatch.functions.text import cast_to_text
from leasewatch.models.classifier import with_class_probabilities
from leasewatch.plans.history import notice_cases, build_tenancy_timeline
from leasewatch.rules import DEFAULT_RULES, Rules
from leasewatch.storage.scratch import checkpoint

_CASE_COLUMNS = ("portfolio_id", "exported_at", "row_no", "mandate_id", "tenant")


def predict_renewals(
    export_rows: DataFrame, cutoff: datetime, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Predict the extension probability of each tenancy in notice exported at or after ``cutoff``.

    To avoid data leakage, the model trains only on outcomes known before ``cutoff``, and each
    case's features come only from its own row. ``extended`` is the actual outcome, where known.
    """
    features = _build_features()
    cases = checkpoint(
        notice_cases(build_tenancy_timeline(export_rows, rules), rules)
        .withColumns({**features, "extended": F.col("outcome") == "extended"})
        .select(*_CASE_COLUMNS, "next_at", "extended", *features)
    )
    resolved_cases = cases.filter(F.col("next_at") < cutoff)
    train_df = resolved_cases.withColumn("label", F.col("extended").cast("int"))
    inference_df = cases.filter(F.col("exported_at") >= cutoff)
    scored_df = with_class_probabilities(
        inference_df, train_df, list(features), classes=2
    )
    return scored_df.select(
        *_CASE_COLUMNS, "extended", F.get("chances", 1).alias("p_extended")
    )


def evaluate_auc(predictions: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC over the cases that have a known outcome."""
    labelled_df = predictions.dropna(subset=["extended", "p_extended"]).select(
        F.col("extended").cast("double").alias("label"), "p_extended"
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_extended").evaluate(
        labelled_df
    )
    return labelled_df.agg(
        F.count("*").alias("cases"),
        F.avg("label").alias("extended_share"),
        F.when(F.min("label") < F.max("label"), auc).alias("roc_auc"),
    )


def _build_features() -> dict[str, Column]:
    """Build the features: lease type, and time until or since the end date in 60-day buckets."""
    days_left = F.datediff("end_date", utc_date("exported_at"))
    time_bucket = F.width_bucket(days_left, F.lit(-720), F.lit(240), 16)
    return {
        "type": cast_to_text(F.col("type_code"), "?"),
        "time_left": time_bucket.cast("string"),
    }
