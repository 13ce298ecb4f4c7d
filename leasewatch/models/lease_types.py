"""Imputation of missing and unknown lease types.

A commercial lease without its type code gets the wrong notice date. The premises type, term
length, rent and tenant's legal form are good predictors of the lease type.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leasewatch.functions.dates import parse_date_lenient
from leasewatch.functions.text import ascii_upper, cast_to_text, cell
from leasewatch.models.classifier import with_class_probabilities
from leasewatch.plans.register import get_accepted_leases
from leasewatch.rules import DEFAULT_RULES, Rules, StatusLayout
from leasewatch.storage.scratch import checkpoint

# Every Nth sheet row is held out of training to measure accuracy.
HOLDOUT_MODULUS = 5

_LEGAL_FORM = r"(?i)\A *(SARL|SASU?|SA|SCI|SNC|EURL|ETS|CABINET)\b"


def predict_lease_types(
    status_rows: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Predict the type code and probability of being commercial for each non-training lease.

    ``role`` is ``impute`` if the lease's code is missing or unknown, and ``test`` if it was held out.
    """
    codes = F.lit(rules.type_codes)
    features = _build_features(rules.status_layout)
    role = (
        F.when(~F.array_contains(codes, F.col("type_code")).eqNullSafe(True), "impute")
        .when(F.col("row_no") % HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    leases = checkpoint(
        get_accepted_leases(status_rows, rules)
        .withColumns({**features, "role": role})
        .select("portfolio_id", "row_no", "role", "type_code", *features)
    )

    is_train = F.col("role") == "train"
    label = F.array_position(codes, F.col("type_code")) - 1
    train_df = leases.filter(is_train).withColumn("label", label)
    inference_df = leases.filter(~is_train)
    scored_df = with_class_probabilities(
        inference_df, train_df, list(features), len(rules.type_codes)
    )
    predicted_index = (
        F.array_position("chances", F.array_max("chances")).cast("int") - 1
    )
    return scored_df.select(
        "portfolio_id",
        "row_no",
        "role",
        "type_code",
        F.get(codes, predicted_index).alias("predicted_code"),
        F.get("chances", rules.type_codes.index(rules.commercial_code)).alias(
            "p_commercial"
        ),
    )


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the test set accuracy and the majority-class baseline."""
    counts_by_code = (
        predictions.filter(F.col("role") == "test")
        .groupBy("type_code")
        .agg(
            F.count("*").alias("leases"),
            F.count_if(F.col("predicted_code") == F.col("type_code")).alias("right"),
        )
    )
    return counts_by_code.agg(
        F.zeroifnull(F.sum("leases")).alias("test_leases"),
        (F.sum("right") / F.sum("leases")).alias("accuracy"),
        (F.max("leases") / F.sum("leases")).alias("majority_share"),
    )


def _build_features(layout: StatusLayout) -> dict[str, Column]:
    premises = ascii_upper(F.trim(cell(layout.premises)))
    term_days = F.datediff("end_date", parse_date_lenient(cell(layout.start_date)))
    term_years = F.width_bucket(term_days / 365.25, F.lit(0.5), F.lit(12.5), 12)
    rent = F.translate(cell(layout.rent), ", ", ".").try_cast("double")
    rent_bucket = F.width_bucket(F.log2(rent), F.lit(5), F.lit(15), 20)
    features = {
        "premises": premises,
        "term": term_years,
        "rent": rent_bucket,
        "legal_form": ascii_upper(F.regexp_extract("tenant", _LEGAL_FORM, 1)),
        "premises_and_term": F.concat_ws("/", premises, term_years),
    }
    return {name: cast_to_text(value, "?") for name, value in features.items()}
