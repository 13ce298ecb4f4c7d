"""Jobs that train the models and write their predictions and evaluation metrics."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame

from leasewatch.models.lease_types import held_out_accuracy, predict_lease_types
from leasewatch.models.renewals import predict_renewals, evaluate_auc
from leasewatch.rules import DEFAULT_RULES, Rules
from leasewatch.storage.tables import overwrite_table

logger = logging.getLogger(__name__)


def write_type_predictions(
    status_rows: DataFrame, output: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write ``type_predictions``, and record their holdout accuracy in ``type_accuracy``."""
    predictions = overwrite_table(
        predict_lease_types(status_rows, rules), f"{output}/type_predictions"
    )
    _write_metrics(held_out_accuracy(predictions), f"{output}/type_accuracy")
    return predictions


def write_renewal_predictions(
    export_rows: DataFrame, cutoff: datetime, output: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write ``renewal_predictions``, and record their AUC in ``renewal_quality``."""
    scored = predict_renewals(export_rows, cutoff, rules)
    predictions = overwrite_table(scored, f"{output}/renewal_predictions")
    _write_metrics(evaluate_auc(predictions), f"{output}/renewal_quality")
    return predictions


def _write_metrics(metrics: DataFrame, path: str) -> None:
    logger.info(
        "Stored in %s: %s", path, overwrite_table(metrics, path).first().asDict()
    )
