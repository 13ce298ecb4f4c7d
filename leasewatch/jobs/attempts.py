"""Run the daily job for all expected portfolios and log each attempt to detect outages."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasewatch.jobs.reminders import run_daily_reminder
from leasewatch.plans.validation import filter_valid_portfolios
from leasewatch.rules import DEFAULT_RULES, Rules
from leasewatch.storage.tables import KeyedTable

FOLDER_COLUMNS = ("folder_problem", "folder_error")

_ATTEMPTS_SCHEMA = (
    "portfolio_id bigint, attempt int, files_found bigint, verdict string, has_message boolean, "
    "due_count bigint, backlog_count bigint, run_failed boolean, "
    "folder_problem string, folder_error string"
)


class RunFailed(RuntimeError):
    """Raised when no portfolio passes validation in a reminder run."""


def attempts_table(spark: SparkSession, output: str, as_of: date) -> KeyedTable:
    """Return the log for ``as_of``, with one row per attempt (1-based) and expected portfolio."""
    return KeyedTable(
        spark, f"{output}/attempts/{as_of.isoformat()}", _ATTEMPTS_SCHEMA, ["attempt"]
    )


def attempt_daily_reminder(
    files: DataFrame,
    portfolios: DataFrame,
    as_of: date,
    output: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run the daily job for every portfolio in ``portfolios`` or ``files``, and log the attempt.

    ``files`` is the ``inbox_files`` table or the result of ``read_folders``. A portfolio without
    files gets the verdict ``no_files`` and keeps any message from an earlier attempt. Returns this
    attempt's logged rows. If no portfolio is valid, raises ``RunFailed`` after writing them.
    """
    expected_portfolios = portfolios.select(
        "portfolio_id",
        *(F.lit(None).cast("string").alias(name) for name in FOLDER_COLUMNS),
    )
    files = files.unionByName(expected_portfolios, allowMissingColumns=True)
    results = run_daily_reminder(files, portfolios, as_of, output, rules)
    file_stats = files.groupBy("portfolio_id").agg(
        F.count("path").alias("files_found"),
        *(F.max(name).alias(name) for name in FOLDER_COLUMNS),
    )

    attempt_log = attempts_table(files.sparkSession, output, as_of)
    attempt = attempt_log.next_version() + 1
    run_failed = filter_valid_portfolios(results).isEmpty()
    audit_cols = {
        "attempt": F.lit(attempt),
        "has_message": F.col("subject").isNotNull(),
        "run_failed": F.lit(run_failed),
    }
    attempt_log.upsert(results.join(file_stats, "portfolio_id").withColumns(audit_cols))
    if run_failed:
        raise RunFailed(
            f"No portfolio was ok in attempt {attempt}; see {attempt_log.folder}."
        )
    return attempt_log.read().filter(F.col("attempt") == attempt)
