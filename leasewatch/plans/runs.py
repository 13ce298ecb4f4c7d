"""What the scheduler's log says about the reminders that went out, and those that did not."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leasewatch.functions.dates import explode_days, utc_date
from leasewatch.operators.blocks import anti_join_by_block
from leasewatch.operators.joins import as_of_join, lookup_join
from leasewatch.plans.backlog import (
    LEASE_DETAIL_COLUMNS,
    alerts_with_address,
    alerts_between,
)
from leasewatch.plans.exports import (
    EXPORT_KEY,
    accepted_exports,
    export_catalog,
    export_lines,
    tenancies,
)
from leasewatch.rules import DEFAULT_RULES, Rules
from leasewatch.sources.sheets import Sheets
from leasewatch.storage.scratch import checkpoint

_COMPARED_EXPORT_COLUMNS = ("used_at", "latest_at")


def summarize_runs_by_day(runs: DataFrame) -> DataFrame:
    """Each portfolio's ``attempts`` by ``day``, and when its last successful run started."""
    sent_at = F.when(F.col("outcome") == "sent", F.col("started_at"))
    return runs.groupBy("portfolio_id", utc_date("started_at").alias("day")).agg(
        F.count_distinct("run_id").alias("attempts"), F.max(sent_at).alias("sent_at")
    )


def find_unsent_portfolios(
    portfolios: DataFrame, runs: DataFrame, as_of: date
) -> DataFrame:
    """The portfolios still owed that day's message, with their attempts and last delivery."""
    is_today = F.col("day") == as_of
    progress = (
        summarize_runs_by_day(runs)
        .filter(F.col("day") <= as_of)
        .groupBy("portfolio_id")
        .agg(
            F.bool_or(is_today & F.col("sent_at").isNotNull()).alias("done"),
            F.sum(F.when(is_today, F.col("attempts"))).alias("attempts"),
            F.max("sent_at").alias("last_sent_at"),
        )
    )
    return (
        portfolios.join(progress, "portfolio_id", "left")
        .fillna({"done": False, "attempts": 0})
        .filter(~F.col("done"))
        .drop("done")
    )


def find_run_gaps(
    runs: DataFrame, portfolios: DataFrame, first: date, last: date
) -> DataFrame:
    """The longest stretches of days in the span on which a portfolio got no reminder."""
    days = portfolios.select("portfolio_id", explode_days(first, last).alias("day"))
    logged = summarize_runs_by_day(runs).filter(F.col("day").between(first, last))
    missed = days.join(logged, ["portfolio_id", "day"], "left").filter(
        F.col("sent_at").isNull()
    )
    # Consecutive days keep the same distance to their own rank.
    rank = F.row_number().over(Window.partitionBy("portfolio_id").orderBy("day"))
    return (
        missed.withColumn("stretch", F.date_sub("day", rank))
        .groupBy("portfolio_id", "stretch")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").cast("int").alias("missed_days"),
            F.zeroifnull(F.sum("attempts")).alias("attempts"),
        )
        .drop("stretch")
    )


def find_missed_alerts(
    sheets: Sheets, runs: DataFrame, since: date, as_of: date
) -> DataFrame:
    """The alerts of the days from ``since`` until yesterday on which no reminder went out."""
    yesterday = as_of - timedelta(days=1)
    alerts = alerts_with_address(sheets, since, yesterday)
    delivered = (
        summarize_runs_by_day(runs)
        .filter(F.col("sent_at").isNotNull() & F.col("day").between(since, yesterday))
        .select("portfolio_id", F.col("day").alias("alert_date"))
    )
    return lookup_join(
        alerts, delivered, ["portfolio_id", "alert_date"], "anti"
    ).select(
        "portfolio_id",
        "row_no",
        *LEASE_DETAIL_COLUMNS,
        "end_date",
        "reason",
        F.col("alert_date").alias("missed_on"),
        F.datediff(F.lit(as_of), "alert_date").alias("days_late"),
    )


def compute_run_source_ages(runs: DataFrame, export_rows: DataFrame) -> DataFrame:
    """Every launch with the newest export that was complete when it started, and that one's age."""
    by_arrival = Window.partitionBy("portfolio_id").orderBy("complete_at")
    newest = export_catalog(export_rows).select(
        "portfolio_id",
        "complete_at",
        F.max("exported_at").over(by_arrival).alias("exported_at"),
    )
    launches = runs.select("run_id", "portfolio_id", "started_at").distinct()
    matched = as_of_join(
        launches, newest, ["portfolio_id"], "started_at", "complete_at"
    )
    age = F.datediff(utc_date("started_at"), utc_date("exported_at"))
    return matched.withColumn("age_days", age)


def audit_sent_alerts(
    runs: DataFrame, export_rows: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """The alerts of each sent reminder by the export it had, against those by the latest export.

    An alert is ``confirmed`` if both exports raise it, ``outdated`` if only the used one does and
    ``missed`` if only the latest does. It is ``unchecked`` while no later export exists.
    """
    exports = checkpoint(accepted_exports(export_catalog(export_rows)))
    first, last = runs.agg(
        F.min(utc_date("started_at")), F.max(utc_date("started_at"))
    ).first()
    needed = _prune_export_rows(export_rows, exports, first, rules)
    held = tenancies(needed, exports.select(*EXPORT_KEY), rules)
    due = alerts_between(held, first, last, rules).withColumnRenamed(
        "alert_date", "as_of"
    )
    alerts = checkpoint(
        due.select(*EXPORT_KEY, "as_of", "mandate_id", "tenant", "reason", "end_date")
    )

    # A day on which no export raises an alert gives no rows, whichever export its reminder had.
    dated_runs = runs.withColumn("as_of", utc_date("started_at"))
    on_alert_days = lookup_join(dated_runs, alerts, ["portfolio_id", "as_of"], "semi")
    compared = F.explode(F.array_distinct(F.array(*_COMPARED_EXPORT_COLUMNS)))
    reminders = _get_sent_reminders(on_alert_days, exports).withColumn(
        "exported_at", compared
    )

    in_used, in_latest = (
        F.bool_or(F.col("exported_at") == F.col(at)) for at in _COMPARED_EXPORT_COLUMNS
    )
    finding = (
        F.when(F.col("used_at") == F.col("latest_at"), "unchecked")
        .when(in_used & in_latest, "confirmed")
        .when(in_used, "outdated")
        .otherwise("missed")
    )
    # Both sides grow with the input, so neither is held in memory as a broadcast.
    return (
        lookup_join(alerts, reminders.hint("merge"), [*EXPORT_KEY, "as_of"])
        .groupBy(
            "portfolio_id",
            "as_of",
            "mandate_id",
            "tenant",
            "reason",
            "end_date",
            *_COMPARED_EXPORT_COLUMNS,
        )
        .agg(finding.alias("finding"))
    )


def _prune_export_rows(
    export_rows: DataFrame, exports: DataFrame, first: date | None, rules: Rules
) -> DataFrame:
    """The feed without the rows that cannot matter to any reminder from the day ``first`` on.

    An export is never compared if a newer one was complete before that day. A lease that ended too
    early for an alert cannot outlast one that raises it, but its row may still name a tenant.
    """
    arrived = F.when(utc_date("complete_at") < first, F.col("exported_at"))
    newest = F.max(arrived).over(Window.partitionBy("portfolio_id")).alias("newest")
    superseded = exports.select(*EXPORT_KEY, newest).filter(
        F.col("exported_at") < F.col("newest")
    )
    lines = export_lines(anti_join_by_block(export_rows, superseded, EXPORT_KEY), rules)

    commercial_days = rules.commercial_notice_days if rules.alert_commercial else 0
    last_alert = F.date_add(
        "end_date", max(0, rules.standard_notice_days, commercial_days)
    )
    return lines.filter(F.col("tenant").isNotNull() | (last_alert >= first))


def _get_sent_reminders(runs: DataFrame, exports: DataFrame) -> DataFrame:
    """Each day's first sent run with the newest export complete by then, and the newest of all."""
    portfolio = Window.partitionBy("portfolio_id")
    newest = exports.select(
        "portfolio_id",
        "complete_at",
        F.max("exported_at").over(portfolio.orderBy("complete_at")).alias("used_at"),
        F.max("exported_at").over(portfolio).alias("latest_at"),
    )
    sent = (
        runs.filter(F.col("outcome") == "sent")
        .groupBy("portfolio_id", utc_date("started_at").alias("as_of"))
        .agg(F.min("started_at").alias("started_at"))
    )
    # The join reads its events twice.
    matched = as_of_join(
        checkpoint(sent), newest, ["portfolio_id"], "started_at", "complete_at"
    )
    return matched.filter(F.col("used_at").isNotNull()).drop("started_at")
