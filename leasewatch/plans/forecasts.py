"""Forecast reminders for other dates or rules, assuming the sheets do not change.

Each plan reads the leases once and aggregates them by event date instead of rerunning the
reminder for each day.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leasewatch.functions.dates import explode_days, explode_months, month_start_from
from leasewatch.functions.notice import (
    in_notice,
    is_commercial,
    notice_date,
    is_alertable,
    should_send,
)
from leasewatch.plans.backlog import lease_terms_with_address, alerts_between
from leasewatch.plans.validation import get_ready_portfolios
from leasewatch.rules import Rules
from leasewatch.sources.sheets import Sheets

# Lease types listed in the documented notice rule. In practice, the rule is applied to all types.
LISTED_TYPES = ("0", "3", "4", "B", "C", "G")


def build_send_schedule(sheets: Sheets, first_day: date, last_day: date) -> DataFrame:
    """Return whether alerts are due and a message is sent, for each ready portfolio and day."""
    due_counts = (
        alerts_between(
            lease_terms_with_address(sheets), first_day, last_day, sheets.rules
        )
        .groupBy("portfolio_id", F.col("alert_date").alias("as_of"))
        .agg(F.count("*").alias("due_count"))
    )
    date_spine = get_ready_portfolios(sheets).withColumn(
        "as_of", explode_days(first_day, last_day)
    )
    return (
        date_spine.join(due_counts, ["portfolio_id", "as_of"], "left")
        .fillna(0, ["due_count"])
        .withColumns(
            {
                "has_due": F.col("due_count") > 0,
                "first_of_month": F.dayofmonth("as_of") == 1,
                "send": should_send(sheets.rules),
            }
        )
    )


def build_alert_calendar(sheets: Sheets, first_day: date, last_day: date) -> DataFrame:
    """Return daily alert counts and a running total per portfolio, omitting days without alerts."""
    daily_counts = (
        alerts_between(
            lease_terms_with_address(sheets), first_day, last_day, sheets.rules
        )
        .groupBy("portfolio_id", "alert_date")
        .agg(
            F.count_if(F.col("reason") == "notice").alias("notices"),
            F.count_if(F.col("reason") == "end").alias("endings"),
            F.count_if(is_commercial(sheets.rules)).alias("commercial"),
        )
    )
    running_window = Window.partitionBy("portfolio_id").orderBy("alert_date")
    return daily_counts.withColumn(
        "alerts_so_far", F.sum(F.col("notices") + F.col("endings")).over(running_window)
    )


def compute_backlog_trend(
    sheets: Sheets, first_month: date, last_month: date
) -> DataFrame:
    """Return each portfolio's month-start backlog size and new entries since the previous month."""
    # Clamp out-of-range months to one bucket on each side to keep each portfolio's count map small.
    month_before = F.add_months(F.lit(first_month), -1)
    month = F.greatest(month_start_from(notice_date(sheets.rules)), month_before)
    month = F.least(month, F.add_months(F.lit(last_month), 1))
    monthly_counts = (
        lease_terms_with_address(sheets)
        .groupBy("portfolio_id", month.alias("month"))
        .count()
        .groupBy("portfolio_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("month", "count"))).alias(
                "by_month"
            )
        )
    )
    entered_count = F.zeroifnull(F.try_element_at("by_month", "as_of"))
    opening_count = F.zeroifnull(F.try_element_at("by_month", month_before))
    running_window = Window.partitionBy("portfolio_id").orderBy("as_of")
    return monthly_counts.withColumn(
        "as_of", explode_months(first_month, last_month)
    ).select(
        "portfolio_id",
        "as_of",
        (opening_count + F.sum(entered_count).over(running_window)).alias(
            "backlog_count"
        ),
        entered_count.alias("entered"),
    )


def build_reminder_timeline(sheets: Sheets) -> DataFrame:
    """Split the full date range into periods at each ready portfolio's notice and end dates.

    ``backlog_count`` applies from a period's ``first_day`` through its ``last_day``; ``due_count``
    applies to the first day only. Periods per portfolio are bounded by the number of calendar days.
    """
    rules = sheets.rules
    min_date, max_date = (
        F.lit(day.isoformat()).cast("date") for day in (date.min, date.max)
    )
    events = F.stack(
        F.lit(2), notice_date(rules), F.lit(True), "end_date", F.lit(False)
    )
    lease_events = lease_terms_with_address(sheets).select(
        "portfolio_id",
        is_alertable(rules).alias("alerts"),
        events.alias("day", "enters"),
    )
    start_events = get_ready_portfolios(sheets).withColumns(
        {"day": min_date, "ready": F.lit(True)}
    )
    daily_counts = (
        lease_events.unionByName(start_events, allowMissingColumns=True)
        .groupBy("portfolio_id", F.col("day").alias("first_day"))
        .agg(
            F.count_if("alerts").alias("due_count"),
            F.count_if("enters").alias("entered"),
            F.bool_or("ready").alias("ready"),
        )
        .withColumn(
            "ready", F.bool_or("ready").over(Window.partitionBy("portfolio_id"))
        )
        .filter("ready")
    )
    period_window = Window.partitionBy("portfolio_id").orderBy("first_day")
    return daily_counts.select(
        "portfolio_id",
        "first_day",
        F.coalesce(
            F.date_sub(F.lead("first_day").over(period_window), 1), max_date
        ).alias("last_day"),
        "due_count",
        F.sum("entered").over(period_window).alias("backlog_count"),
    )


def build_notice_scenarios(rules: Rules) -> dict[str, Column]:
    """Return a notice date expression for each named interpretation of the notice rule."""
    month_offset = F.when(is_commercial(rules), 30).otherwise(-8)
    return {
        "default": notice_date(rules),
        "calendar_months": F.add_months("end_date", month_offset),
        "listed_types": F.when(
            F.col("type_code").isin(*LISTED_TYPES), notice_date(rules)
        ),
    }


def compare_notice_scenarios(
    sheets: Sheets, as_of: date, scenarios: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return backlog size per portfolio and scenario, with gains and losses versus current rules."""
    in_baseline = in_notice(as_of, sheets.rules)
    scenario_metrics = []
    for name, scenario_date in (
        scenarios or build_notice_scenarios(sheets.rules)
    ).items():
        in_scenario = F.coalesce(scenario_date <= F.lit(as_of), F.lit(False))
        scenario_metrics.append(
            F.struct(
                F.lit(name).alias("scenario"),
                F.count_if(in_scenario).alias("backlog_count"),
                F.count_if(in_scenario & ~in_baseline).alias("gained"),
                F.count_if(~in_scenario & in_baseline).alias("lost"),
            )
        )
    metrics_df = (
        lease_terms_with_address(sheets)
        .groupBy("portfolio_id")
        .agg(F.array(*scenario_metrics).alias("all"))
    )
    return metrics_df.select("portfolio_id", F.inline("all"))
