"""How tenancies develop from one accepted export to the next.

The windows here run over one tenancy, which has at most one row per export, so a huge portfolio
is spread over all tasks.
"""

from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from leasewatch.functions.dates import explode_months, month_start_from, utc_date
from leasewatch.functions.notice import in_notice, notice_date
from leasewatch.plans.exports import (
    EXPORT_KEY,
    TENANCY_KEY,
    accepted_exports,
    export_catalog,
    tenancies,
)
from leasewatch.rules import DEFAULT_RULES, Rules


def tenancy_window() -> WindowSpec:
    """One tenancy's rows, from its first export to its last."""
    return Window.partitionBy(*TENANCY_KEY).orderBy("exported_at")


def build_tenancy_timeline(
    export_rows: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Each tenancy in each accepted export, beside its terms in the neighbouring exports.

    ``terms``, ``before`` and ``after`` hold a type code and an end date. The last two are null
    where the previous or next export lacks the tenancy, or does not exist.
    """
    rows = tenancies(export_rows, accepted_exports(export_catalog(export_rows)), rules)
    window = tenancy_window()
    was_in_previous = F.lag("exported_at").over(window) == F.col("previous_at")
    is_in_next = F.lead("exported_at").over(window) == F.col("next_at")
    return rows.withColumn("terms", F.struct("type_code", "end_date")).withColumns(
        {
            "before": F.when(was_in_previous, F.lag("terms").over(window)),
            "after": F.when(is_in_next, F.lead("terms").over(window)),
        }
    )


def detect_export_changes(
    export_rows: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """The tenancies that were added, removed, extended, shortened or retyped by each export."""
    # A row tells what its own export changed, and whether the next one drops the tenancy.
    step_in = ("previous_at", "exported_at", "before", "terms")
    step_out = (
        "exported_at",
        F.when(F.col("after").isNull(), F.col("next_at")),
        "terms",
        "after",
    )
    steps = build_tenancy_timeline(export_rows, rules).select(
        *TENANCY_KEY,
        F.stack(F.lit(2), *step_in, *step_out).alias("earlier", "later", "old", "new")
    )
    change_kind = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(F.col("new.end_date") > F.col("old.end_date"), "extended")
        .when(F.col("new.end_date") < F.col("old.end_date"), "shortened")
        .when(F.col("new.type_code").eqNullSafe(F.col("old.type_code")), None)
        .otherwise("retyped")
    )
    return steps.select(
        "portfolio_id",
        F.col("later").alias("exported_at"),
        "mandate_id",
        "tenant",
        F.col("earlier").alias("previous_at"),
        change_kind.alias("change_kind"),
        F.col("old.type_code").alias("old_type"),
        F.col("new.type_code").alias("new_type"),
        F.col("old.end_date").alias("old_end"),
        F.col("new.end_date").alias("new_end"),
    ).dropna(subset=["previous_at", "exported_at", "change_kind"])


def build_lease_history(
    export_rows: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Every version of each tenancy's terms, valid from one export until just before another."""
    starts_version = ~F.col("terms").eqNullSafe(F.col("before"))
    return (
        build_tenancy_timeline(export_rows, rules)
        .withColumn(
            "version_no", F.count_if(starts_version).over(tenancy_window()).cast("int")
        )
        .groupBy(*TENANCY_KEY, "version_no", "type_code", "end_date")
        .agg(
            F.min("exported_at").alias("valid_from"),
            F.max_by("next_at", "exported_at").alias("valid_to"),
        )
    )


def notice_cases(timeline: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The timeline's rows that were in notice when exported, with their ``outcome``.

    By the next export a case is ``extended``, ``removed`` or still ``waiting``. The outcome is
    null until there is a next export.
    """
    outcome = (
        F.when(F.col("after.end_date") > F.col("end_date"), "extended")
        .when(F.col("after").isNotNull(), "waiting")
        .when(F.col("next_at").isNotNull(), "removed")
    )
    return timeline.filter(in_notice(utc_date("exported_at"), rules)).withColumn(
        "outcome", outcome
    )


def compute_renewal_rates(
    export_rows: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """By lease type, what became of the tenancies in notice by the next export."""
    cases = notice_cases(build_tenancy_timeline(export_rows, rules), rules).dropna(
        subset="outcome"
    )
    outcomes = [
        F.count_if(F.col("outcome") == outcome).alias(outcome)
        for outcome in ("extended", "removed", "waiting")
    ]
    by_type = cases.groupBy("type_code").agg(F.count("*").alias("cases"), *outcomes)
    return by_type.withColumn("renewal_rate", F.col("extended") / F.col("cases"))


def compute_point_in_time_backlog(
    export_rows: DataFrame,
    first_month: date,
    last_month: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """On the first of each month, the tenancies in notice by the newest export that had arrived."""
    exports = accepted_exports(export_catalog(export_rows))
    known = (
        exports.withColumn("as_of", explode_months(first_month, last_month))
        .filter(utc_date("complete_at") < F.col("as_of"))
        .groupBy("portfolio_id", "as_of")
        .agg(F.max("exported_at").alias("exported_at"))
    )
    # Counting by month first leaves a few rows per export, however many tenancies it holds.
    month = F.greatest(month_start_from(notice_date(rules)), F.lit(first_month))
    entries = (
        tenancies(export_rows, exports, rules)
        .groupBy(
            *EXPORT_KEY, F.when(month <= last_month, month).alias("in_notice_from")
        )
        .count()
    )
    waiting = F.when(F.col("in_notice_from") <= F.col("as_of"), F.col("count"))
    return (
        known.join(entries, list(EXPORT_KEY), "left")
        .groupBy("portfolio_id", "as_of", "exported_at")
        .agg(F.sum("count").alias("tenancies"), F.sum(waiting).alias("in_notice"))
        .fillna(0, ["tenancies", "in_notice"])
    )
