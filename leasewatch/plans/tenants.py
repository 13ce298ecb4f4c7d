"""Trace tenant names to their source rows and aggregate leases by tenant across portfolios."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leasewatch.functions.notice import in_notice, notice_date
from leasewatch.functions.text import name_key
from leasewatch.operators.blocks import with_next_values
from leasewatch.plans.register import LEASE_COLUMNS, is_invalid_lease, parse_status_rows
from leasewatch.rules import DEFAULT_RULES, Rules


def trace_tenant_origins(
    status_rows: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return every lease row with its tenant and that name's ``source_row`` and ``origin``.

    The origin is ``own`` (the same row), ``below`` (a later row of the same record), ``borrowed``
    (a later record) or ``none`` (no name found).
    """
    leases = _resolve_tenant_origins(parse_status_rows(status_rows, rules))
    return leases.select(
        "portfolio_id", "row_no", "mandate_id", "tenant", "source_row", "origin"
    )


def get_leases_with_own_tenants(
    status_rows: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return every lease row, valid or not. The tenant is null unless its own record has one."""
    leases = _resolve_tenant_origins(parse_status_rows(status_rows, rules))
    tenant = F.when(F.col("origin") != "borrowed", F.col("tenant"))
    return leases.withColumn("tenant", tenant).select("portfolio_id", *LEASE_COLUMNS)


def get_leases_with_name_keys(
    status_rows: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return accepted leases with a ``name_key``, null if the name is blank or from another record."""
    tenant_key = F.when(F.col("origin").isin("own", "below"), name_key(F.col("tenant")))
    parsed = parse_status_rows(status_rows, rules)
    return _resolve_tenant_origins(parsed, stop_at=is_invalid_lease()).select(
        "portfolio_id",
        "mandate_id",
        "type_code",
        "end_date",
        tenant_key.alias("name_key"),
    )


def named_leases(status_rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return accepted leases with a non-blank tenant name in their own record."""
    return get_leases_with_name_keys(status_rows, rules).filter(
        F.col("name_key").isNotNull()
    )


def compute_tenant_exposure(
    status_rows: DataFrame, as_of: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return tenants with multiple leases, their in-notice count and their next notice date."""
    is_in_notice = in_notice(as_of, rules)
    tenants = (
        named_leases(status_rows, rules)
        .groupBy("name_key")
        .agg(
            F.count("*").alias("leases"),
            F.count_distinct("portfolio_id").alias("portfolio_count"),
            F.count_if(is_in_notice).alias("in_notice"),
            F.min(F.when(~is_in_notice, notice_date(rules))).alias("next_notice"),
        )
    )
    return tenants.filter(F.col("leases") > 1)


def estimate_tenant_counts_by_year(
    status_rows: DataFrame, rules: Rules = DEFAULT_RULES, precision: int = 15
) -> DataFrame:
    """Estimate yearly and cumulative distinct tenant counts by lease end year.

    Each year gets a HyperLogLog sketch of ``2 ** precision`` registers, for a standard error of
    about 0.6% by default. The cumulative union processes one sketch per year, not the lease rows.
    """
    yearly_sketches = (
        named_leases(status_rows, rules)
        .groupBy(F.year("end_date").alias("end_year"))
        .agg(
            F.count("*").alias("leases"),
            F.hll_sketch_agg("name_key", precision).alias("names"),
        )
    )
    cumulative_sketch = F.hll_union_agg("names").over(Window.orderBy("end_year"))
    return yearly_sketches.select(
        "end_year",
        "leases",
        F.hll_sketch_estimate("names").alias("tenants"),
        F.hll_sketch_estimate(cumulative_sketch).alias("tenants_so_far"),
    )


def _resolve_tenant_origins(
    parsed: DataFrame, stop_at: Column | None = None
) -> DataFrame:
    has_key = F.col("mandate_id").isNotNull()
    has_name = F.col("tenant").isNotNull()
    lookahead_columns = {
        "name_below": F.col("tenant"),
        "name_row": F.when(has_name, F.col("row_no")),
        "key_comes_first": F.when(has_key | has_name, has_key),
    }
    origin = (
        F.when(has_name, "own")
        .when(F.col("name_below").isNull(), "none")
        .when(F.col("key_comes_first"), "borrowed")
        .otherwise("below")
    )
    resolved_columns = {
        "tenant": F.coalesce("tenant", "name_below"),
        "source_row": F.when(has_name, F.col("row_no")).otherwise(F.col("name_row")),
        "origin": origin,
    }
    with_lookahead = with_next_values(
        parsed, lookahead_columns, ["portfolio_id"], drop_groups_where=stop_at
    )
    return with_lookahead.filter("is_lease").withColumns(resolved_columns)
