"""Infer the column layout of each portfolio's reports and use it to parse them.

Each role is inferred from the sheet's own cells. If the evidence is missing or ambiguous, as in a
very short sheet, inference falls back to a majority vote among sheets with the same header. The
vote applies only if it matches every role that the sheet resolves by itself, because columns may
have been moved without updating the header.

The header is the most populated row above a sheet's first record. During parsing, header labels
repeated at page breaks are set to null, and each row with a key starts a new record.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leasewatch.functions.dates import parse_date_lenient
from leasewatch.functions.notice import type_label
from leasewatch.functions.text import cell
from leasewatch.operators.blocks import join_by_block
from leasewatch.operators.joins import lookup_join
from leasewatch.plans.addresses import MANDATE_KEY, address_book
from leasewatch.plans.layout_evidence import find_role_candidates
from leasewatch.plans.tenants import get_leases_with_own_tenants
from leasewatch.plans.validation import BAD_END_DATE
from leasewatch.rules import AddressLayout, StatusLayout
from leasewatch.sources.sheets import Sheets
from leasewatch.storage.scratch import checkpoint

# Column roles for each report kind, in the order they appear in realigned rows.
_ROLES = {
    "status": ("status_key_cell", "tenant_cell", "type_cell", "end_date_cell"),
    "address": ("address_key_cell", "address_cell"),
}

# A label followed by a date, such as a mandate's start date, is not an address line.
_DATED_NOTE_PATTERN = (
    r"\A[^0-9]+ (?:[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2})\z"
)


def infer_layouts(sheets: Sheets) -> DataFrame:
    """Infer each portfolio's cell position for every role, and the header of each report.

    Roles with no evidence are null. If no leases can be parsed, ``problem`` gives the reason.
    """
    candidates = checkpoint(find_role_candidates(sheets))
    candidates_with_headers = checkpoint(
        _extract_header_lines(sheets, candidates).join(
            candidates, "portfolio_id", "left"
        )
    )

    layouts, columns = candidates_with_headers, []
    for kind, roles in _ROLES.items():
        header = f"{kind}_header"
        votes = [
            F.mode(_unambiguous_position(role), True).alias(f"voted_{role}")
            for role in roles
        ]
        majority = (
            candidates_with_headers.dropna(subset=header).groupBy(header).agg(*votes)
        )
        layouts = lookup_join(layouts, majority, [header], "left")
        conflicts = F.array(
            *(_unambiguous_position(role) != F.col(f"voted_{role}") for role in roles)
        )
        matches_majority = ~F.array_contains(conflicts, True).eqNullSafe(True)
        columns += [
            *(_resolve_position(role, matches_majority) for role in roles),
            header,
        ]
    problem = F.when(F.col("end_date_cell").isNull(), "no_dated_lines")
    problem = problem.when(F.col("status_key_cell").isNull(), "no_key_column")
    problem = F.when(F.col("has_status"), problem).otherwise("no_status")
    layouts = layouts.select("portfolio_id", *columns, "has_status")
    return layouts.withColumn("problem", problem).drop("has_status")


def realign_sheets(sheets: Sheets, layouts: DataFrame) -> Sheets:
    """Strip header text and convert the sheets to a common layout that all other plans can read."""
    rules = replace(
        sheets.rules,
        status_layout=StatusLayout(mandate=0, tenant=1, type_code=2, end_date=3),
        address_layout=AddressLayout(mandate=0, line=1),
        markers=(),
    )
    status_rows = _realign_rows(sheets.status_rows, layouts, "status")
    address_rows = _realign_rows(sheets.address_rows, layouts, "address")
    return Sheets(status_rows, address_rows, rules)


def extract_leases_with_inferred_layouts(sheets: Sheets) -> DataFrame:
    """Extract leases using each portfolio's inferred layout, with addresses where available.

    The tenant is taken only from the lease's own record. Nothing is dropped silently: ``problem``
    flags unparseable end dates, as well as the placeholder row of each portfolio without leases.
    """
    layouts = checkpoint(infer_layouts(sheets))
    aligned = realign_sheets(sheets, layouts)
    register = get_leases_with_own_tenants(aligned.status_rows, aligned.rules)
    roles = [*_ROLES["status"], *_ROLES["address"]]
    positions = layouts.select("portfolio_id", *roles)
    leases = join_by_block(
        register, positions, ["portfolio_id"], source=sheets.status_rows
    )
    leases = lookup_join(
        leases, address_book(aligned.address_rows, aligned.rules), MANDATE_KEY, "left"
    )
    label = type_label(sheets.rules).alias("type_label")
    problem = F.when(F.col("end_date").isNull(), BAD_END_DATE).alias("problem")
    leases = checkpoint(leases).select(
        *register.columns, "address", label, *roles, problem
    )

    portfolios_without_leases = layouts.join(
        leases.select("portfolio_id").distinct(), "portfolio_id", "anti"
    )
    reason = F.coalesce("problem", F.lit("no_leases")).alias("problem")
    portfolios_without_leases = portfolios_without_leases.select(
        "portfolio_id", *roles, reason
    )
    return leases.unionByName(portfolios_without_leases, allowMissingColumns=True)


def _unambiguous_position(role: str) -> Column:
    """Return the role's position if the sheet has exactly one candidate, otherwise null."""
    return F.when(F.array_size(role) == 1, F.get(role, 0))


def _resolve_position(role: str, matches_majority: Column) -> Column:
    voted_position = F.col(f"voted_{role}")
    is_compatible = F.get(role, 0).isNull() | F.array_contains(role, voted_position)
    return F.coalesce(
        F.when(matches_majority & is_compatible, voted_position), F.get(role, 0)
    ).alias(role)


def _extract_header_lines(sheets: Sheets, candidates: DataFrame) -> DataFrame:
    """Extract each portfolio's header labels, nulling cells with digits such as page numbers."""
    header_labels = F.transform(
        "cells", lambda text: F.when(~text.rlike("[0-9]"), text)
    )
    # A record may start with a building line above its first numbered line, so exclude rows with a key.
    has_key = F.exists(
        F.array_compact("cells"), lambda text: text.rlike(r"\A[^ 0-9]*+[0-9]\S*\z")
    )
    rows = sheets.all_rows().filter(~has_key).withColumn("cells", header_labels)
    rows = rows.withColumn("captions", F.size(F.array_compact("cells"))).filter(
        "captions > 1"
    )
    first_records = candidates.select(
        "portfolio_id", *(f"first_{kind}_record" for kind in _ROLES)
    )

    def select_header(kind: str) -> Column:
        is_above_data = (F.col("kind") == kind) & (
            F.col("row_no") < F.col(f"first_{kind}_record")
        )
        sort_key = F.when(is_above_data, F.struct("captions", "row_no"))
        return F.max_by("cells", sort_key).alias(f"{kind}_header")

    by_portfolio = lookup_join(rows, first_records, ["portfolio_id"]).groupBy(
        "portfolio_id"
    )
    has_status = F.bool_or(F.col("kind") == "status").alias("has_status")
    portfolios = sheets.all_rows().groupBy("portfolio_id").agg(has_status)
    return portfolios.join(
        by_portfolio.agg(*map(select_header, _ROLES)), "portfolio_id", "left"
    )


def _realign_rows(rows: DataFrame, layouts: DataFrame, kind: str) -> DataFrame:
    def extract_value(role: str) -> Column:
        text = cell(F.col(role))
        header_label = F.get(f"{kind}_header", F.col(role))
        # A repeated header label may be followed by a date, a number or a note in parentheses.
        suffix = F.substr(text, F.length(header_label) + 1)
        is_noise = text.startswith(header_label) & suffix.rlike(
            r"\A( [0-9/]+| \(.*\))?\z"
        )
        if role == "address_cell":
            is_noise |= text.rlike(_DATED_NOTE_PATTERN)
        if role == "end_date_cell":
            text = F.coalesce(
                F.date_format(parse_date_lenient(text), "dd/MM/yyyy"), text
            )
        return F.when(~is_noise.eqNullSafe(True), text)

    layout = layouts.select("portfolio_id", *_ROLES[kind], f"{kind}_header")
    return join_by_block(rows, layout, ["portfolio_id"]).select(
        "portfolio_id",
        "row_no",
        F.array(*map(extract_value, _ROLES[kind])).alias("cells"),
    )
