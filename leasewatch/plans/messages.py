"""Compose the reminder message for each portfolio.

Backlog entries never expire, so a message can exceed Spark's size limit for a single value. Each
body is therefore built in numbered parts that form the complete HTML when concatenated in order.
A typical message has one part; a very large one is built by many tasks in parallel.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasewatch.functions.aggregates import concat_ordered
from leasewatch.functions.markup import escape, table_row
from leasewatch.functions.notice import should_send
from leasewatch.operators.joins import lookup_join
from leasewatch.operators.ranking import with_row_numbers, page_number
from leasewatch.plans.backlog import report_order
from leasewatch.plans.rendering import (
    DUE,
    TABLE_END,
    TABLE_START,
    build_report_lines,
    format_report_cells,
)
from leasewatch.plans.validation import get_ready_portfolios
from leasewatch.rules import Rules
from leasewatch.sources.discovery import select_report_files, get_status_sources
from leasewatch.sources.sheets import Sheets

SUBJECT = "Rappel automatique - Baux bientôt arrivés à expiration"
LINES_PER_PART = 10_000

# Sections of the message body, in output order.
_OPENING, _DUE_ROWS, _BETWEEN, _BACKLOG_ROWS, _CLOSING = range(5)

_OPENING_HTML = f"""<!DOCTYPE html>
<html lang="fr"><head><meta charset="utf-8"><title>{SUBJECT}</title></head><body>
<p>Bonjour, voici le point du jour sur les échéances de votre portefeuille.</p>
<h3>Alertes du jour</h3>
{TABLE_START}"""

_BETWEEN_HTML = f"""{TABLE_END}
<h3>Tous les baux à traiter</h3>
{TABLE_START}"""

_CLOSING_HTML = f"""{TABLE_END}
<p>Source : <b>%s</b>, enregistrée le <b>%s</b>. Un export plus récent actualisera ces listes.</p>
</body></html>"""


def build_envelopes(
    ready_portfolios: DataFrame, portfolios: DataFrame, sources: DataFrame
) -> DataFrame:
    """Build each message's metadata: sender, recipient, subject and source workbook."""
    return (
        ready_portfolios.join(portfolios, "portfolio_id", "left")
        .join(sources, "portfolio_id", "left")
        .withColumn("subject", F.lit(SUBJECT))
        .select(
            "portfolio_id",
            "sender",
            "recipient",
            "subject",
            "source_path",
            "source_date",
        )
    )


def build_envelopes_from_sheets(
    sheets: Sheets, portfolios: DataFrame, files: DataFrame
) -> DataFrame:
    """Build envelopes for portfolios whose stored sheets are valid, using their file listing."""
    return build_envelopes(
        get_ready_portfolios(sheets),
        portfolios,
        get_status_sources(select_report_files(files)),
    )


def compose_messages(
    leases: DataFrame,
    envelopes: DataFrame,
    as_of: date,
    rules: Rules,
    lines_per_part: int = LINES_PER_PART,
) -> DataFrame:
    """Return one row per part of each message that should be sent on ``as_of`` under ``rules``.

    Each row includes the envelope columns, the due and backlog counts, ``part_no``, ``part_count``
    and its chunk of the body in ``html``.
    """
    section_order = F.col("stage")
    row_section = F.when(F.col("section") == DUE, _DUE_ROWS).otherwise(_BACKLOG_ROWS)
    rows = build_report_lines(leases, as_of, rules).withColumn("stage", row_section)
    lines = with_row_numbers(
        rows.unionByName(_render_body_fragments(envelopes), allowMissingColumns=True),
        ["portfolio_id"],
        [section_order, *report_order()],
        "line_no",
        due_count=section_order == _DUE_ROWS,
        backlog_count=section_order == _BACKLOG_ROWS,
        line_count=F.lit(True),
    )
    part_no, part_count = (
        page_number(name, lines_per_part) for name in ("line_no", "line_count")
    )
    html = F.concat(
        F.coalesce("prose", table_row(format_report_cells(rules))), F.lit("\n")
    )
    parts = (
        lines.withColumns(
            {"as_of": F.lit(as_of), "part_no": part_no, "part_count": part_count}
        )
        .filter(should_send(rules))
        .groupBy(
            "portfolio_id",
            "as_of",
            "due_count",
            "backlog_count",
            "part_no",
            "part_count",
        )
        .agg(concat_ordered(html, "line_no").alias("html"))
    )
    return lookup_join(parts, envelopes, ["portfolio_id"])


def _render_body_fragments(envelopes: DataFrame) -> DataFrame:
    """Render the three HTML fragments that go before, between and after a message's table rows."""
    source_fields = [
        escape(F.col(name), null_as="?") for name in ("source_path", "source_date")
    ]
    fragments = F.stack(
        F.lit(3),
        *(F.lit(_OPENING), F.lit(_OPENING_HTML)),
        *(F.lit(_BETWEEN), F.lit(_BETWEEN_HTML)),
        *(F.lit(_CLOSING), F.format_string(_CLOSING_HTML, *source_fields)),
    )
    return envelopes.select("portfolio_id", fragments.alias("stage", "prose"))
