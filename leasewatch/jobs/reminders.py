"""Jobs that write each portfolio's reminder to the ``outbox``."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasewatch.jobs.intake import load_delivery
from leasewatch.operators.joins import lookup_join
from leasewatch.plans.backlog import leases_with_address
from leasewatch.plans.messages import (
    compose_messages,
    build_envelopes,
    build_envelopes_from_sheets,
)
from leasewatch.plans.runs import find_unsent_portfolios
from leasewatch.plans.validation import filter_valid_portfolios
from leasewatch.rules import DEFAULT_RULES, Rules
from leasewatch.sources.discovery import get_status_sources
from leasewatch.sources.sheets import Sheets
from leasewatch.storage.outbox import Outbox
from leasewatch.storage.scratch import checkpoint
from leasewatch.storage.tables import overwrite_table


def run_daily_reminder(
    files: DataFrame,
    portfolios: DataFrame,
    as_of: date,
    output: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run the daily job end to end, from loading delivered workbooks to writing the outbox.

    ``files`` is the ``inbox_files`` table or the result of ``read_folders``. A portfolio with
    invalid workbooks gets no message, and the day's ``verdicts`` table records the reason. Every
    listed folder gets a verdict, and an unreachable folder keeps any message from an earlier run
    that day. Returns one row per portfolio with its stored verdict and message, excluding the body.
    """
    delivery = load_delivery(files, output, rules)
    verdicts = overwrite_table(
        delivery.verdicts, f"{output}/verdicts/{as_of.isoformat()}"
    )
    sources = get_status_sources(delivery.workbooks)
    envelopes = checkpoint(
        build_envelopes(filter_valid_portfolios(verdicts), portfolios, sources)
    )
    leases = leases_with_address(delivery.sheets)
    outbox = Outbox(files.sparkSession, f"{output}/outbox")
    messages = compose_messages(leases, envelopes, as_of, rules)
    outbox.replace_day(
        as_of, messages, sparing=delivery._replace(verdicts=verdicts).unreached()
    )
    return verdicts.select("portfolio_id", F.lit(as_of).alias("as_of"), "verdict").join(
        outbox.messages(as_of).drop("as_of"), "portfolio_id", "left"
    )


def write_digests(
    sheets: Sheets,
    portfolios: DataFrame,
    files: DataFrame,
    days: Sequence[date],
    output: str,
) -> DataFrame:
    """Compose and write the messages for each date in ``days``, in order, from stored sheets.

    ``files`` lists the portfolio folders. Returns the stored messages, excluding their bodies.
    """
    leases = leases_with_address(sheets)
    envelopes = checkpoint(build_envelopes_from_sheets(sheets, portfolios, files))
    if len(days) > 1:
        leases = checkpoint(leases)
    outbox = Outbox(portfolios.sparkSession, f"{output}/outbox")
    for as_of in days:
        outbox.replace_day(
            as_of, compose_messages(leases, envelopes, as_of, sheets.rules)
        )
    return outbox.messages(*days)


def resume_digests(
    sheets: Sheets,
    portfolios: DataFrame,
    files: DataFrame,
    runs: DataFrame,
    as_of: date,
    output: str,
) -> DataFrame:
    """Overwrite the day's outbox with the messages not marked as sent in the scheduler's log.

    Returns the stored messages with the day's attempts and the last delivery time before that day.
    """
    unsent = checkpoint(
        find_unsent_portfolios(
            build_envelopes_from_sheets(sheets, portfolios, files), runs, as_of
        )
    )
    leases = lookup_join(leases_with_address(sheets), unsent, ["portfolio_id"], "semi")
    outbox = Outbox(portfolios.sparkSession, f"{output}/outbox")
    outbox.replace_day(as_of, compose_messages(leases, unsent, as_of, sheets.rules))
    progress = unsent.select("portfolio_id", "attempts", "last_sent_at")
    return outbox.messages(as_of).join(progress, "portfolio_id")
