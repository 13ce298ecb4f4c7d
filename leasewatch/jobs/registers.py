"""Jobs that rebuild and incrementally update the lease register and address book."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasewatch.jobs.intake import load_delivery
from leasewatch.operators.joins import lookup_join
from leasewatch.plans.addresses import MANDATE_KEY, address_book
from leasewatch.plans.register import get_invalid_leases, lease_register
from leasewatch.plans.validation import OK, filter_valid_portfolios
from leasewatch.rules import DEFAULT_RULES, Rules
from leasewatch.sources.discovery import match_report_kinds
from leasewatch.storage.scratch import checkpoint
from leasewatch.storage.tables import KeyedTable, overwrite_table

REGISTER_SCHEMA = (
    "portfolio_id bigint, row_no bigint, mandate_id string, tenant string, type_code string, "
    "end_date date, origin string"
)
ADDRESS_BOOK_SCHEMA = "portfolio_id bigint, mandate_id string, address string, old_address string, action string"


def register_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the register table. ``origin`` shows whether a portfolio's rows came from a delivery."""
    return KeyedTable(spark, f"{output}/register", REGISTER_SCHEMA, ["portfolio_id"])


def address_book_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the address book table. ``action`` holds the result of a mandate's latest upsert."""
    return KeyedTable(spark, f"{output}/address_book", ADDRESS_BOOK_SCHEMA, MANDATE_KEY)


def write_register(
    status_rows: DataFrame, output: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rebuild the ``register``, and quarantine the ``invalid_leases`` that block portfolios."""
    overwrite_table(get_invalid_leases(status_rows, rules), f"{output}/invalid_leases")
    table = register_table(status_rows.sparkSession, output)
    table.replace(
        lease_register(status_rows, rules).withColumn("origin", F.lit("stored"))
    )
    return table.read()


def refresh_register(
    files: DataFrame, output: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Overwrite the leases of each portfolio with a valid delivery, even one with no leases.

    Portfolios that fail validation keep their leases and are recorded in ``rejected_deliveries``.
    """
    delivery = load_delivery(files, output, rules)
    verdicts = checkpoint(delivery.verdicts)
    overwrite_table(
        verdicts.filter(F.col("verdict") != OK), f"{output}/rejected_deliveries"
    )
    leases = lease_register(delivery.sheets.status_rows, rules)
    valid_leases = lookup_join(
        leases, filter_valid_portfolios(verdicts), ["portfolio_id"], "semi"
    )
    table = register_table(files.sparkSession, output)
    table.upsert(
        valid_leases.withColumn("origin", F.lit("delivered")),
        cleared=filter_valid_portfolios(verdicts),
    )
    return table.read()


def write_address_book(
    address_rows: DataFrame, output: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rebuild the ``address_book`` table."""
    default_cols = {"old_address": F.lit(None).cast("string"), "action": F.lit("kept")}
    table = address_book_table(address_rows.sparkSession, output)
    table.replace(address_book(address_rows, rules).withColumns(default_cols))
    return table.read()


def upsert_addresses(
    files: DataFrame, output: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Upsert addresses from the delivered reports without deleting existing rows."""
    address_files = files.filter(F.array_contains(match_report_kinds(), "address"))
    incoming = address_book(
        load_delivery(address_files, output, rules).sheets.address_rows, rules
    )
    table = address_book_table(files.sparkSession, output)
    existing = table.read().select(
        *MANDATE_KEY, F.col("address").alias("stored_address")
    )
    is_changed = F.col("stored_address") != F.col("address")
    change_cols = {
        "old_address": F.when(is_changed, F.col("stored_address")),
        "action": F.when(is_changed, "updated")
        .when(~is_changed, "unchanged")
        .otherwise("inserted"),
    }
    table.upsert(
        incoming.join(existing, list(MANDATE_KEY), "left").withColumns(change_cols)
    )
    return table.read()
