"""Tables built from the archive of past status exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasewatch.operators.joins import lookup_join
from leasewatch.plans.exports import (
    EXPORT_KEY,
    TENANCY_KEY,
    accepted_exports,
    prune_rows_for_catalog,
    export_catalog,
    rejected_exports,
    tenancies,
)
from leasewatch.plans.history import build_lease_history
from leasewatch.rules import DEFAULT_RULES, Rules
from leasewatch.session import configured
from leasewatch.storage.scratch import checkpoint
from leasewatch.storage.tables import KeyedTable, overwrite_table

MASTER_SCHEMA = (
    "portfolio_id bigint, mandate_id string, tenant string, type_code string, end_date date, "
    "first_seen timestamp, last_seen timestamp, active boolean"
)
LATEST_EXPORTS_SCHEMA = "portfolio_id bigint, exported_at timestamp"

# Adaptive execution merges and splits partitions by their compressed size. Bare export keys can
# shrink a hundredfold, so at the usual sizes one task would sort many millions of them.
_KEY_ONLY_AQE_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256k",
}


def write_export_registers(
    export_rows: DataFrame, output: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Store the tenancies of all accepted exports, and list the ``rejected_exports``."""
    catalog = checkpoint(export_catalog(export_rows))
    overwrite_table(rejected_exports(catalog), f"{output}/rejected_exports")
    cleaned = tenancies(
        export_rows, accepted_exports(catalog).select(*EXPORT_KEY), rules
    )
    return overwrite_table(cleaned, f"{output}/export_registers")


def write_lease_history(
    export_rows: DataFrame, output: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Store every version of each tenancy's terms as ``lease_history``."""
    return overwrite_table(
        build_lease_history(export_rows, rules), f"{output}/lease_history"
    )


def master_table(spark: SparkSession, output: str) -> KeyedTable:
    """Every tenancy ever exported, with its latest terms and whether it is still ``active``."""
    return KeyedTable(spark, f"{output}/tenancies", MASTER_SCHEMA, ["portfolio_id"])


def merge_exports(
    export_rows: DataFrame, output: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Merge a load of complete exports into the master table, rewriting only their portfolios.

    Every column is a minimum or a maximum over export times. Loads may therefore come in any
    order, and repeating one, also after a stop between the two writes, does no harm.
    """
    spark = export_rows.sparkSession
    catalog = export_catalog(prune_rows_for_catalog(export_rows))
    with configured(spark, _KEY_ONLY_AQE_CONF):
        exports = checkpoint(accepted_exports(catalog).select(*EXPORT_KEY))

    # An export without leases ends all tenancies but leaves no trace among them, so each
    # portfolio's latest export is kept in a table of its own.
    clocks = KeyedTable(
        spark, f"{output}/latest_exports", LATEST_EXPORTS_SCHEMA, ["portfolio_id"]
    )
    known = clocks.read().join(exports, "portfolio_id", "semi").unionByName(exports)
    latest = known.groupBy("portfolio_id").agg(
        F.max("exported_at").alias("exported_at")
    )
    clocks.upsert(latest)

    master = master_table(spark, output)
    stored = lookup_join(master.read().drop("active"), latest, ["portfolio_id"], "semi")
    seen = {"first_seen": F.col("exported_at"), "last_seen": F.col("exported_at")}
    sightings = (
        tenancies(export_rows, exports, rules).withColumns(seen).select(*stored.columns)
    )
    merged = (
        stored.unionByName(sightings)
        .groupBy(*TENANCY_KEY)
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max(F.struct("last_seen", "type_code", "end_date")).alias("newest"),
        )
        .select(*TENANCY_KEY, "first_seen", "newest.*")
    )
    active = F.col("last_seen") == F.col("exported_at")
    master.upsert(
        lookup_join(merged, latest, ["portfolio_id"]).withColumn("active", active)
    )
    return master.read()
