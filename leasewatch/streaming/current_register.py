"""Maintain each portfolio's current lease register from late, duplicate and out-of-order rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasewatch.operators.joins import lookup_join
from leasewatch.plans.exports import EXPORT_KEY, export_catalog, export_leases
from leasewatch.rules import DEFAULT_RULES, Rules
from leasewatch.sources.tables import SCHEMAS
from leasewatch.storage.scratch import checkpoint
from leasewatch.storage.tables import BatchLog, HashPartitioner, KeyedTable
from leasewatch.streaming.base import PORTFOLIO_BUCKETS, StreamingJob

_INDEX_SCHEMA = (
    "portfolio_id bigint, exported_at timestamp, batch_id bigint, rejected boolean"
)
_INDEX_KEYS = ("portfolio_id", "batch_id")


class CurrentRegister(StreamingJob):
    """Maintains the leases from each portfolio's latest accepted export.

    A late row can rename a tenant, or invalidate an export and restore the previous one, so all
    rows are logged, with an index from exports to batches. Each batch rebuilds only the portfolios
    whose current export it affects. Index and log reads are pruned to those portfolios'
    ``buckets``, and log reads are further limited to the batches containing their current exports.
    """

    source = "export_rows"
    schema = (
        "portfolio_id bigint, exported_at timestamp, row_no bigint, mandate_id string, "
        "tenant string, type_code string, end_date date"
    )
    keys = ("portfolio_id",)

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        rules: Rules = DEFAULT_RULES,
        buckets: HashPartitioner = PORTFOLIO_BUCKETS,
    ) -> None:
        super().__init__(spark, output, rules)
        self._buckets = buckets
        self._log = BatchLog(
            spark, f"{output}/export_rows", SCHEMAS[self.source], buckets
        )
        self._index = KeyedTable(
            spark, f"{output}/export_index", _INDEX_SCHEMA, _INDEX_KEYS, buckets=buckets
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._log.append(batch_df, batch_id)
        if not self._index.has_version(batch_id):
            index_entries = export_catalog(batch_df).withColumns(
                {
                    "batch_id": F.lit(batch_id).cast("bigint"),
                    "rejected": F.col("first_bad_row").isNotNull(),
                }
            )
            self._index.upsert(index_entries, version=batch_id)

        affected = checkpoint(self._affected_portfolios(batch_id))
        batch_ids = affected.select(F.explode("batch_ids"))
        log_df = self._log.read_named_in(batch_ids, self._buckets.touched_by(affected))
        leases = export_leases(
            lookup_join(log_df, affected, EXPORT_KEY, "semi"), self.rules
        )
        self.table.upsert(leases, cleared=affected, version=batch_id)

    def _affected_portfolios(self, batch_id: int) -> DataFrame:
        """Return portfolios whose current export, or a newer rejected one, has rows in the batch.

        Includes the current export's ``exported_at`` and ``batch_ids``, null if none is accepted.
        """
        portfolios = self._log.read([batch_id]).select("portfolio_id").distinct()
        index = self._index.read(self._buckets.touched_by(portfolios))
        exports = (
            index.join(portfolios, "portfolio_id", "semi")
            .groupBy(*EXPORT_KEY)
            .agg(
                F.bool_or("rejected").alias("rejected"),
                F.collect_set("batch_id").alias("batch_ids"),
            )
        )
        accepted_export = F.when(
            ~F.col("rejected"), F.struct("exported_at", "batch_ids")
        )
        batch_exported_at = F.when(
            F.array_contains("batch_ids", batch_id), F.col("exported_at")
        )
        return (
            exports.groupBy("portfolio_id")
            .agg(
                F.max(accepted_export).alias("current"),
                F.max(batch_exported_at).alias("touched"),
            )
            .filter(F.col("touched") >= F.coalesce("current.exported_at", "touched"))
            .select("portfolio_id", "current.*")
        )
