"""Test empty inputs for jobs that inspect their data before building the rest of the query plan."""

import pytest

from leasewatch.queries import archive, deliveries, inference, mail, streams
from tests.support.rows import write_tables


@pytest.mark.parametrize(
    "query",
    [
        deliveries.daily_reminder_run,
        mail.sent_alert_audit,
        archive.register_upsert,
        streams.stream_run_alerts,
        streams.stream_workbook_intake,
        streams.stream_current_register,
        inference.foreign_leases,
        inference.property_groups,
        inference.lease_type_imputation,
        inference.renewal_prediction,
    ],
)
def test_empty_tables_produce_empty_result(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path, {})).collect() == []
