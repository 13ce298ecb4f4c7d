SELECT portfolio_id, exported_at, row_no, mandate_id, tenant, type_code, end_date
FROM export_lease_lines JOIN accepted_exports USING (portfolio_id, exported_at)
WHERE next_at IS NULL
