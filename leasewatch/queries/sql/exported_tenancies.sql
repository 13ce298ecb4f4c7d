SELECT *, count(*) OVER tenancy AS leases
FROM export_lease_lines JOIN accepted_exports USING (portfolio_id, exported_at)
WINDOW tenancy AS (PARTITION BY portfolio_id, exported_at, mandate_id, tenant)
QUALIFY row_number() OVER (tenancy ORDER BY end_date DESC, row_no) = 1
