SELECT lease.*, trim(regexp_replace(lower(lease.tenant), '[ \x{A0}]+', ' ', 'g'), ' ') AS name_key
FROM dated_leases AS lease JOIN tenant_fill_audit USING (portfolio_id, row_no)
WHERE origin IN ('own', 'below') AND name_key <> ''
