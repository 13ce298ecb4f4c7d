SELECT portfolio_id, exported_at, row_no, mandate_id, tenant, type_code, end_date, leases
FROM exported_tenancies
