SELECT portfolio_id, row_no, mandate_id, tenant, type_code, end_date, address, type_label
FROM addressed_leases
