SELECT portfolio_id, row_no, mandate_id, type_label, tenant, address, end_date FROM addressed_leases
