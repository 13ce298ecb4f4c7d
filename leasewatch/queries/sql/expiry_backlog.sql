SELECT portfolio_id, row_no,
       row_number() OVER (PARTITION BY portfolio_id ORDER BY end_date DESC, row_no) AS list_no,
       mandate_id, type_label, tenant, address, end_date
FROM addressed_leases
WHERE in_notice
