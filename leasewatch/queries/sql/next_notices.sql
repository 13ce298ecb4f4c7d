SELECT portfolio_id,
       (row_number() OVER (PARTITION BY portfolio_id ORDER BY notice_date, row_no))::INT AS list_no,
       row_no, mandate_id, type_label, tenant, address, notice_date,
       (notice_date - DATE '2024-06-15')::INT AS days_to_notice
FROM addressed_leases
WHERE NOT in_notice
QUALIFY list_no <= 10
