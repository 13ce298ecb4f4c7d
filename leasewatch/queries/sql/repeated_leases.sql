SELECT portfolio_id, min(row_no) AS first_row, max(row_no) AS last_row,
       mandate_id, tenant, type_code, end_date, count(*) AS copies
FROM lease_register
GROUP BY ALL
HAVING copies > 1
