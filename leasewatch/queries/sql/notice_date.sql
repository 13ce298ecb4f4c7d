SELECT portfolio_id, row_no, mandate_id, type_code, end_date, notice_date,
       (notice_date - DATE '2024-06-15')::INT AS days_to_notice, in_notice
FROM dated_leases
