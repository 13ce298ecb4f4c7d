SELECT portfolio_id, row_no, mandate_id, type_code, end_date, notice_date
FROM dated_leases
WHERE in_notice
