SELECT portfolio_id, row_no, end_text, parsed AS end_date
FROM require_not_null LEFT JOIN valid_dates ON cell_text = end_text
