SELECT * EXCLUDE (tenant) FROM lease_register ORDER BY portfolio_id, end_date DESC, row_no
