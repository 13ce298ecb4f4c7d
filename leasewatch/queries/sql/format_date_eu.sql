SELECT portfolio_id, row_no, end_date, strftime(end_date, '%d-%m-%Y') AS shown FROM lease_register
