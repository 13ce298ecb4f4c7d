SELECT portfolio_id, row_no,
       cells[1] AS mandate_id, cells[4] AS tenant, cells[18] AS type_code, cells[20] AS end_text
FROM status_rows
