SELECT lease.* REPLACE (if(cells.type_code IS NULL, NULL, type_label) AS type_label), address
FROM dated_leases AS lease
JOIN address_book_corrected USING (portfolio_id, mandate_id)
JOIN name_columns AS cells USING (portfolio_id, row_no)
