SELECT portfolio_id, mandate_id, address, count(row_no) FILTER (end_text IS NULL) AS undated_rows
FROM address_book
ANTI JOIN lease_register USING (portfolio_id, mandate_id)
LEFT JOIN name_columns USING (portfolio_id, mandate_id)
WHERE portfolio_id IN (SELECT portfolio_id FROM lease_register)
GROUP BY ALL
