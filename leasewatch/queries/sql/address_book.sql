SELECT portfolio_id, mandate_id, string_agg(address_line, ' ' ORDER BY row_no) AS address
FROM drop_incomplete
GROUP BY ALL
