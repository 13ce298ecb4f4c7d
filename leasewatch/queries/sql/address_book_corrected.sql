SELECT portfolio_id, mandate_id, string_agg(address_line, ' ' ORDER BY row_no) AS address
FROM address_lines_corrected
WHERE mandate_id IS NOT NULL
GROUP BY ALL
