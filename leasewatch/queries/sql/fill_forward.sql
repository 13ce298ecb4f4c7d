SELECT portfolio_id, row_no, last_value(mandate_id IGNORE NULLS) OVER sheet AS mandate_id,
       address_line
FROM null_if_matches
WHERE address_line IS NOT NULL
WINDOW sheet AS (PARTITION BY portfolio_id ORDER BY row_no)
