WITH cleaned AS (
    SELECT portfolio_id, row_no,
           if(regexp_matches(cells[2], 'Indicatif|Entré le'), NULL, cells[2]) AS own_key,
           if(regexp_matches(cells[7], 'Indicatif|Entré le'), NULL, cells[7]) AS address_line
    FROM address_rows
)
SELECT portfolio_id, row_no, address_line,
       last_value(own_key IGNORE NULLS)
           OVER (PARTITION BY portfolio_id ORDER BY row_no) AS mandate_id
FROM cleaned
QUALIFY address_line IS NOT NULL
