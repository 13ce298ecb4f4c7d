WITH addresses AS (SELECT portfolio_id, max(len(cells)) AS width FROM address_rows GROUP BY ALL),
statuses AS (SELECT portfolio_id, max(len(cells)) AS width FROM status_rows GROUP BY ALL),
invalid AS (
    SELECT portfolio_id, count(*) AS lines, min(row_no) AS first_bad_row,
           arg_min(end_text, row_no) AS first_bad_text
    FROM parse_date_strict
    WHERE end_date IS NULL
    GROUP BY ALL
)
SELECT portfolio_id,
       CASE WHEN addresses.width IS NULL THEN 'no_address'
            WHEN addresses.width < 7 THEN 'narrow_address'
            WHEN statuses.width IS NULL THEN 'no_status'
            WHEN statuses.width < 20 THEN 'narrow_status'
            WHEN lines > 0 THEN 'bad_end_date'
            ELSE 'ok' END AS verdict,
       coalesce(lines, 0) AS bad_rows, first_bad_row, first_bad_text,
       sender IS NOT NULL AND recipient IS NOT NULL AS can_mail
FROM portfolios
FULL JOIN addresses USING (portfolio_id)
FULL JOIN statuses USING (portfolio_id)
LEFT JOIN invalid USING (portfolio_id)
