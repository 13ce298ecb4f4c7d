WITH staged AS (
    SELECT portfolio_id, 1 AS stage FROM address_rows
    UNION ALL SELECT portfolio_id, 2 FROM drop_incomplete
    UNION ALL SELECT portfolio_id, 3 FROM address_book
    UNION ALL SELECT portfolio_id, 4 FROM status_rows
    UNION ALL SELECT portfolio_id, 5 FROM require_not_null
    UNION ALL SELECT portfolio_id, 6 FROM lease_register
    UNION ALL SELECT portfolio_id, 7 FROM addressed_leases
    UNION ALL SELECT portfolio_id, 8 FROM expiry_backlog
    UNION ALL SELECT portfolio_id, 9 FROM due_today
)
SELECT portfolio_id,
       count(*) FILTER (stage = 1) AS address_sheet_rows,
       count(*) FILTER (stage = 2) AS address_lines,
       count(*) FILTER (stage = 3) AS mandates,
       count(*) FILTER (stage = 4) AS status_sheet_rows,
       count(*) FILTER (stage = 5) AS lease_lines,
       count(*) FILTER (stage = 6) AS leases,
       count(*) FILTER (stage = 7) AS with_address,
       count(*) FILTER (stage = 8) AS backlog_count,
       count(*) FILTER (stage = 9) AS due_count
FROM staged
GROUP BY ALL
