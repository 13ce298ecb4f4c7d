WITH monthly AS (
    SELECT portfolio_id, notice_date,
           unnest(generate_series(DATE '2024-06-01', DATE '2026-05-01', INTERVAL 1 MONTH))::DATE
               AS as_of
    FROM addressed_leases
)
SELECT portfolio_id, as_of, count(*) FILTER (notice_date <= as_of) AS backlog_count,
       count(*) FILTER (notice_date <= as_of AND notice_date > as_of - INTERVAL 1 MONTH) AS entered
FROM monthly
GROUP BY ALL
