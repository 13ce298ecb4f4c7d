WITH calendar AS (
    SELECT portfolio_id,
           unnest(generate_series(DATE '2024-05-01', DATE '2024-06-14', INTERVAL 1 DAY))::DATE
               AS run_day
    FROM (SELECT portfolio_id FROM portfolios UNION SELECT portfolio_id FROM status_rows)
)
SELECT portfolio_id, run_day AS missed_on, count(run_id) AS attempts
FROM calendar LEFT JOIN launches USING (portfolio_id, run_day)
GROUP BY ALL
HAVING count(*) FILTER (sent) = 0
