SELECT digest.*,
       count(*) FILTER (run_day = as_of) AS attempts,
       max(started_at) FILTER (sent AND run_day < as_of) AS last_sent_at
FROM daily_digest AS digest LEFT JOIN launches USING (portfolio_id)
GROUP BY ALL
HAVING count(*) FILTER (sent AND run_day = as_of) = 0
