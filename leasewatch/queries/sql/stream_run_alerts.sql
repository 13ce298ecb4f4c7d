WITH entries AS (
    SELECT portfolio_id, run_day AS as_of, count(*) AS runs, min(started_at) AS first_started_at
    FROM launches JOIN sheet_validation USING (portfolio_id)
    WHERE verdict = 'ok'
    GROUP BY ALL
)
SELECT entries.*,
       count(*) FILTER (type_code <> '4' AND as_of IN (end_date, notice_date)) AS due_count,
       count(*) FILTER (notice_date <= as_of) AS backlog_count
FROM entries LEFT JOIN addressed_leases USING (portfolio_id)
GROUP BY ALL
