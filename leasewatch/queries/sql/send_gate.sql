WITH calendar AS (
    SELECT portfolio_id,
           unnest(generate_series(DATE '2024-06-01', DATE '2024-06-30', INTERVAL 1 DAY))::DATE
               AS as_of
    FROM sheet_validation
    WHERE verdict = 'ok'
)
SELECT portfolio_id, as_of, count(*) FILTER (as_of IN (end_date, notice_date)) AS due_count,
       due_count > 0 AS has_due, day(as_of) = 1 AS first_of_month, has_due OR first_of_month AS send
FROM calendar LEFT JOIN addressed_leases_corrected USING (portfolio_id)
GROUP BY portfolio_id, as_of
