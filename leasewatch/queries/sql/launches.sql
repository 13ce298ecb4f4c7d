SELECT DISTINCT run_id, portfolio_id, started_at, timezone('UTC', started_at)::DATE AS run_day,
       coalesce(outcome = 'sent', false) AS sent
FROM scheduler_runs
