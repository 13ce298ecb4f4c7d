SELECT run_id, launch.portfolio_id, started_at, max(export.exported_at) AS exported_at,
       (run_day - timezone('UTC', max(export.exported_at))::DATE)::INT AS age_days
FROM launches AS launch
LEFT JOIN all_exports AS export
  ON export.portfolio_id = launch.portfolio_id AND complete_at <= started_at
GROUP BY run_id, launch.portfolio_id, started_at, run_day
