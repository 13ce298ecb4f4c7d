WITH reminders AS (
    SELECT portfolio_id, run_day AS as_of,
           max(exported_at) FILTER (complete_at <= first_start) AS used_at,
           max(exported_at) AS latest_at
    FROM (SELECT portfolio_id, run_day, min(started_at) AS first_start
          FROM launches WHERE sent GROUP BY ALL)
    JOIN accepted_exports USING (portfolio_id)
    GROUP BY ALL
    HAVING used_at IS NOT NULL
)
SELECT portfolio_id, as_of, mandate_id, tenant, if(end_date = as_of, 'end', 'notice') AS reason,
       end_date, used_at, latest_at,
       CASE WHEN used_at = latest_at THEN 'unchecked'
            WHEN count(*) = 2 THEN 'confirmed'
            WHEN min(exported_at) = used_at THEN 'outdated'
            ELSE 'missed' END AS finding
FROM reminders JOIN export_registers USING (portfolio_id)
WHERE exported_at IN (used_at, latest_at) AND type_code <> '4' AND end_date IN (as_of, as_of + 243)
GROUP BY portfolio_id, as_of, mandate_id, tenant, end_date, used_at, latest_at
