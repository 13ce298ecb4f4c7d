WITH judged AS (
    SELECT portfolio_id, in_notice,
           unnest(['default', 'calendar_months', 'listed_types']) AS scenario,
           unnest([in_notice,
                   end_date + to_months(if(type_code = '4', 30, -8)) <= DATE '2024-06-15',
                   in_notice AND type_code IN ('0', '3', '4', 'B', 'C', 'G')]) AS listed
    FROM addressed_leases
)
SELECT portfolio_id, scenario, count(*) FILTER (listed) AS backlog_count,
       count(*) FILTER (listed AND NOT in_notice) AS gained,
       count(*) FILTER (in_notice AND NOT listed) AS lost
FROM judged
GROUP BY ALL
