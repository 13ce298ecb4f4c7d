WITH alerts AS (
    SELECT portfolio_id, type_code, unnest(['end', 'notice']) AS reason,
           unnest([end_date, notice_date]) AS alert_date
    FROM addressed_leases_corrected
)
SELECT portfolio_id, alert_date,
       count(*) FILTER (reason = 'notice') AS notices,
       count(*) FILTER (reason = 'end') AS endings,
       count(*) FILTER (type_code = '4') AS commercial,
       (sum(count(*)) OVER (PARTITION BY portfolio_id ORDER BY alert_date))::BIGINT AS alerts_so_far
FROM alerts
WHERE alert_date BETWEEN DATE '2024-06-15' AND DATE '2025-06-14'
GROUP BY portfolio_id, alert_date
