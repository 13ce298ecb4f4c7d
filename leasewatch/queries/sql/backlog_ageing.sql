SELECT portfolio_id,
       CASE WHEN age > 365 THEN '366+' WHEN age > 90 THEN '91-365' WHEN age > 30 THEN '31-90'
            ELSE '0-30' END AS band,
       count(*) AS leases, count(*) FILTER (end_date < DATE '2024-06-15') AS expired,
       min(notice_date) AS oldest_notice,
       count(*) / sum(count(*)) OVER (PARTITION BY portfolio_id) AS share
FROM backlog_ages
GROUP BY portfolio_id, band
