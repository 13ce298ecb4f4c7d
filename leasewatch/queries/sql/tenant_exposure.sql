SELECT name_key, count(*) AS leases, count(DISTINCT portfolio_id) AS portfolio_count,
       count(*) FILTER (in_notice) AS in_notice,
       min(notice_date) FILTER (NOT in_notice) AS next_notice
FROM named_leases
GROUP BY name_key
HAVING leases > 1
