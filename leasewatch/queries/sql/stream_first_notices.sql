SELECT portfolio_id, mandate_id, end_date, min(notice_date) AS notice_date,
       min(exported_at) AS first_exported_at
FROM export_lease_lines
WHERE in_notice
GROUP BY ALL
