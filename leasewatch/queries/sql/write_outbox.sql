SELECT portfolio_id, as_of, sender, recipient, subject, source_path, source_date,
       count(*) FILTER (type_code <> '4' AND as_of IN (end_date, notice_date)) AS due_count,
       count(*) FILTER (notice_date <= as_of) AS backlog_count
FROM (SELECT *, unnest([DATE '2024-06-14', DATE '2024-06-15']) AS as_of FROM envelopes)
LEFT JOIN addressed_leases USING (portfolio_id)
GROUP BY ALL
