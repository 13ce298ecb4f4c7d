WITH rivals AS (SELECT * FROM discover_files JOIN folder_files USING (portfolio_id, path))
SELECT portfolio_id, used.path AS source_path,
       strftime(timezone('UTC', used.modified_at), '%d/%m/%Y') AS source_date,
       (DATE '2024-06-15' - timezone('UTC', used.modified_at)::DATE)::INT AS age_days,
       count(*) FILTER (rivals.modified_at > used.modified_at) AS newer_files
FROM first_file AS used JOIN rivals USING (portfolio_id, kind)
WHERE kind = 'status'
GROUP BY ALL
