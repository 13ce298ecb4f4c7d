WITH monthly AS (
    SELECT *,
           unnest(generate_series(DATE '2023-01-01', DATE '2024-06-01', INTERVAL 1 MONTH))::DATE
               AS as_of
    FROM accepted_exports
),
known AS (
    SELECT portfolio_id, as_of, max(exported_at) AS exported_at
    FROM monthly
    WHERE timezone('UTC', complete_at) < as_of
    GROUP BY ALL
)
SELECT portfolio_id, as_of, exported_at, count(row_no) AS tenancies,
       count(*) FILTER (notice_date <= as_of) AS in_notice
FROM known LEFT JOIN exported_tenancies USING (portfolio_id, exported_at)
GROUP BY ALL
