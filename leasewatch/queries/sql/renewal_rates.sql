SELECT type_code, count(*) AS cases,
       count(*) FILTER (next_end > end_date) AS extended,
       count(*) FILTER (next_end IS NULL) AS removed,
       count(*) FILTER (next_end <= end_date) AS waiting,
       extended / cases AS renewal_rate
FROM notice_cases
WHERE next_at IS NOT NULL
GROUP BY type_code
