WITH filled AS (
    SELECT *, last_value(c3 IGNORE NULLS) OVER upwards AS tenant
    FROM (SELECT DISTINCT * FROM export_rows)
    WINDOW upwards AS (PARTITION BY portfolio_id, exported_at ORDER BY row_no DESC)
)
SELECT portfolio_id, exported_at, row_no, c0 AS mandate_id, tenant,
       coalesce(c17, 'nan') AS type_code,
       CASE WHEN regexp_full_match(c19, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND c19 NOT LIKE '%/0000'
            THEN try_strptime(c19, '%d/%m/%Y')::DATE END AS end_date,
       CASE WHEN c17 = '4' THEN end_date + 913 ELSE end_date - 243 END AS notice_date,
       notice_date <= timezone('UTC', exported_at)::DATE AS in_notice
FROM filled
WHERE c0 IS NOT NULL AND c19 IS NOT NULL
