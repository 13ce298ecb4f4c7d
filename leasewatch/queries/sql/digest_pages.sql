WITH lines AS (SELECT *, line_no AS list_no FROM html_table WHERE section = 'backlog'),
pages AS (
    SELECT portfolio_id, (list_no + 199) // 200 AS page, count(*) AS size,
           max(end_date) AS latest_end, min(end_date) AS earliest_end,
           string_agg(html, chr(10) ORDER BY list_no) AS body
    FROM expiry_backlog JOIN lines USING (portfolio_id, list_no)
    GROUP BY ALL
)
SELECT portfolio_id, coalesce(page, 1) AS page_no,
       count(*) OVER (PARTITION BY portfolio_id) AS page_count,
       coalesce(size, 0) AS leases, latest_end, earliest_end,
       concat('<table border="1"><thead>', lines.html, '</thead><tbody>', body, '</tbody></table>')
           AS html
FROM lines LEFT JOIN pages USING (portfolio_id)
WHERE line_no = 0
