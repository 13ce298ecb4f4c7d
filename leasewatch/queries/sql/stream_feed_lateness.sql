WITH delays AS (
    SELECT portfolio_id, exported_at, row_no, count(*) AS arrivals,
           floor((epoch_us(max(landed_at)) - epoch_us(exported_at)) / 1000000)::BIGINT AS delay
    FROM export_rows
    GROUP BY portfolio_id, exported_at, row_no
)
SELECT timezone('UTC', exported_at)::DATE AS export_day,
       count(DISTINCT (portfolio_id, exported_at)) AS exports, count(*) AS sheet_rows,
       sum(arrivals - 1)::BIGINT AS extra_copies, count(*) FILTER (delay > 86400) AS late_rows,
       max(delay) AS max_delay_seconds
FROM delays
GROUP BY ALL
