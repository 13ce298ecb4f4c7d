SELECT *, row_number() OVER record AS line_no, count(*) OVER record AS line_count,
       string_agg(address_line, ',') OVER record AS all_lines
FROM drop_incomplete
WINDOW record AS (
    PARTITION BY portfolio_id, mandate_id ORDER BY row_no
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
