WITH keyed AS (
    SELECT portfolio_id, (generate_subscripts(cells, 1) - 1)::INT AS cell_no,
           unnest(cells) AS cell_text
    FROM status_rows
    WHERE cells[1] IS NOT NULL
),
codes AS (
    SELECT portfolio_id, cell_no AS type_cell
    FROM keyed
    WHERE regexp_full_match(cell_text, '[A-H]')
    GROUP BY portfolio_id, cell_no
    QUALIFY row_number() OVER (PARTITION BY portfolio_id ORDER BY count(*) DESC, cell_no) = 1
),
dates AS (
    SELECT portfolio_id, max(cell_no) AS date_cell
    FROM keyed JOIN valid_dates USING (cell_text)
    GROUP BY ALL
)
SELECT portfolio_id, type_cell, date_cell,
       coalesce(type_cell, 17) <> 17 OR coalesce(date_cell, 19) <> 19 AS drifted
FROM (SELECT DISTINCT portfolio_id FROM status_rows)
LEFT JOIN codes USING (portfolio_id)
LEFT JOIN dates USING (portfolio_id)
