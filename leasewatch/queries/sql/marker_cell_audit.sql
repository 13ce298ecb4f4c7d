WITH spread AS (
    SELECT portfolio_id, row_no, (generate_subscripts(cells, 1) - 1)::INT AS cell_no,
           unnest(cells) AS cell_text
    FROM address_rows
)
SELECT portfolio_id, row_no, cell_no,
       CASE WHEN contains(cell_text, 'Indicatif') THEN 'Indicatif'
            WHEN contains(cell_text, 'Entré le') THEN 'Entré le'
            WHEN contains(cell_text, 'nan') THEN 'nan' END AS marker,
       cell_text, cell_text = marker AS whole_cell
FROM spread
WHERE marker IS NOT NULL
