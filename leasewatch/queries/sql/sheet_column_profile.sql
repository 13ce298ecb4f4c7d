SELECT kind, cell_no, count(*) AS filled, count(DISTINCT portfolio_id) AS portfolio_count,
       count(DISTINCT cell_text) AS distinct_values,
       count(*) FILTER (regexp_full_match(cell_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                        AND year(try_strptime(cell_text, '%d/%m/%Y')) >= 1) AS date_cells,
       max(length(cell_text))::INT AS max_chars
FROM sheet_cells
WHERE cell_text IS NOT NULL
GROUP BY ALL
