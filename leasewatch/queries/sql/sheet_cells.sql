SELECT kind, portfolio_id, (generate_subscripts(cells, 1) - 1)::INT AS cell_no,
       unnest(cells) AS cell_text
FROM (SELECT 'address' AS kind, * FROM address_rows UNION ALL SELECT 'status', * FROM status_rows)
