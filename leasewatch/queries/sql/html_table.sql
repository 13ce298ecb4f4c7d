WITH listed AS (
    SELECT *, 'due' AS section, strftime(end_date, '%Y-%m-%d') AS shown FROM due_today
    UNION ALL BY NAME
    SELECT *, 'backlog' AS section, strftime(end_date, '%d-%m-%Y') AS shown FROM expiry_backlog
)
SELECT portfolio_id, section,
       row_number() OVER (PARTITION BY portfolio_id, section ORDER BY end_date DESC, row_no)
           AS line_no,
       [coalesce(cell, 'NaN').replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;')
        FOR cell IN [mandate_id, type_label, tenant, address, shown]] AS cells,
       '<tr><td>' || list_aggregate(cells, 'string_agg', '</td><td>') || '</td></tr>' AS html
FROM listed
UNION ALL
SELECT portfolio_id, unnest(['due', 'backlog']), 0,
       ['Numero Mandat', 'Type Bail', 'Nom Locataire', 'Adresse Bail', 'Fin Bail'] AS cells,
       '<tr><th>' || list_aggregate(cells, 'string_agg', '</th><th>') || '</th></tr>'
FROM sheet_validation
WHERE verdict = 'ok'
