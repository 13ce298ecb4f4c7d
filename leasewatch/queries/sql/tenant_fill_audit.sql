WITH marked AS (
    SELECT *,
           min(row_no) FILTER (tenant IS NOT NULL)
               OVER (PARTITION BY portfolio_id ORDER BY row_no DESC) AS source_row,
           count(mandate_id) OVER (PARTITION BY portfolio_id ORDER BY row_no) AS keys_so_far
    FROM name_columns
)
SELECT lease.portfolio_id, lease.row_no, lease.mandate_id, named.tenant, lease.source_row,
       CASE WHEN named.row_no IS NULL THEN 'none'
            WHEN named.row_no = lease.row_no THEN 'own'
            WHEN named.keys_so_far > lease.keys_so_far THEN 'borrowed'
            ELSE 'below' END AS origin
FROM marked AS lease
LEFT JOIN marked AS named
  ON named.portfolio_id = lease.portfolio_id AND named.row_no = lease.source_row
WHERE lease.mandate_id IS NOT NULL AND lease.end_text IS NOT NULL
