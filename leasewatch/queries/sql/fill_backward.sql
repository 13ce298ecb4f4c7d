SELECT portfolio_id, row_no,
       last_value(tenant IGNORE NULLS)
           OVER (PARTITION BY portfolio_id ORDER BY row_no DESC) AS tenant
FROM name_columns
