SELECT portfolio_id, row_no, mandate_id, filled.tenant,
       coalesce(type_code, 'nan') AS type_code, end_date
FROM require_not_null
JOIN fill_backward AS filled USING (portfolio_id, row_no)
JOIN parse_date_strict USING (portfolio_id, row_no)
QUALIFY bool_and(end_date IS NOT NULL) OVER (PARTITION BY portfolio_id)
