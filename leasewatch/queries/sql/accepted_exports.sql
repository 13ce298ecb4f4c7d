SELECT *, row_number() OVER in_turn AS export_no, lead(exported_at) OVER in_turn AS next_at
FROM all_exports
ANTI JOIN (SELECT * FROM export_lease_lines WHERE end_date IS NULL)
    USING (portfolio_id, exported_at)
WINDOW in_turn AS (PARTITION BY portfolio_id ORDER BY exported_at)
