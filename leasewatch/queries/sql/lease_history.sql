WITH stretches AS (
    SELECT *, export_no - row_number() OVER same_terms AS stretch
    FROM exported_tenancies
    WINDOW same_terms AS (
        PARTITION BY portfolio_id, mandate_id, tenant, type_code, end_date ORDER BY export_no
    )
)
SELECT portfolio_id, mandate_id, tenant,
       (row_number() OVER (PARTITION BY portfolio_id, mandate_id, tenant
                           ORDER BY min(export_no)))::INT AS version_no,
       type_code, end_date, min(exported_at) AS valid_from,
       last(next_at ORDER BY export_no) AS valid_to
FROM stretches
GROUP BY portfolio_id, mandate_id, tenant, type_code, end_date, stretch
