WITH compared AS (
    SELECT coalesce(earlier.portfolio_id, later.portfolio_id) AS portfolio_id,
           coalesce(earlier.export_no, later.export_no - 1) AS export_no,
           coalesce(earlier.mandate_id, later.mandate_id) AS mandate_id,
           coalesce(earlier.tenant, later.tenant) AS tenant,
           earlier.type_code AS old_type, later.type_code AS new_type,
           earlier.end_date AS old_end, later.end_date AS new_end
    FROM exported_tenancies AS earlier
    FULL JOIN exported_tenancies AS later
      ON later.portfolio_id = earlier.portfolio_id AND later.export_no = earlier.export_no + 1
     AND later.mandate_id = earlier.mandate_id AND later.tenant IS NOT DISTINCT FROM earlier.tenant
)
SELECT portfolio_id, next_at AS exported_at, mandate_id, tenant, pair.exported_at AS previous_at,
       CASE WHEN old_end IS NULL THEN 'added'
            WHEN new_end IS NULL THEN 'removed'
            WHEN new_end > old_end THEN 'extended'
            WHEN new_end < old_end THEN 'shortened'
            WHEN new_type <> old_type THEN 'retyped' END AS change_kind,
       old_type, new_type, old_end, new_end
FROM compared JOIN accepted_exports AS pair USING (portfolio_id, export_no)
WHERE next_at IS NOT NULL AND change_kind IS NOT NULL
