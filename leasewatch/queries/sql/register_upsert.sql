SELECT portfolio_id, mandate_id, tenant,
       arg_max(type_code, exported_at) AS type_code, arg_max(end_date, exported_at) AS end_date,
       min(exported_at) AS first_seen, max(exported_at) AS last_seen,
       bool_or(next_at IS NULL) AS active
FROM exported_tenancies
GROUP BY ALL
