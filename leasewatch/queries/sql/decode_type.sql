SELECT portfolio_id, type_code, type_label, count(*) AS leases FROM dated_leases GROUP BY ALL
