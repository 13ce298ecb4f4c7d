SELECT portfolio_id, exported_at, max(landed_at) AS complete_at FROM export_rows GROUP BY ALL
