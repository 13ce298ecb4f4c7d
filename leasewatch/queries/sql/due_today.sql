SELECT portfolio_id, row_no, mandate_id, type_label, tenant, address, end_date,
       if(end_date = DATE '2024-06-15', 'end', 'notice') AS reason
FROM addressed_leases
WHERE type_code <> '4' AND end_date IN (DATE '2024-06-15', DATE '2025-02-13')
