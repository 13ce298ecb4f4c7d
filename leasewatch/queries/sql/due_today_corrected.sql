SELECT portfolio_id, row_no, mandate_id, type_label, tenant, address, end_date,
       if(end_date = DATE '2024-06-15', 'end', 'notice') AS reason
FROM addressed_leases_corrected
WHERE DATE '2024-06-15' IN (end_date, notice_date)
