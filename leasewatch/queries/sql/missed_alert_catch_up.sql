SELECT portfolio_id, row_no, mandate_id, type_label, tenant, address, end_date,
       if(end_date = missed_on, 'end', 'notice') AS reason, missed_on,
       (DATE '2024-06-15' - missed_on)::INT AS days_late
FROM addressed_leases JOIN missed_days USING (portfolio_id)
WHERE type_code <> '4' AND end_date IN (missed_on, missed_on + 243)
