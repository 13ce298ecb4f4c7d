SELECT * EXCLUDE (label),
       coalesce(label, type_code) AS type_label,
       CASE WHEN type_code = '4' THEN end_date + 913 ELSE end_date - 243 END AS notice_date,
       notice_date <= DATE '2024-06-15' AS in_notice
FROM lease_register LEFT JOIN type_labels USING (type_code)
