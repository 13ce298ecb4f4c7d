SELECT portfolio_id, row_no, corrected.address_line,
       kept.mandate_id AS default_mandate, corrected.mandate_id AS corrected_mandate,
       CASE WHEN default_mandate IS NULL AND corrected_mandate IS NULL THEN 'orphan'
            WHEN default_mandate IS NULL THEN 'lost'
            WHEN default_mandate <> corrected_mandate THEN 'moved'
            ELSE 'same' END AS fate
FROM address_lines_corrected AS corrected
LEFT JOIN drop_incomplete AS kept USING (portfolio_id, row_no)
