WITH compared AS (
    SELECT portfolio_id, row_no, mandate_id,
           book.address AS default_address, corrected.address AS corrected_address,
           default_address IS NOT NULL AND in_notice AS default_backlog,
           corrected_address IS NOT NULL AND in_notice AS corrected_backlog,
           [portfolio_id, row_no] IN (SELECT [portfolio_id, row_no] FROM due_today) AS default_due,
           [portfolio_id, row_no] IN (SELECT [portfolio_id, row_no] FROM due_today_corrected)
               AS corrected_due
    FROM dated_leases
    LEFT JOIN address_book AS book USING (portfolio_id, mandate_id)
    LEFT JOIN address_book_corrected AS corrected USING (portfolio_id, mandate_id)
)
SELECT *
FROM compared
WHERE default_address IS DISTINCT FROM corrected_address
   OR default_backlog <> corrected_backlog
   OR default_due <> corrected_due
