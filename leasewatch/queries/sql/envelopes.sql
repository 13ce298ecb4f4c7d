SELECT portfolio_id, sender, recipient,
       'Rappel automatique - Baux bientôt arrivés à expiration' AS subject, source_path, source_date
FROM sheet_validation
LEFT JOIN portfolios USING (portfolio_id)
LEFT JOIN file_provenance USING (portfolio_id)
WHERE verdict = 'ok'
