SELECT portfolio_id, verdict,
       if(verdict = 'ok', portfolio_id IN (SELECT portfolio_id FROM due_today), NULL) AS has_due
FROM sheet_validation
