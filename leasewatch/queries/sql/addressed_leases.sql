SELECT * FROM dated_leases JOIN address_book USING (portfolio_id, mandate_id)
