SELECT portfolio_id, row_no, mandate_id, tenant, end_date, in_notice,
       if(EXISTS (SELECT 1 FROM address_rows AS raw
                  WHERE raw.portfolio_id = lease.portfolio_id AND raw.cells[2] = lease.mandate_id),
          'lost_in_cleaning', 'not_listed') AS cause
FROM dated_leases AS lease ANTI JOIN address_book USING (portfolio_id, mandate_id)
