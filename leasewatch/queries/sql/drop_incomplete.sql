SELECT * FROM fill_forward WHERE mandate_id IS NOT NULL
