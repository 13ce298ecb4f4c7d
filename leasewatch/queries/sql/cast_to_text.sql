SELECT portfolio_id, row_no, coalesce(type_code, 'nan') AS type_code FROM name_columns
