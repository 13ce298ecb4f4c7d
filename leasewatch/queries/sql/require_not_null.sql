SELECT * FROM name_columns WHERE mandate_id IS NOT NULL AND end_text IS NOT NULL
