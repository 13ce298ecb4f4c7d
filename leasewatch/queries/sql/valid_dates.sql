-- Every cell text of the status report that is a real day/month/year.
SELECT cell_text, try_strptime(cell_text, '%d/%m/%Y')::DATE AS parsed
FROM (SELECT DISTINCT unnest(cells) AS cell_text FROM status_rows)
WHERE regexp_full_match(cell_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND year(parsed) >= 1
