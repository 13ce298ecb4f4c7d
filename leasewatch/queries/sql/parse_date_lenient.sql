WITH parsed AS (
    SELECT *, trim(end_text, ' ') AS bare,
           CASE WHEN regexp_full_match(bare, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                  OR regexp_full_match(bare, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(bare, ['%d/%m/%Y', '%Y-%m-%d'])::DATE END AS reading,
           if(year(reading) >= 1, reading, NULL) AS lenient
    FROM parse_date_strict
)
SELECT portfolio_id, row_no, end_text, lenient AS end_date, strftime(lenient, '%d-%m-%Y') AS shown,
       parsed.end_date IS NOT NULL AS strict_ok
FROM parsed
