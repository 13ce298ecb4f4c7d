SELECT portfolio_id, row_no,
       if(regexp_matches(cells[2], 'Indicatif|Entré le|nan'), NULL, cells[2]) AS mandate_id,
       if(regexp_matches(cells[7], 'Indicatif|Entré le|nan'), NULL, cells[7]) AS address_line
FROM address_rows
