WITH unmatched AS (
    SELECT portfolio_id, mandate_id, count(*) AS leases FROM leases_without_address GROUP BY ALL
),
loosened AS (
    SELECT *,
           ltrim(translate(mandate_id, 'abcdefghijklmnopqrstuvwxyz ', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
                 '0') AS loose
    FROM (SELECT * FROM unmatched UNION ALL BY NAME SELECT * FROM address_book)
)
SELECT portfolio_id, wanted.mandate_id, entry.mandate_id AS book_mandate_id, entry.address,
       wanted.leases, count(*) OVER (PARTITION BY portfolio_id, wanted.mandate_id) AS candidates
FROM loosened AS wanted JOIN loosened AS entry USING (portfolio_id, loose)
WHERE wanted.leases IS NOT NULL AND entry.address IS NOT NULL AND loose <> ''
