SELECT coalesce([run FOR run IN regexp_extract_all(address, '[0-9]+') IF length(run) = 5][-1],
                'none') AS postcode,
       count(*) AS leases, count(DISTINCT portfolio_id) AS portfolio_count,
       count(*) FILTER (in_notice) AS backlog_count, backlog_count / leases AS backlog_share
FROM addressed_leases_corrected
GROUP BY postcode
