SELECT ['type_year', 'type', 'year', 'all'][grouping(type_label, end_year) + 1] AS grain,
       type_label, end_year, count(*) AS leases, count(*) FILTER (in_notice) AS in_notice,
       count(DISTINCT (portfolio_id, mandate_id)) AS mandates,
       count(DISTINCT portfolio_id) AS portfolio_count
FROM (SELECT *, year(end_date)::INT AS end_year FROM dated_leases)
GROUP BY CUBE (type_label, end_year)
HAVING count(*) > 0
