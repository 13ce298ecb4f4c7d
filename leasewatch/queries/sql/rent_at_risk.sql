WITH priced AS (
    SELECT portfolio_id, end_date, in_notice,
           CASE WHEN regexp_full_match(cells[12], '[0-9]{1,9}(\.[0-9]{1,2})?')
                THEN round(cells[12]::DOUBLE * 100)::BIGINT END AS rent,
           if(end_date <> DATE '2099-12-31', rent, NULL) AS weight
    FROM dated_leases JOIN status_rows USING (portfolio_id, row_no)
    QUALIFY row_no = min(row_no) OVER (
        PARTITION BY portfolio_id, mandate_id, cells[2], tenant, type_code, end_date
    )
)
SELECT portfolio_id, count(*) AS leases, count(*) - count(rent) AS unpriced,
       coalesce(sum(rent), 0)::BIGINT AS rent_cents,
       coalesce(sum(rent) FILTER (in_notice), 0)::BIGINT AS in_notice_cents,
       coalesce(sum(rent) FILTER (end_date < DATE '2024-06-15'), 0)::BIGINT AS expired_cents,
       sum(weight * greatest(end_date - DATE '2024-06-15', 0))::DOUBLE / nullif(sum(weight), 0)
           AS weighted_days_left
FROM priced
GROUP BY portfolio_id
