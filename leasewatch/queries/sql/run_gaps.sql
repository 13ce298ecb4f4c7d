WITH marked AS (
    SELECT *, missed_on - 1 IS DISTINCT FROM lag(missed_on) OVER in_turn AS opens
    FROM missed_days SEMI JOIN portfolios USING (portfolio_id)
    WINDOW in_turn AS (PARTITION BY portfolio_id ORDER BY missed_on)
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY portfolio_id ORDER BY missed_on) AS gap FROM marked
)
SELECT portfolio_id, min(missed_on) AS first_day, max(missed_on) AS last_day,
       count(*)::INT AS missed_days, sum(attempts)::BIGINT AS attempts
FROM numbered
GROUP BY portfolio_id, gap
