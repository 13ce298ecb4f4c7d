SELECT coalesce(nullif(translate(trim(portfolios.recipient, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                 'abcdefghijklmnopqrstuvwxyz'), ''), '(none)') AS mailbox,
       count(*) AS portfolio_count, count(*) FILTER (digest.as_of IS NULL) AS stopped,
       coalesce(sum(digest.due_count), 0)::BIGINT AS due_count,
       coalesce(sum(digest.backlog_count), 0)::BIGINT AS backlog_count,
       first(portfolio_id ORDER BY digest.backlog_count DESC, portfolio_id)
           FILTER (digest.backlog_count > 0) AS busiest_portfolio
FROM portfolios LEFT JOIN daily_digest AS digest USING (portfolio_id)
GROUP BY mailbox
