SELECT portfolio_id, kind, path, modified_at, candidates
FROM discover_files JOIN folder_files USING (portfolio_id, path)
WHERE chosen
