WITH named AS (SELECT *, lower(split_part(path, '/', -1)) AS file_name FROM folder_files)
SELECT portfolio_id, kind, path, count(*) OVER rivals AS candidates,
       path = min(path) OVER rivals AS chosen
FROM named
JOIN (VALUES ('address', 'adresse'), ('status', 'tuation')) AS kinds(kind, fragment)
  ON contains(file_name, fragment)
WHERE file_name LIKE '%.xlsx' AND file_name NOT LIKE '~$%' AND file_name NOT LIKE '.%'
WINDOW rivals AS (PARTITION BY portfolio_id, kind)
