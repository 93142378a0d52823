SELECT n.filename, l.path, CASE WHEN l.path IS NULL THEN 'missing_file' ELSE 'found' END AS status
FROM (SELECT DISTINCT filename FROM ({valid_commands})) n
LEFT JOIN (SELECT DISTINCT path FROM landed_files) l
       ON strpos(n.filename, '/') = 0 AND l.path = '/data/import/' || n.filename
