-- The fields that the provider sends and the raw schema drops.
WITH known(parent_path, keys) AS (VALUES
    ('', ['competition_code', 'extraction_date', 'season', 'matches']),
    ('matches.', ['id', 'utcDate', 'status', 'homeTeam', 'awayTeam', 'score', 'referees']),
    ('matches.homeTeam.', ['name', 'crest']),
    ('matches.awayTeam.', ['name', 'crest']),
    ('matches.score.', ['fullTime']),
    ('matches.score.fullTime.', ['home', 'away']),
    ('matches.referees.', ['id', 'name', 'nationality', 'type'])),
documents AS (
    SELECT file_path, landed_at, if(json_valid(body), body, 'null') AS document FROM landing_files),
fields AS (
    SELECT file_path, landed_at, node.key, node.type,
           substr(regexp_replace(node.path, '\[\d+\]', '', 'g') || '.', 3) AS parent_path
    FROM documents, json_tree(document) AS node
    WHERE json_type(document) = 'ARRAY'
      AND list_distinct(json_type(document, '$[*]')) = ['OBJECT']
      AND NOT ends_with(node.fullkey, ']'))
SELECT parent_path || key AS field_path, count(*) AS occurrences,
       count(*) FILTER (type = 'NULL') AS null_values, count(DISTINCT file_path) AS files,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM fields JOIN known USING (parent_path)
WHERE NOT list_contains(keys, key)
GROUP BY ALL
