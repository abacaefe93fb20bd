-- Land the provider's responses and list every match in the written files.
WITH chosen AS (
    SELECT *, listed -> '$[*]' AS entries FROM {{answered_requests}}
    QUALIFY row_number() OVER (
        PARTITION BY file_path, competition_code ORDER BY response_id DESC) = 1)
SELECT file_path, competition_code, strftime(run_ts, '%Y-%m-%d') AS extraction_date,
       year(run_ts) - (competition_code = 'CL')::INTEGER AS season, position,
       CASE WHEN json_type(entry, '$.id') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(entry ->> '$.id' AS BIGINT) END AS match_id,
       CASE WHEN json_type(entry, '$.utcDate') = 'VARCHAR'
            THEN entry ->> '$.utcDate' END AS utc_date,
       CASE WHEN json_type(entry, '$.status') = 'VARCHAR' THEN entry ->> '$.status' END AS status,
       CASE WHEN json_type(entry, '$.homeTeam.name') = 'VARCHAR'
            THEN entry ->> '$.homeTeam.name' END AS home_team
FROM (SELECT file_path, competition_code, run_ts, unnest(entries) AS entry,
             generate_subscripts(entries, 1)::INTEGER AS position
      FROM chosen)
