-- A verdict for every landing file. The unusable ones are quarantined at ``target``.
WITH counted AS (
    SELECT *, file_ts IS NOT NULL AND listed IS NOT NULL AS readable,
           coalesce(list_sum([len(e.matches) FOR e IN listed]), 0)::BIGINT AS entries
    FROM {{parsed_files}})
SELECT source_file AS file_path, file_ts,
       CASE WHEN file_ts IS NULL THEN 'bad_name' WHEN is_blank THEN 'blank'
            WHEN listed IS NULL THEN 'malformed' WHEN entries = 0 THEN 'no_matches'
            ELSE 'ok' END AS verdict,
       if(readable, len(listed), NULL) AS envelopes, if(readable, entries, NULL) AS matches,
       strlen(body) AS body_bytes
FROM counted
