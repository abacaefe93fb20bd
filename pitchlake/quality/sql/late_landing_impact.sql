-- The files that landed after their day, and the matches that they would add or change.
WITH timed AS (
    SELECT file_path AS source_file, {{file_stamp}}::DATE AS file_day,
           ((landed_at AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo')::DATE > file_day
               AS is_late
    FROM landing_files),
entries AS (
    SELECT file_day, match_id, is_late, to_json((status, score_home, score_away)) AS state,
           row_number() OVER (ORDER BY stamp, source_file, envelope_position, position) AS recency
    FROM {{landed_entries}} JOIN timed USING (source_file)
    WHERE match_id IS NOT NULL AND match_day = file_day),
matches AS (
    SELECT file_day, arg_max(state, recency) AS newest,
           arg_max(state, recency) FILTER (NOT is_late) AS seen
    FROM entries
    GROUP BY file_day, match_id)
SELECT file_day, files, late_files, count(newest) - count(seen) AS added_matches,
       count(*) FILTER (newest != seen) AS changed_matches
FROM (SELECT file_day, count(*) AS files, count(*) FILTER (is_late) AS late_files
      FROM timed WHERE file_day IS NOT NULL GROUP BY file_day)
LEFT JOIN matches USING (file_day)
GROUP BY ALL
