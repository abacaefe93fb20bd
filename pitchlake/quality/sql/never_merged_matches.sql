-- The matches in bronze that the same-day rule keeps out of every daily run.
SELECT raw_id AS match_id, competition_code, match_day, status, source_file,
       if(match_day IN (SELECT {{file_stamp}}::DATE FROM bronze_history),
          'not_listed', 'day_not_run') AS reason
FROM {{bronze_entries}} AS listed ANTI JOIN {{expected_matches}} USING (raw_id)
WHERE listed.match_id IS NOT NULL AND match_day IS NOT NULL AND stamp IS NOT NULL
QUALIFY recency = max(recency) OVER (PARTITION BY raw_id)
