-- Fill in the final scores that only bronze has, and return the repaired matches.
WITH finals AS (
    SELECT * FROM {{bronze_entries}}
    WHERE stamp IS NOT NULL AND status = 'FINISHED' AND score_home + score_away IS NOT NULL
    QUALIFY recency = max(recency) OVER (PARTITION BY raw_id))
SELECT held.match_id, held.match_day, held.status AS old_status, finals.score_home,
       finals.score_away, finals.source_file
FROM {{dated_matches}} AS held JOIN finals ON finals.raw_id = held.match_id
WHERE held.status IS DISTINCT FROM 'FINISHED' OR held.score_home + held.score_away IS NULL
