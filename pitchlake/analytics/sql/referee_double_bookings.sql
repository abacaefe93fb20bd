-- The referees appointed to two matches at once.
WITH booked AS (
    SELECT DISTINCT match_id, epoch_us(match_timestamp_utc) AS kickoff,
           unnest([official.id FOR official IN referees]) AS referee_id
    FROM {{last_updates}}
    WHERE coalesce(status, '') NOT IN ('POSTPONED', 'CANCELLED', 'AWARDED'))
SELECT referee_id, one.match_id AS first_match_id, two.match_id AS second_match_id,
       (two.kickoff - one.kickoff) // 1000000 AS gap_seconds
FROM booked AS one JOIN booked AS two USING (referee_id)
WHERE (one.kickoff, one.match_id) < (two.kickoff, two.match_id) AND gap_seconds < 7200
