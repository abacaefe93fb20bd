-- The matches whose kick-off was moved.
WITH dated AS (
    SELECT *, match_timestamp_utc
                  != lag(match_timestamp_utc) OVER (PARTITION BY match_id ORDER BY recency) AS moved
    FROM {{typed_updates}}
    WHERE match_timestamp_utc IS NOT NULL)
SELECT match_id, count(*) FILTER (moved) AS moves, max(updated_at) FILTER (moved) AS last_moved_at,
       arg_min(match_timestamp_utc, recency) AS first_kickoff,
       arg_max(match_timestamp_utc, recency) AS last_kickoff,
       floor((epoch_us(last_kickoff) - epoch_us(first_kickoff)) / 1e6)::BIGINT AS shift_seconds,
       arg_min(match_day, recency) != arg_max(match_day, recency) AS day_changed
FROM dated
GROUP BY match_id
HAVING moves > 0
