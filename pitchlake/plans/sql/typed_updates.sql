-- Each update of a match once, with its kick-off. A greater recency is a later publication.
SELECT *, {{kickoff_instant}} AS match_timestamp_utc, {{local_kickoff}} AS match_timestamp_br,
       strftime(match_timestamp_br, '%H:%M') AS match_time, match_timestamp_br::DATE AS match_day,
       row_number() OVER (ORDER BY updated_at, update_id) AS recency
FROM (SELECT DISTINCT * FROM match_updates WHERE match_id IS NOT NULL)
