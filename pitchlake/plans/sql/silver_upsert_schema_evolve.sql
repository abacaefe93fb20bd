-- Merge the change feed with its ``venue`` column, and return the widened silver.
WITH incoming AS (
    SELECT sent.* EXCLUDE (match_time, logo_home, logo_away, league_name),
           sent.received_at AS ingestion_ts,
           held.match_time, held.logo_home, held.logo_away, held.league_name
    FROM {{last_valid_updates}} AS sent LEFT JOIN silver_matches AS held USING (match_id))
SELECT merged.*, incoming.venue
FROM {{merged_silver}} AS merged LEFT JOIN incoming USING (match_id)
