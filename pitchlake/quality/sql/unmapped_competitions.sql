-- The codes in bronze that have no league name.
SELECT competition_code, count(DISTINCT source_file) AS files,
       coalesce(list_unique(flatten(list([m.id FOR m IN matches]))), 0)::BIGINT AS matches,
       min(ingestion_ts) AS first_ingested, max(ingestion_ts) AS last_ingested,
       any_value(near.league_name) AS suggested_league
FROM bronze_history
ANTI JOIN leagues ON competition_code = leagues.code
LEFT JOIN leagues AS near ON upper(trim(competition_code, ' ')) = near.code
GROUP BY competition_code
