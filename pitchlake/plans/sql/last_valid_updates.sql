SELECT * FROM {{typed_updates}} LEFT JOIN leagues ON competition_code = code
WHERE try_cast(match_id AS INTEGER) IS NOT NULL AND match_timestamp_utc IS NOT NULL
QUALIFY recency = max(recency) OVER (PARTITION BY match_id)
