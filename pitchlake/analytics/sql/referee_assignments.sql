-- The officials of every match in bronze.
WITH newest AS (
    SELECT * FROM {{bronze_entries}}
    WHERE stamp IS NOT NULL AND raw_id IS NOT NULL
    QUALIFY recency = max(recency) OVER (PARTITION BY raw_id))
SELECT raw_id AS match_id, place::INTEGER AS position, competition_code, official.id AS referee_id,
       official.name AS referee_name, official.nationality, official.type AS role
FROM (SELECT raw_id, competition_code, unnest(referees) AS official,
             generate_subscripts(referees, 1) AS place
      FROM newest)
