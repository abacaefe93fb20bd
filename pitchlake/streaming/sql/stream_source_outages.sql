-- Each feed's failed requests, grouped into incidents.
WITH failed AS (
    SELECT *, run_ts > lag(run_ts) OVER (PARTITION BY feed ORDER BY run_ts) + INTERVAL 16 HOUR
                  AS after_gap
    FROM (SELECT DISTINCT * FROM api_responses WHERE http_status IS DISTINCT FROM 200)),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY feed ORDER BY run_ts) AS incident
    FROM failed)
SELECT feed, min(run_ts) AS first_failure, max(run_ts) AS last_failure, count(*) AS failures,
       count(*) - count(http_status) AS connection_errors,
       count(DISTINCT competition_code) AS competitions
FROM numbered
GROUP BY feed, incident
