-- How matches move between statuses, and how long they stay in each.
WITH stays AS (
    SELECT * FROM {{typed_updates}}
    WHERE status IS NOT NULL
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY match_id ORDER BY recency)),
changes AS (
    SELECT match_id, lag(status) OVER life AS from_status, status AS to_status,
           (epoch_us(updated_at) - lag(epoch_us(updated_at)) OVER life) // 1000000 AS stayed
    FROM stays
    WINDOW life AS (PARTITION BY match_id ORDER BY recency))
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT match_id) AS matches,
       avg(stayed) AS mean_seconds, median(stayed) AS median_seconds,
       count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share
FROM changes
WHERE from_status IS NOT NULL
GROUP BY from_status, to_status
