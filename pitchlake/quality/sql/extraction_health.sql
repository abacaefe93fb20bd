-- How the provider answered, per competition and day.
WITH answers AS (
    SELECT *, if(json_valid(body), body, 'null') AS answer
    FROM (SELECT DISTINCT * FROM api_responses)),
classed AS (
    SELECT *, json_array_length(answer, '$.matches') AS listed,
           CASE WHEN http_status IS NULL THEN 1
                WHEN http_status != 200 THEN 2
                WHEN json_type(answer) != 'OBJECT'
                  OR json_type(answer, '$.matches') NOT IN ('NULL', 'ARRAY') THEN 3
                WHEN coalesce(listed, 0) = 0 THEN 4 ELSE 5 END AS class
    FROM answers)
SELECT competition_code, run_ts::DATE AS run_date, count(*) AS requests,
       count(*) FILTER (class = 1) AS connection_errors, count(*) FILTER (class = 2) AS http_errors,
       count(*) FILTER (class = 3) AS bad_bodies, count(*) FILTER (class = 4) AS empty_answers,
       count(*) FILTER (class = 5) AS with_matches,
       sum(if(class = 5, listed, 0))::BIGINT AS matches_listed,
       count(*) FILTER (class <= 3) / count(*) AS failure_share
FROM classed
GROUP BY ALL
