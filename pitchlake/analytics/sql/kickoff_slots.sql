-- Each league's kick-offs by local weekday and time of day.
SELECT league_name, isodow(match_day)::INTEGER AS weekday,
       count(*) FILTER (hour(match_timestamp_br) BETWEEN 0 AND 5) AS night,
       count(*) FILTER (hour(match_timestamp_br) BETWEEN 6 AND 11) AS morning,
       count(*) FILTER (hour(match_timestamp_br) BETWEEN 12 AND 17) AS afternoon,
       count(*) FILTER (hour(match_timestamp_br) BETWEEN 18 AND 23) AS evening,
       count(*) AS matches,
       count(*) FILTER (match_timestamp_utc + INTERVAL 120 MINUTE > match_day + TIME '23:00')
           AS after_last_run
FROM {{dated_matches}}
GROUP BY ALL
