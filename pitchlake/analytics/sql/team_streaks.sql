-- A team's outcomes are spelt out as one word, in which runs are found as patterns.
WITH careers AS (
    SELECT team, string_agg(outcome, '' ORDER BY number) AS word,
           list(match_timestamp_utc ORDER BY number) AS kickoffs
    FROM {{team_results}}
    GROUP BY team)
SELECT team, length(word) AS results,
       list_max([length(run) FOR run IN regexp_split_to_array(word, '[DL]')]) AS longest_winning,
       list_max([length(run) FOR run IN string_split(word, 'L')]) AS longest_unbeaten,
       list_max([length(run) FOR run IN regexp_split_to_array(word, '[WD]')]) AS longest_losing,
       kickoffs[strpos(replace(word, 'D', 'W'), repeat('W', nullif(longest_unbeaten, 0)))]
           AS unbeaten_from,
       right(word, 1) AS current_outcome,
       length(word) - length(rtrim(word, current_outcome)) AS current_length
FROM careers
