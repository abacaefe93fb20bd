-- The match entries of the relation envelopes.
SELECT * EXCLUDE (entry),
       {{file_stamp}} AS stamp,
       entry.id AS raw_id,
       try_cast(entry.id AS INTEGER) AS match_id,
       entry.utcDate AS utc_date,
       {{kickoff_instant}} AS match_timestamp_utc,
       {{local_kickoff}} AS match_timestamp_br,
       strftime(match_timestamp_br, '%H:%M') AS match_time,
       match_timestamp_br::DATE AS match_day,
       entry.status AS status,
       entry.homeTeam.name AS home_team, entry.awayTeam.name AS away_team,
       entry.score.fullTime.home AS score_home, entry.score.fullTime.away AS score_away,
       entry.homeTeam.crest AS logo_home, entry.awayTeam.crest AS logo_away,
       entry.referees AS referees
FROM (SELECT * EXCLUDE (matches), unnest(matches) AS entry,
             generate_subscripts(matches, 1)::INTEGER AS position
      FROM envelopes)
