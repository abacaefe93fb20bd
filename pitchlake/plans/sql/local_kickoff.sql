-- The local wall clock of match_timestamp_utc.
(match_timestamp_utc AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo'
