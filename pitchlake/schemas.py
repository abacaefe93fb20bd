"""Spark DDL schemas for provider payloads and lake tables.

Every timestamp is a ``timestamp_ntz`` in UTC, except ``match_timestamp_br`` and the timestamps
in file names, which are in local time.
"""

# The provider's match payload. Fields not listed here are dropped on read.
TEAM = "struct<name: string, crest: string>"
SCORE = "struct<fullTime: struct<home: bigint, away: bigint>>"
REFEREES = "array<struct<id: bigint, name: string, nationality: string, type: string>>"
MATCH = (
    f"struct<id: bigint, utcDate: string, status: string, homeTeam: {TEAM}, awayTeam: {TEAM}, "
    f"score: {SCORE}, referees: {REFEREES}>"
)

# One competition's matches from one extraction. A landing file is a JSON array of these.
ENVELOPE = (
    "struct<competition_code: string, extraction_date: string, season: bigint, "
    f"matches: array<{MATCH}>>"
)

# ENVELOPE plus team ids and venue, read as variants so that unexpected types do not fail parsing.
WIDE_ENVELOPE = ENVELOPE.replace("crest: string", "crest: string, id: variant").replace(
    "status: string", "status: string, venue: variant"
)

API_RESPONSES = """
    response_id bigint, feed string, run_ts timestamp_ntz, competition_code string,
    http_status int, body string"""

MATCH_UPDATES = f"""
    update_id bigint, match_id bigint, competition_code string, season bigint, utc_date string,
    status string, home_team string, away_team string, score_home bigint, score_away bigint,
    logo_home string, logo_away string, referees {REFEREES}, venue string,
    updated_at timestamp_ntz, received_at timestamp_ntz"""

LANDING_FILES = "file_path string, landed_at timestamp_ntz, body string"

BRONZE = f"""
    competition_code string, extraction_date string, season bigint, matches array<{MATCH}>,
    ingestion_ts timestamp_ntz, source_file string"""

SILVER = """
    competition_code string, season bigint, match_id bigint, match_timestamp_utc timestamp_ntz,
    match_timestamp_br timestamp_ntz, match_time string, status string, home_team string,
    away_team string, score_home bigint, score_away bigint, logo_home string, logo_away string,
    ingestion_ts timestamp_ntz, league_name string"""

GOLD = """
    league_name string, match_day date, total_matches bigint, total_goals bigint,
    avg_goals_match double"""

LEAGUES = "code string, league_name string"

SILVER_COLUMNS = [field.split()[0] for field in SILVER.split(",")]
