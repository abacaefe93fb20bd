"""Builders for test input rows and files. All teams, matches and referees are fictional."""

import json
from collections.abc import Iterable
from datetime import UTC, date, datetime
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pitchlake import schemas
from pitchlake.sources.filesystem import Folder
from pitchlake.sources.lake import Lake

DAY = date(2026, 1, 10)
KICKOFF = "2026-01-10T19:00:00Z"
RUN_TS = datetime(2026, 1, 11, 2)

TABLE_SCHEMAS = {
    "api_responses": schemas.API_RESPONSES,
    "bronze_history": schemas.BRONZE,
    "gold_daily_stats": schemas.GOLD,
    "landing_files": schemas.LANDING_FILES,
    "leagues": schemas.LEAGUES,
    "match_updates": schemas.MATCH_UPDATES,
    "silver_matches": schemas.SILVER,
}

Score = tuple[int | None, int | None]


def entry(match_id, score: Score = (None, None), kickoff=KICKOFF, **fields) -> dict:
    """Build a match record in the provider's API format."""
    return {
        "id": match_id,
        "utcDate": kickoff,
        "status": "TIMED" if score == (None, None) else "FINISHED",
        "homeTeam": {"name": "Açores", "crest": "acores.png"},
        "awayTeam": {"name": "Brisa", "crest": ""},
        "score": {"fullTime": {"home": score[0], "away": score[1]}},
        "referees": [],
        **fields,
    }


def envelope(*matches: dict | None, code: str | None = "BSA", **fields) -> dict:
    """Build a landing file envelope containing one competition's matches."""
    header = {"competition_code": code, "extraction_date": "2026-01-10", "season": 2026}
    return {**header, "matches": list(matches), **fields}


def file_path(timestamp: str, feed: str = "main") -> str:
    return f"raw/{feed}/matches_data_{timestamp}.json"


def write_landing_file(
    lake: Lake, timestamp: str, body: list[dict] | str, feed: str = "main"
) -> str:
    """Write envelopes or raw text to the landing folder and return the file's relative path."""
    target = to_local_path(lake.landing.folder) / file_path(timestamp, feed)
    target.parent.mkdir(parents=True, exist_ok=True)
    target.write_text(
        body if isinstance(body, str) else as_json(body), encoding="utf-8"
    )
    return file_path(timestamp, feed)


def as_json(value: object) -> str:
    return json.dumps(value, indent=2, ensure_ascii=False)


def bronze_row(
    timestamp: str, *matches: dict | None, at: datetime = RUN_TS, **fields
) -> dict:
    """Build a bronze table row."""
    return {
        "source_file": file_path(timestamp),
        "ingestion_ts": at,
        **envelope(*matches, **fields),
    }


def match(
    match_id: int,
    score: Score = (None, None),
    kickoff: datetime = datetime(2026, 1, 10, 19),
    teams: tuple[str | None, str | None] = ("Açores", "Brisa"),
    **fields,
) -> dict:
    """Build a silver table row."""
    local_kickoff = kickoff.replace(tzinfo=UTC).astimezone(
        ZoneInfo("America/Sao_Paulo")
    )
    return {
        **_state(match_id, score, teams),
        "match_timestamp_utc": kickoff,
        "match_timestamp_br": local_kickoff.replace(tzinfo=None),
        "match_time": f"{local_kickoff:%H:%M}",
        "ingestion_ts": datetime(2026, 1, 10, 8),
        "league_name": "Brasileirão Série A",
        **fields,
    }


def update(
    update_id: int,
    match_id: int | None,
    at: datetime,
    score: Score = (None, None),
    **fields,
) -> dict:
    """Build a change feed row with no delivery delay by default."""
    return {
        **_state(match_id, score, ("Açores", "Brisa")),
        "update_id": update_id,
        "utc_date": KICKOFF,
        "updated_at": at,
        "received_at": at,
        **fields,
    }


def response(response_id: int, *matches: object, **fields) -> dict:
    """Build a successful API response row."""
    return {
        "response_id": response_id,
        "feed": "main",
        "run_ts": datetime(2026, 1, 10, 8),
        "competition_code": "BSA",
        "http_status": 200,
        "body": as_json({"count": len(matches), "matches": matches}),
        **fields,
    }


def _state(match_id: int | None, score: Score, teams: tuple) -> dict:
    return {
        "match_id": match_id,
        "competition_code": "BSA",
        "season": 2026,
        "status": "TIMED" if score == (None, None) else "FINISHED",
        "home_team": teams[0],
        "away_team": teams[1],
        "score_home": score[0],
        "score_away": score[1],
    }


def make_df(spark: SparkSession, ddl: str, rows: Iterable[dict | tuple]) -> DataFrame:
    """Create a DataFrame from dicts or tuples. Missing dict keys become nulls."""
    return spark.createDataFrame(_to_arrow_table(ddl, rows), ddl)


def make_silver_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    match_day = col("match_timestamp_br").cast("date")
    return make_df(spark, schemas.SILVER, rows).withColumn("match_day", match_day)


def make_bronze_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, schemas.BRONZE, rows)


def make_feed_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, schemas.MATCH_UPDATES, rows)


def make_responses_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, schemas.API_RESPONSES, rows)


def write_snapshot(folder: Path, **tables: list[dict]) -> Path:
    """Write all snapshot tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(ddl, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return folder


def _to_arrow_table(ddl: str, rows: Iterable[dict | tuple]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def to_local_path(folder: Folder) -> Path:
    return Path(folder.path.removeprefix("file:"))
