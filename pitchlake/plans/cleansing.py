"""Flatten nested bronze envelopes into typed match rows, then validate and deduplicate them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    col,
    isnull,
    posexplode,
    when,
    zeroifnull,
)

from pitchlake.functions.clock import (
    format_hour_minute,
    parse_local_date,
    parse_instant,
    to_local,
)
from pitchlake.functions.football import is_valid_match_id
from pitchlake.operators.groups import join_null_safe, latest_per_key
from pitchlake.plans.bronze import ENVELOPE_KEY, with_lineage

# Maps each flattened match column to its nested field path in an envelope.
_ENTRY_PATHS = {
    "raw_id": "matches.id",
    "utc_date": "matches.utcDate",
    "status": "matches.status",
    "home_team": "matches.homeTeam.name",
    "away_team": "matches.awayTeam.name",
    "score_home": "matches.score.fullTime.home",
    "score_away": "matches.score.fullTime.away",
    "logo_home": "matches.homeTeam.crest",
    "logo_away": "matches.awayTeam.crest",
    "referees": "matches.referees",
    "entry": "matches",
}

# Sort columns that order entries by extraction. The file timestamp takes precedence over the
# ingestion time because late-arriving files are loaded after newer ones.
EXTRACTION_ORDER = (
    "file_ts",
    "source_file",
    "ingestion_ts",
    "envelope_position",
    "competition_code",
    "position",
)

SCORE_FIELDS = ("status", "score_home", "score_away")
SILVER_FIELDS = (*SCORE_FIELDS, "home_team", "away_team", "logo_home", "logo_away")


def with_kickoff_columns(df: DataFrame) -> DataFrame:
    """Parse ``utc_date`` into UTC and local timestamps, ``HH:mm`` and local day; null if invalid."""
    local_ts = col("match_timestamp_br")
    return (
        df.withColumn("match_timestamp_utc", parse_instant(col("utc_date")))
        .withColumn("match_timestamp_br", to_local(col("match_timestamp_utc")))
        .withColumns(
            {
                "match_time": format_hour_minute(local_ts),
                "match_day": local_ts.cast("date"),
            }
        )
    )


def explode_matches(bronze: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Explode envelopes into one row per match entry, valid or not, keeping the envelope columns.

    Each row has its 1-based array ``position``, the ``raw_id`` and the given ``fields``. Fields
    are selected by name because exploding the whole array makes Spark read every nested field.
    """
    array_columns = {name: col(_ENTRY_PATHS[name]) for name in ["raw_id", *fields]}
    # Nested schema pruning only applies to a projection directly above the scan.
    envelopes = with_lineage(bronze.withColumns(array_columns).drop("matches"))
    envelope_columns = [name for name in envelopes.columns if name not in array_columns]
    entry = posexplode(arrays_zip(*array_columns)).alias("offset", "zipped")
    return envelopes.select("*", entry).selectExpr(
        *envelope_columns, "offset + 1 AS position", "zipped.*"
    )


def parse_match_entries(
    bronze: DataFrame, fields: Sequence[str] = SILVER_FIELDS
) -> DataFrame:
    """Explode matches and add kick-off columns and a ``match_id``, null if invalid for silver."""
    raw_id = col("raw_id")
    entries = explode_matches(bronze, ["utc_date", *fields])
    return with_kickoff_columns(
        entries.withColumn("match_id", when(is_valid_match_id(raw_id), raw_id))
    )


def get_same_day_entries(
    bronze: DataFrame, fields: Sequence[str] = SILVER_FIELDS
) -> DataFrame:
    """Return the entries a daily run accepts: those with a valid id and a kick-off on the file day.

    A file also lists the next day's matches, which are loaded from that day's files instead.
    Most entries are superseded downstream, so the kick-off is left as a string at this stage.
    """
    on_file_day = parse_local_date(col("utc_date")) == col("file_day")
    return (
        explode_matches(bronze, ["utc_date", *fields])
        .where(is_valid_match_id(col("raw_id")) & on_file_day)
        .withColumnRenamed("raw_id", "match_id")
    )


def get_latest_entries(
    entries: DataFrame, keys: Sequence[str], file_order: Column | str = "source_file"
) -> DataFrame:
    """Return the latest extracted entry per key. ``file_order`` breaks file timestamp ties."""
    order = [file_order if name == "source_file" else name for name in EXTRACTION_ORDER]
    return latest_per_key(entries, keys, order)


def get_daily_matches(
    bronze: DataFrame,
    fields: Sequence[str] = SILVER_FIELDS,
    file_order: Column | str = "source_file",
) -> DataFrame:
    """Return the latest entry per day and match. A rescheduled match can appear on several days."""
    entries = get_same_day_entries(bronze, fields)
    latest = with_kickoff_columns(
        get_latest_entries(entries, ["file_day", "match_id"], file_order)
    )
    return latest.withColumn("match_day", col("file_day"))


def get_expected_matches(
    bronze: DataFrame, fields: Sequence[str] = SILVER_FIELDS
) -> DataFrame:
    """Return the expected silver entry per match, assuming every day was processed in order."""
    return with_kickoff_columns(
        get_latest_entries(get_same_day_entries(bronze, fields), ["match_id"])
    )


def count_rejected_ids(ids: Column) -> Column:
    """Count the ids in an array that are null or too large for silver."""
    return zeroifnull(array_size(F.filter(ids, lambda id_: ~is_valid_match_id(id_))))


def get_rejected_entries(bronze: DataFrame) -> DataFrame:
    """Return the full entries that fail silver validation, with their lineage and ``reason``.

    If a file was loaded more than once, only its latest load is considered.
    """
    reason = (
        when(isnull("raw_id"), "null_id")
        .when(isnull("match_id"), "id_overflow")
        .when(isnull("utc_date"), "null_date")
        .when(isnull("match_timestamp_utc"), "bad_date")
    )
    join_keys = [*ENVELOPE_KEY, "ingestion_ts"]
    # Invalid entries are rare, so filter to them first and avoid shuffling whole envelopes.
    rejected = (
        parse_match_entries(bronze, ["entry"])
        .select(*join_keys, "position", reason.alias("reason"), "entry")
        .where("reason IS NOT NULL")
        .distinct()
    )
    latest_loads = (
        with_lineage(bronze)
        .groupBy(*ENVELOPE_KEY)
        .agg(F.max("ingestion_ts").alias("ingestion_ts"))
    )
    return join_null_safe(rejected, latest_loads, join_keys)
