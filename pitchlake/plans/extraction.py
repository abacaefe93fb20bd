"""Extraction: write landing files from the provider's API responses or change feed."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    count,
    count_distinct,
    date_add,
    expr,
    inline,
    isnull,
    posexplode,
    shiftright,
    sort_array,
    struct,
    to_json,
    when,
)

from pitchlake import schemas
from pitchlake.functions.clock import parse_instant, utc_literal
from pitchlake.functions.file_names import build_landing_path
from pitchlake.functions.football import requested_season
from pitchlake.functions.strict_json import (
    ANY_VALUE,
    allowing_repeated_keys,
    member_text,
    parse_whole,
    typed_field,
)
from pitchlake.operators.groups import latest_per_key
from pitchlake.plans.feed import get_latest_updates
from pitchlake.session import cached, materialize
from pitchlake.sources.landing import LandingFolder
from pitchlake.sources.leagues import with_league_name

log = logging.getLogger(__name__)

# The UTC hours at which every feed's extractor is scheduled to run.
RUN_HOURS_UTC = (8, 23)

# Matches whose ids differ only in this many low bits are serialized as one chunk of their file.
_CHUNK_BITS = 12


@dataclass(frozen=True)
class ExtractionReport:
    """Counts of landed files and envelopes, and of skipped responses by reason."""

    files: int
    envelopes: int
    skipped: dict[str, int]


def classify_responses(responses: DataFrame, match_type: str = ANY_VALUE) -> DataFrame:
    """Add each response's ``outcome`` and, if its match array parses, the ``matches_listed`` count.

    The outcome is ``connection_error``, ``http_error``, ``bad_body``, ``empty_answer`` or
    ``with_matches``. A body is valid only if it is a complete JSON object whose ``matches``, if
    present, is an array of ``match_type``.
    """
    body_expr = "IF(http_status = 200, body, NULL)"
    origin_expr = "'Response ' || response_id"
    parsed = responses.withColumn(
        "answer",
        parse_whole(body_expr, f"struct<matches: array<{match_type}>>", origin_expr),
    )
    match_count = array_size("answer.matches")
    outcome = (
        when(isnull("http_status"), "connection_error")
        .when(col("http_status") != 200, "http_error")
        .when(isnull("answer"), "bad_body")
        .when(match_count > 0, "with_matches")
        .otherwise("empty_answer")
    )
    return parsed.withColumns({"outcome": outcome, "matches_listed": match_count}).drop(
        "answer"
    )


def land_responses(
    responses: DataFrame,
    leagues: DataFrame,
    landing: LandingFolder,
    *,
    check_types: bool = False,
) -> ExtractionReport:
    """Write one file per extraction run, with an envelope per tracked competition that has matches.

    If a request has several valid responses, the latest is used. Failed requests are skipped and
    counted without failing the run. Matches pass through unchanged; with ``check_types``, a
    response that violates the raw schema is skipped so that it cannot corrupt the whole file.
    """
    classified = classify_responses(
        responses, schemas.MATCH if check_types else ANY_VALUE
    )
    has_matches = col("outcome") == "with_matches"
    candidates = with_league_name(classified, leagues).select(
        "response_id",
        "competition_code",
        *_run_columns(col("feed"), col("run_ts")),
        when(~has_matches, col("outcome"))
        .when(isnull("league_name"), "untracked")
        .alias("skip_reason"),
        when(has_matches, member_text(col("body"), "matches")).alias("matches_json"),
    )
    with cached(candidates):
        skipped, envelope_count = _count_responses(candidates)
        valid_responses = candidates.where("skip_reason IS NULL")
        latest_responses = latest_per_key(
            valid_responses, ["file_path", "competition_code"], ["response_id"]
        )
        file_count = landing.write_envelopes(latest_responses, order="response_id")
    report = ExtractionReport(file_count, envelope_count, skipped)
    log.info("Landed responses: %s", report)
    return report


def _count_responses(candidates: DataFrame) -> tuple[dict[str, int], int]:
    counts_by_reason = (
        candidates.groupBy("skip_reason", "file_path", "competition_code")
        .agg(count_distinct("response_id").alias("responses"))
        .groupBy("skip_reason")
        .agg(F.sum("responses"), count("*"))
        .collect()
    )
    skipped, envelope_count = {}, 0
    for reason, response_count, request_count in counts_by_reason:
        if reason is None:
            reason = "superseded"
            response_count = response_count - request_count
            envelope_count = request_count
        if response_count:
            skipped[reason] = response_count
    return skipped, envelope_count


def plan_requests(leagues: DataFrame, run_ts: datetime) -> DataFrame:
    """Build one request per tracked competition: its season, for the run's UTC day and the next.

    The second day is needed because a local evening is already the next day in UTC.
    """
    run_day = utc_literal(run_ts).cast("date")
    return leagues.select(
        col("code").alias("competition_code"),
        requested_season(col("code"), run_day).alias("season"),
        run_day.alias("date_from"),
        date_add(run_day, 1).alias("date_to"),
    )


def land_window(
    updates: DataFrame, leagues: DataFrame, landing: LandingFolder, run_ts: datetime
) -> int:
    """Land a run's requested matches from the change feed as of ``run_ts``; return the file count.

    Each competition gets its own folder so that the run can be written and read in parallel.
    The JSON is serialized in bounded chunks across the cluster, and the task that writes a file
    only concatenates them.
    """
    snapshot = get_latest_updates(
        updates.where(col("updated_at") <= utc_literal(run_ts))
    )
    kickoff_day = parse_instant(col("utc_date")).cast("date")
    requested = snapshot.join(
        plan_requests(leagues, run_ts), ["competition_code", "season"]
    ).where(kickoff_day.between(col("date_from"), col("date_to")))
    match = struct(
        "match_id",
        "utc_date",
        "status",
        struct("home_team", "logo_home"),
        struct("away_team", "logo_away"),
        struct(struct("score_home", "score_away")),
        "referees",
    ).cast(schemas.MATCH)
    chunk_id = shiftright("match_id", _CHUNK_BITS).alias("piece")
    chunks = requested.groupBy("competition_code", chunk_id).agg(
        collect_list(match).alias("matches")
    )
    json_chunks = chunks.select(
        "piece",
        "competition_code",
        *_run_columns(col("competition_code"), utc_literal(run_ts)),
        to_json(sort_array("matches"), {"ignoreNullFields": "false"}).alias(
            "matches_json"
        ),
    )
    return landing.write_envelopes(json_chunks, order="piece")


def _run_columns(feed: Column, run_ts: Column) -> list[Column]:
    run_day = run_ts.cast("date")
    return [
        build_landing_path(feed, run_ts).alias("file_path"),
        run_day.cast("string").alias("extraction_date"),
        requested_season(col("competition_code"), run_day).alias("season"),
    ]


def extract_landed_matches(files: DataFrame) -> DataFrame:
    """Parse the matches in landed files permissively: values of the wrong type become null."""
    envelopes_schema = """array<struct<competition_code: string, extraction_date: string, season: bigint,
                                matches: array<variant>>>"""
    envelope_columns = ["file_path", "competition_code", "extraction_date", "season"]
    match = col("match")
    matches = (
        files.withColumn(
            "envelopes", parse_whole("body", envelopes_schema, "file_path")
        )
        .select("file_path", inline("envelopes"))
        .select(*envelope_columns, posexplode("matches").alias("offset", "match"))
        .select(
            *envelope_columns,
            expr("offset + 1 AS position"),
            typed_field(match, "$.id", "BIGINT").alias("match_id"),
            typed_field(match, "$.utcDate", "STRING").alias("utc_date"),
            typed_field(match, "$.status", "STRING").alias("status"),
            typed_field(match, "$.homeTeam.name", "STRING").alias("home_team"),
        )
    )
    with allowing_repeated_keys(files.sparkSession):
        return materialize(matches)
