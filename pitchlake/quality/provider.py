"""Extraction audits: provider response health and gaps in coverage."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    date_sub,
    explode,
    expr,
    greatest,
    lit,
    trunc,
    when,
    zeroifnull,
)

from pitchlake.functions.clock import (
    at_hour,
    parse_local_date,
    parse_instant,
    add_seconds,
    to_local,
)
from pitchlake.functions.football import requested_season, has_final_score
from pitchlake.operators.groups import top_per_key
from pitchlake.plans.extraction import RUN_HOURS_UTC, classify_responses
from pitchlake.plans.feed import PUBLICATION_ORDER, is_valid_update, get_latest_updates
from pitchlake.session import materialize

# A run that starts at least this long after its scheduled time is treated as a manual run.
_GRACE_SECONDS = 15 * 60


def summarize_response_health(responses: DataFrame) -> DataFrame:
    """Count requests by outcome for each competition and UTC day."""
    outcomes = {
        "connection_errors": "connection_error",
        "http_errors": "http_error",
        "bad_bodies": "bad_body",
        "empty_answers": "empty_answer",
        "with_matches": "with_matches",
    }
    # Deduplicate after parsing to avoid shuffling response bodies.
    distinct_responses = (
        classify_responses(responses)
        .select(
            "response_id", "competition_code", "run_ts", "outcome", "matches_listed"
        )
        .distinct()
    )
    return (
        distinct_responses.groupBy(
            "competition_code", col("run_ts").cast("date").alias("run_date")
        )
        .agg(
            count("*").alias("requests"),
            *(
                count_if(col("outcome") == outcome).alias(name)
                for name, outcome in outcomes.items()
            ),
            zeroifnull(F.sum("matches_listed")).alias("matches_listed"),
        )
        .withColumn(
            "failure_share",
            expr("(connection_errors + http_errors + bad_bodies) / requests"),
        )
    )


def find_missed_runs(responses: DataFrame) -> DataFrame:
    """Return scheduled runs that were ``not_run`` or ``all_failed``, with the last prior success.

    Every feed is expected to run at each scheduled hour of every UTC day on which any feed ran.
    """
    run_ts = col("run_ts")
    is_on_time = run_ts < add_seconds(col("due_at"), _GRACE_SECONDS)
    is_success = col("http_status") == 200
    slot_stats = materialize(
        responses.withColumn("due_at", _last_scheduled_time(run_ts))
        .groupBy("feed", "due_at")
        .agg(
            collect_set(run_ts.cast("date")).alias("run_days"),
            bool_or(is_on_time).alias("ran"),
            bool_or(is_on_time & is_success).alias("succeeded"),
            F.max(when(is_success, run_ts)).alias("success_at"),
        )
    )
    # The number of calendar days bounds both this array and each feed's window partition below.
    active_days = slot_stats.select(explode("run_days").alias("day")).agg(
        collect_set("day")
    )
    expected_runs = (
        slot_stats.select("feed")
        .distinct()
        .withColumn("days", active_days.scalar())
        .select("feed", explode("days").alias("day"))
        .select("feed", explode(array(*_scheduled_times(col("day")))).alias("due_at"))
        .withColumn("is_due", lit(True))
    )
    feed_window = Window.partitionBy("feed").orderBy("due_at")
    preceding_window = feed_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        expected_runs.join(slot_stats, ["feed", "due_at"], "full")
        .withColumn("last_success", F.max("success_at").over(preceding_window))
        .where("is_due AND succeeded IS NOT TRUE")
        .selectExpr(
            "feed",
            "due_at",
            "IF(ran, 'all_failed', 'not_run') AS reason",
            "last_success",
        )
    )


def _scheduled_times(day: Column) -> list[Column]:
    return [at_hour(day, hour) for hour in RUN_HOURS_UTC]


def _last_scheduled_time(timestamp: Column) -> Column:
    """Return the latest scheduled time at or before ``timestamp``."""
    day = timestamp.cast("date")
    elapsed_slots = (when(slot <= timestamp, slot) for slot in _scheduled_times(day))
    return greatest(at_hour(date_sub(day, 1), max(RUN_HOURS_UTC)), *elapsed_slots)


def count_season_mismatches(updates: DataFrame) -> DataFrame:
    """Count matches whose season differs from the requested one, per competition and month."""
    month = trunc(parse_instant(col("utc_date")).cast("date"), "month")
    return (
        get_latest_updates(updates)
        .select("competition_code", "season", month.alias("kickoff_month"))
        .dropna()
        .withColumn(
            "asked_season",
            requested_season(col("competition_code"), col("kickoff_month")),
        )
        .groupBy("competition_code", "kickoff_month", "asked_season")
        .agg(
            count("*").alias("matches"),
            expr("count_if(season != asked_season) AS missed"),
        )
        .withColumn("missed_share", expr("missed / matches"))
    )


def summarize_result_timeliness(updates: DataFrame) -> DataFrame:
    """Summarize when final scores are first published relative to the daily job, per competition.

    A result is ``in_time`` if published by the match day's last scheduled extraction,
    ``before_midnight`` if an extra run that day would capture it, and ``after_midnight`` if it is
    too late for that day's run.
    """
    final_scores = updates.where(is_valid_update() & has_final_score())
    first_results = top_per_key(
        final_scores, ["match_id"], PUBLICATION_ORDER, 1, "number"
    )
    day = col("match_day")
    published_at = col("updated_at")
    timing = (
        when(published_at <= at_hour(day, max(RUN_HOURS_UTC)), "in_time")
        .when(to_local(published_at).cast("date") == day, "before_midnight")
        .otherwise("after_midnight")
    )
    return (
        first_results.withColumn("match_day", parse_local_date(col("utc_date")))
        .withColumn("timing", timing)
        .groupBy("competition_code")
        .agg(
            count("*").alias("results"),
            *(
                count_if(col("timing") == name).alias(name)
                for name in ("in_time", "before_midnight", "after_midnight")
            ),
        )
    )
