"""Match history reconstructed from the change feed, since silver keeps only the latest state."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
    isnull,
    max_by,
    min_by,
    struct,
    when,
)

from pitchlake.functions.clock import parse_instant, to_local, whole_seconds_between
from pitchlake.functions.football import has_final_score, match_outcome
from pitchlake.operators.groups import exact_median
from pitchlake.operators.timeline import Timeline
from pitchlake.plans.cleansing import SCORE_FIELDS
from pitchlake.plans.feed import PUBLICATION_ORDER
from pitchlake.session import materialize

_STATE_COLUMNS = ("kickoff_utc", *SCORE_FIELDS)


def build_match_timeline(updates: DataFrame, *columns: Column | str) -> Timeline:
    """Build a deduplicated timeline of ``columns`` for each match, in publication order."""
    df = updates.where("match_id IS NOT NULL").select(
        "match_id", *PUBLICATION_ORDER, *columns
    )
    return Timeline.of(df, "match_id", PUBLICATION_ORDER, distinct=True)


def _kickoff() -> Column:
    return parse_instant(col("utc_date")).alias("kickoff_utc")


def build_state_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per version of a match's kick-off, status and score."""
    return (
        build_match_timeline(updates, _kickoff(), *SCORE_FIELDS)
        .with_previous("previous", *_STATE_COLUMNS)
        .with_next("next", "updated_at")
        .with_running_counts(
            version=~col("previous").eqNullSafe(struct(*_STATE_COLUMNS))
        )
        .per_key(_aggregate_versions)
    )


def _aggregate_versions(updates: DataFrame) -> DataFrame:
    is_current = bool_or(isnull("next"))
    return (
        updates.groupBy("match_id", "version", *_STATE_COLUMNS)
        .agg(
            F.min("updated_at").alias("valid_from"),
            when(~is_current, F.max("next.updated_at")).alias("valid_to"),
            is_current.alias("is_current"),
            count("*").alias("updates"),
        )
        .withColumn("version", col("version").cast("int"))
    )


def find_rescheduled_matches(updates: DataFrame) -> DataFrame:
    """Summarize kick-off changes per match: count, net shift and whether the local date changed."""
    kickoff_changes = (
        build_match_timeline(updates, _kickoff())
        .where(isnotnull("kickoff_utc"))
        .with_previous("previous", "kickoff_utc")
        .rows.where("kickoff_utc != previous.kickoff_utc")
    )
    sort_key = struct(*PUBLICATION_ORDER)
    first = col("first_kickoff")
    last = col("last_kickoff")
    return (
        kickoff_changes.groupBy("match_id")
        .agg(
            count("*").alias("moves"),
            F.max("updated_at").alias("last_moved_at"),
            min_by("previous.kickoff_utc", sort_key).alias("first_kickoff"),
            max_by("kickoff_utc", sort_key).alias("last_kickoff"),
        )
        .withColumns(
            {
                "shift_seconds": whole_seconds_between(first, last),
                "day_changed": to_local(first).cast("date")
                != to_local(last).cast("date"),
            }
        )
    )


def find_score_corrections(updates: DataFrame) -> DataFrame:
    """Return final score corrections with the previous score and whether the outcome changed."""
    final_scores = updates.where(has_final_score()).withColumn(
        "outcome", match_outcome()
    )
    result_cols = ["score_home", "score_away", "outcome"]
    timeline = build_match_timeline(final_scores, *result_cols).with_previous(
        "old", *result_cols
    )
    corrections = timeline.rows.where(
        "score_home != old.score_home OR score_away != old.score_away"
    )
    return corrections.selectExpr(
        "update_id",
        "match_id",
        "updated_at AS corrected_at",
        "old.score_home AS old_home",
        "old.score_away AS old_away",
        "score_home",
        "score_away",
        "outcome != old.outcome AS outcome_changed",
    )


def transitions(updates: DataFrame) -> DataFrame:
    """Compute the frequency of each status transition and the time spent in the prior status."""
    status_periods = (
        build_match_timeline(updates.where("status IS NOT NULL"), "status")
        .with_previous("previous", "status")
        .where(expr("status IS DISTINCT FROM previous.status"))
        .with_next("next", "status", "updated_at")
    )
    changes = materialize(
        status_periods.rows.where("next IS NOT NULL").select(
            "match_id",
            col("status").alias("from_status"),
            col("next.status").alias("to_status"),
            whole_seconds_between(col("updated_at"), col("next.updated_at")).alias(
                "seconds"
            ),
        )
    )
    keys = ["from_status", "to_status"]
    totals = changes.groupBy(*keys).agg(
        count("*").alias("transitions"),
        count_distinct("match_id").alias("matches"),
        (F.sum("seconds") / count("*")).alias("mean_seconds"),
    )
    outgoing_total = F.sum("transitions").over(Window.partitionBy("from_status"))
    return totals.join(
        exact_median(changes, keys, "seconds", "median_seconds"), keys
    ).withColumn("share", col("transitions") / outgoing_total)
