"""Per-match streaming jobs over the change feed: score alerts and kick-off-to-result joins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, explode, expr

from pitchlake.analytics.history import build_match_timeline
from pitchlake.functions.clock import SECONDS_PER_HOUR, whole_seconds_between
from pitchlake.functions.football import FINISHED, has_score
from pitchlake.operators.intervals import join_within
from pitchlake.operators.merge import replace_groups
from pitchlake.session import cached
from pitchlake.sources.tables import (
    DayPartitionedTable,
    expand_days,
    collect_distinct_days,
)
from pitchlake.streaming.runner import StreamJob

# Partition column for these jobs' tables: the UTC date on which the update was published.
UPDATE_DAY = "update_day"

# Maximum time after a kick-off event within which a result is joined to it.
RESULT_TIMEOUT_SECONDS = 4 * SECONDS_PER_HOUR


def _with_update_day(df: DataFrame) -> DataFrame:
    return df.withColumn(UPDATE_DAY, col("updated_at").cast("date"))


def _select_score_columns(updates_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the columns these jobs persist, dropping updates with a null ``match_id``."""
    columns = [
        "update_id",
        "match_id",
        "updated_at",
        "score_home",
        "score_away",
        *extra_columns,
    ]
    return _with_update_day(updates_df.where("match_id IS NOT NULL").select(*columns))


def detect_score_changes(updates_df: DataFrame) -> DataFrame:
    """Return one row per update that changes a match's score, as ``goal`` or ``taken_back``."""
    score_columns = ["score_home", "score_away"]
    timeline = build_match_timeline(
        updates_df.where(has_score()), *score_columns
    ).with_previous("before", *score_columns)
    return (
        timeline.rows.selectExpr(
            "update_id",
            "match_id",
            "updated_at",
            *score_columns,
            "score_home - zeroifnull(before.score_home) AS home_change",
            "score_away - zeroifnull(before.score_away) AS away_change",
        )
        .where("home_change != 0 OR away_change != 0")
        .withColumn(
            "kind",
            expr("IF(least(home_change, away_change) < 0, 'taken_back', 'goal')"),
        )
    )


class ScoreAlertsJob(StreamJob):
    """Maintains ``alerts`` as the result of ``detect_score_changes`` over all updates so far.

    ``scores`` stores every published score, and the state store tracks which partitions hold each
    match's scores. Alerts for the matches in a batch are recomputed from only those partitions,
    so a late-arriving update corrects or retracts the alerts that follow it in event time.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        self.scores = DayPartitionedTable(spark, f"{base_path}/scores", UPDATE_DAY)
        self.alerts = DayPartitionedTable(spark, f"{base_path}/alerts", UPDATE_DAY)

    def track(self, updates_df: DataFrame) -> DataFrame:
        """Union the new scores with one row per updated match listing its partition ``days``."""
        scores_df = _select_score_columns(updates_df.where(has_score()))
        days_by_match_df = scores_df.groupBy("match_id").agg(
            collect_set(UPDATE_DAY).alias("days")
        )
        return scores_df.unionByName(days_by_match_df, allowMissingColumns=True)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            affected_days = collect_distinct_days(batch_df, explode("days"))
            self.scores.append(batch_df.where("days IS NULL").drop("days").distinct())

            match_ids_df = batch_df.where("days IS NOT NULL").select("match_id")
            with cached(
                self.scores.read(affected_days).join(match_ids_df, "match_id", "semi")
            ) as history_df:
                alerts_df = _with_update_day(detect_score_changes(history_df))
                replace_groups(self.alerts, alerts_df, match_ids_df, affected_days)


def join_kickoffs_to_results(events_df: DataFrame) -> DataFrame:
    """Left join each kick-off event to its match's results within ``RESULT_TIMEOUT_SECONDS``."""
    kickoffs_df = events_df.where("NOT is_result").selectExpr(
        "update_id AS start_update_id",
        "match_id",
        "updated_at AS started_at",
        UPDATE_DAY,
    )
    results_df = events_df.where("is_result").selectExpr(
        "update_id AS end_update_id",
        "match_id",
        "updated_at AS ended_at",
        "score_home",
        "score_away",
    )
    time_columns = ("started_at", "ended_at")
    return join_within(
        kickoffs_df,
        results_df,
        "match_id",
        time_columns,
        RESULT_TIMEOUT_SECONDS,
        "left",
    ).select(
        "start_update_id",
        "end_update_id",
        "match_id",
        "started_at",
        whole_seconds_between(*map(col, time_columns)).alias("elapsed_seconds"),
        "score_home",
        "score_away",
        UPDATE_DAY,
    )


class KickoffToResultJob(StreamJob):
    """Maintains ``pairs`` of kick-off events (in play at 0-0) and final results.

    ``notices`` stores both event types, so they can arrive in either order. A result can belong
    to a kick-off from the previous day, so each batch recomputes the pairs for its matches on its
    own days and the day before each.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        self.notices = DayPartitionedTable(spark, f"{base_path}/notices", UPDATE_DAY)
        self.pairs = DayPartitionedTable(spark, f"{base_path}/pairs", UPDATE_DAY)

    def apply(self, updates_df: DataFrame, batch_id: int) -> None:
        events_df = updates_df.withColumn("is_result", col("status") == FINISHED).where(
            "is_result OR (status = 'IN_PLAY' AND score_home = 0 AND score_away = 0)"
        )
        with cached(
            _select_score_columns(events_df, "is_result").distinct()
        ) as new_events_df:
            affected_days = expand_days(
                collect_distinct_days(new_events_df, col(UPDATE_DAY)), before=1
            )
            self.notices.append(new_events_df)
            match_ids_df = new_events_df.select("match_id").distinct()
            history_df = self.notices.read(expand_days(affected_days, after=1))
            pairs_df = join_kickoffs_to_results(
                history_df.join(match_ids_df, "match_id", "semi").distinct()
            )
            replace_groups(self.pairs, pairs_df, match_ids_df, affected_days)
