"""Streaming monitors for the provider's feed volume, late updates and outages."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lag,
    lit,
)

from pitchlake.functions.clock import SECONDS_PER_HOUR, truncate_to_hour, add_seconds
from pitchlake.operators.merge import replace_groups, read_or_empty
from pitchlake.session import cached, materialize
from pitchlake.sources.tables import (
    DayPartitionedTable,
    expand_days,
    collect_distinct_days,
)
from pitchlake.streaming.matches import UPDATE_DAY
from pitchlake.streaming.runner import StreamJob

# Partition column: the UTC date of the run for failures, and of the last failure for incidents.
RUN_DAY = "run_day"

# An update that takes longer than this to arrive is late.
LATE_THRESHOLD_SECONDS = 10 * 60

# Just over the longest interval between scheduled runs, so consecutive failures share an incident.
INCIDENT_GAP_SECONDS = 16 * SECONDS_PER_HOUR


class UpdateRateJob(StreamJob):
    """Maintains ``hourly`` counts of deliveries, distinct updates and late updates per competition.

    ``deliveries`` has one row per update and batch. Duplicates of an update share its publication
    time, so they can be deduplicated within a single hourly window however late they arrive.
    Only the windows affected by a batch are recomputed.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        self.deliveries = DayPartitionedTable(
            spark, f"{base_path}/deliveries", UPDATE_DAY
        )
        self.hourly = DayPartitionedTable(spark, f"{base_path}/hourly", UPDATE_DAY)

    def apply(self, updates: DataFrame, batch_id: int) -> None:
        updated_at = col("updated_at")
        new_deliveries = (
            updates.groupBy(
                "update_id", "competition_code", "updated_at", "received_at"
            )
            .agg(count("*").alias("copies"))
            .withColumns(
                {
                    "batch": lit(batch_id).cast("bigint"),
                    UPDATE_DAY: updated_at.cast("date"),
                }
            )
        )
        self.deliveries.append(new_deliveries)
        hours = materialize(
            updates.select(
                truncate_to_hour(updated_at).alias("window_start")
            ).distinct()
        )
        days = collect_distinct_days(hours, col("window_start").cast("date"))

        # The number of distinct hours is bounded by the time range, so they are safe to broadcast.
        # A retried batch appends its rows again, so deduplicate before counting.
        join_condition = truncate_to_hour(updated_at) == col("window_start")
        affected = self.deliveries.read(days).join(
            broadcast(hours), join_condition, "semi"
        )
        deduplicated = affected.repartition("update_id").distinct()
        is_late = col("received_at") > add_seconds(updated_at, LATE_THRESHOLD_SECONDS)
        counts = (
            deduplicated.groupBy(
                "update_id", "competition_code", "updated_at", "received_at", UPDATE_DAY
            )
            .agg(F.sum("copies").alias("copies"))
            .groupBy(
                "competition_code",
                truncate_to_hour(updated_at).alias("window_start"),
                UPDATE_DAY,
            )
            .agg(
                F.sum("copies").alias("deliveries"),
                count("*").alias("updates"),
                count_if(is_late).alias("late_updates"),
                F.max("received_at").alias("last_received_at"),
            )
        )
        replace_groups(self.hourly, counts, hours, days)


def group_into_incidents(failures: DataFrame) -> DataFrame:
    """Sessionize each feed's failures by ``INCIDENT_GAP_SECONDS``, returning one row per incident.

    Failures in the same clock hour always share an incident, so the window runs over hourly
    aggregates. This bounds its size by the time range, regardless of how often a feed fails.
    """
    with_hour = failures.withColumn("hour", truncate_to_hour(col("run_ts")))
    feed_window = Window.partitionBy("feed").orderBy("hour")
    gap_cutoff = add_seconds(lag("latest").over(feed_window), INCIDENT_GAP_SECONDS)
    incident_by_hour = (
        with_hour.groupBy("feed", "hour")
        .agg(F.min("run_ts").alias("earliest"), F.max("run_ts").alias("latest"))
        .withColumn("after_gap", col("earliest") > gap_cutoff)
        .select(
            "feed", "hour", count_if("after_gap").over(feed_window).alias("incident")
        )
    )
    return (
        with_hour.distinct()
        .join(incident_by_hour, ["feed", "hour"])
        .groupBy("feed", "incident")
        .agg(
            F.min("run_ts").alias("first_failure"),
            F.max("run_ts").alias("last_failure"),
            count("*").alias("failures"),
            count_if(isnull("http_status")).alias("connection_errors"),
            count_distinct("competition_code").alias("competitions"),
        )
        .drop("incident")
    )


class SourceOutagesJob(StreamJob):
    """Incrementally maintains ``incidents`` as ``group_into_incidents`` over all failed requests.

    A late failure can extend a stored incident or merge two. Each feed in a batch is therefore
    recomputed from ``failures``, starting at the earliest incident its new failures can affect.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        self.failures = DayPartitionedTable(spark, f"{base_path}/failures", RUN_DAY)
        self.incidents = DayPartitionedTable(spark, f"{base_path}/incidents", RUN_DAY)

    def apply(self, responses: DataFrame, batch_id: int) -> None:
        new_failures = (
            responses.where("http_status IS DISTINCT FROM 200")
            .select("response_id", "feed", "run_ts", "competition_code", "http_status")
            .withColumn(RUN_DAY, col("run_ts").cast("date"))
        )
        self.failures.append(new_failures)
        with cached(self._reopened(new_failures)) as recompute_from:
            first_day = recompute_from.agg(
                F.min("since").cast("date").cast("string")
            ).first()[0]
            days = self.failures.days_from(first_day)
            recent_failures = (
                self.failures.read(days)
                .join(recompute_from, "feed")
                .where("run_ts >= since")
            )
            recomputed = group_into_incidents(recent_failures).withColumn(
                RUN_DAY, col("last_failure").cast("date")
            )
            unchanged = (
                read_or_empty(self.incidents, recomputed, days)
                .join(recompute_from, "feed", "left")
                .where("since IS NULL OR first_failure < since")
                .drop("since")
            )
            self.incidents.replace_days(recomputed.unionByName(unchanged), days)

    def _reopened(self, new_failures: DataFrame) -> DataFrame:
        """Return ``(feed, since)``: the time from which to recompute each feed's incidents."""
        earliest_failures = new_failures.groupBy("feed").agg(
            F.min("run_ts").alias("since")
        )
        if not self.incidents.exists():
            return earliest_failures
        gap_cutoff = add_seconds(col("last_failure"), INCIDENT_GAP_SECONDS)
        candidate_days = expand_days(
            collect_distinct_days(new_failures, col(RUN_DAY)), before=1
        )
        recent_incidents = self.incidents.read(
            self.incidents.days_from(min(candidate_days, default=None))
        )
        affected = recent_incidents.join(earliest_failures, "feed").where(
            gap_cutoff >= col("since")
        )
        start_times = earliest_failures.union(affected.select("feed", "first_failure"))
        return start_times.groupBy("feed").agg(F.min("since").alias("since"))
