"""Test the skew-resistant operators against naive reference implementations."""

import statistics
from collections import defaultdict
from datetime import datetime, timedelta
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from pitchlake.operators import components, groups
from pitchlake.operators.components import connected_components
from pitchlake.operators.intervals import join_within
from pitchlake.operators.timeline import SLICE_COLUMN, Timeline
from pitchlake.session import ROWS_PER_TASK_SETTING, overriding
from tests.support.build import make_df
from tests.support.compare import sort_rows, collect_sorted

few_examples = settings(max_examples=6, deadline=None, derandomize=True, database=None)
keyed_value = st.tuples(st.sampled_from(["a", "b", None]), st.integers(-9, 9))
keyed_values = st.lists(keyed_value, min_size=4)


def values_for_key(rows, key):
    return [value for row_key, value in rows if row_key == key]


@few_examples
@given(keyed_values)
def test_latest_per_key_does_not_depend_on_row_order(spark, rows):
    expected = sort_rows({(key, max(values_for_key(rows, key))) for key, _ in rows})
    for ordering in (rows, rows[::-1]):
        versions = make_df(
            spark, "key string, version int", [*ordering, (rows[0][0], None)]
        )
        assert (
            collect_sorted(groups.latest_per_key(versions, ["key"], ["version"]))
            == expected
        )


@few_examples
@given(keyed_values)
def test_with_rank_gives_ties_the_same_rank(spark, rows):
    scores = make_df(spark, "key string, score int", rows)
    ranked = groups.with_rank(scores, ["key"], ["score"], "rank")
    expected = [
        (k, v, 1 + sum(other > v for other in values_for_key(rows, k))) for k, v in rows
    ]
    assert collect_sorted(ranked) == sort_rows(expected)


@few_examples
@given(keyed_values)
def test_median_is_exact_across_buckets(spark, rows):
    df = make_df(spark, "key string, value int", rows)
    expected = {(key, statistics.median(values_for_key(rows, key))) for key, _ in rows}
    medians = groups.exact_median(df, ["key"], "value", "median", band_width=3)
    assert collect_sorted(medians) == sort_rows(expected)


def test_group_totals_are_added_to_every_row_of_salted_group(spark):
    rows = [("hot", n) for n in range(3000)] + [(None, 1), (None, 2)]
    totals = groups.with_group_totals(
        make_df(spark, "key string, n int", rows), ["key"], "n", total=(F.sum, col("n"))
    )
    sums = {key: sum(values_for_key(rows, key)) for key in ("hot", None)}
    assert collect_sorted(totals) == sort_rows((key, n, sums[key]) for key, n in rows)


def test_join_within_distributes_skewed_time_bucket_across_tasks(spark, tiny_tasks):
    timestamp_expr = "TIMESTAMP_NTZ '2026-01-10 19:00:00'"
    events = spark.range(600).selectExpr(
        "IF(id % 3 = 0, -1, id) AS key", "id", timestamp_expr
    )
    join_inputs = events.toDF("key", "first", "began"), events.toDF(
        "key", "second", "ended"
    )
    overrides = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with overriding(spark, overrides):
        pairs = join_within(*join_inputs, "key", ("began", "ended"), 10)
        partition_sizes = [
            row["count"]
            for row in pairs.groupBy(spark_partition_id()).count().collect()
        ]
    assert (
        sum(partition_sizes) == 200**2 + 400
        and max(partition_sizes) < sum(partition_sizes) / 4
    )


@pytest.mark.parametrize("salted", [False, True])
def test_join_within_includes_both_bounds_and_keeps_unmatched_rows(
    spark, request, salted
):
    if salted:
        request.getfixturevalue("tiny_tasks")
    rng, midnight = Random(0), datetime(2026, 1, 10)
    timestamps = [
        midnight + timedelta(seconds=rng.randrange(-60, 60)) for _ in range(70)
    ]
    events = [(rng.randrange(3), timestamp) for timestamp in timestamps]
    starts, ends = events[:40], events[40:]
    joined = join_within(
        make_df(spark, "key int, began timestamp_ntz", starts),
        make_df(spark, "key int, ended timestamp_ntz", ends),
        "key",
        ("began", "ended"),
        10,
        "left",
    )
    expected = []
    for key, start in starts:
        matching_ends = [
            end
            for end in values_for_key(ends, key)
            if 0 <= (end - start).total_seconds() <= 10
        ]
        expected += [(key, start, end) for end in matching_ends or [None]]
    assert collect_sorted(joined) == sort_rows(expected)


class TestTimeline:
    @pytest.fixture
    def events(self):
        rng = Random(0)
        keys = ["hot"] * 150 + ["warm"] * 40 + ["cold", "cold", "single"]
        return [
            (key, seq, rng.randrange(3))
            for seq, key in enumerate(rng.sample(keys, 193))
        ]

    @staticmethod
    def check(timeline, events):
        actual = (
            timeline.where(col("at") % 7 != 0)
            .with_previous("before", "value")
            .with_next("after", "value")
            .with_running_counts(zeros=col("value") == 0)
            .with_recent("recent", "value", 20)
        )
        events_by_key = defaultdict(list)
        for key, seq, value in events:
            if seq % 7:
                events_by_key[key].append((seq, value))
        expected = []
        for key_events in events_by_key.values():
            values = [value for _, value in key_events]
            padded = [None, *values, None]
            expected += [
                (
                    seq,
                    padded[i],
                    padded[i + 2],
                    values[: i + 1].count(0),
                    values[:i][-20:],
                )
                for i, (seq, _) in enumerate(key_events)
            ]
        columns = ["at", "before.value", "after.value", "zeros", "recent"]
        assert collect_sorted(actual.rows, *columns) == sort_rows(expected)

    def test_unskewed_keys_use_regular_windows(self, spark, events):
        timeline = Timeline.of(
            make_df(spark, "key string, at int, value int", events), "key", ["at"]
        )
        assert timeline.sliced is None
        self.check(timeline, events)

    def test_hot_keys_are_sliced_without_changing_the_result(
        self, spark, tiny_tasks, events
    ):
        df = make_df(spark, "key string, at int, value int", events + events[:50])
        timeline = Timeline.of(df, "key", ["at"], distinct=True)
        max_slice_size = (
            timeline.sliced.groupBy("key", SLICE_COLUMN)
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
        assert max_slice_size <= 16
        assert collect_sorted(timeline.ordinary, "key") == [
            ("cold",),
            ("cold",),
            ("single",),
        ]
        self.check(timeline, events)


@pytest.mark.parametrize("task_rows", [50, 400])
def test_slice_size_never_exceeds_rows_per_task(spark, task_rows):
    df = spark.range(30_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN -1 ELSE id % 40 END key", "id"
    )
    with overriding(spark, {ROWS_PER_TASK_SETTING: task_rows}):
        timeline = Timeline.of(df, "key", ["id"], slice_rows=10**6)
    sizes = timeline.sliced.coalesce(4).groupBy("key", SLICE_COLUMN).count()
    assert (
        timeline.ordinary.isEmpty()
        and sizes.agg(F.max("count")).first()[0] <= task_rows
    )


@pytest.mark.parametrize("distinct", [True, False])
def test_partition_size_stays_bounded_with_many_small_keys(spark, distinct):
    num_rows = 260_000 * spark.sparkContext.defaultParallelism
    df = spark.range(num_rows).selectExpr("id DIV 4 AS key", "id")
    lagged_df = (
        Timeline.of(df, "key", ["id"], distinct=distinct)
        .with_previous("before", "id")
        .rows
    )
    with overriding(spark, {"spark.sql.shuffle.partitions": 2}):
        partition_stats = lagged_df.groupBy(spark_partition_id()).agg(
            count("*"), count("before")
        )
        _, sizes, non_null_counts = zip(*partition_stats.collect())
    assert (sum(sizes), sum(non_null_counts)) == (num_rows, num_rows * 3 // 4)
    assert max(sizes) < 220_000


def test_components_first_pass_uses_multiple_partitions_on_small_graph(
    spark, monkeypatch
):
    partition_counts = []
    original_leaders = components._leaders
    monkeypatch.setattr(
        components,
        "_leaders",
        lambda edges, seed: partition_counts.append(edges.rdd.getNumPartitions())
        or original_leaders(edges, seed),
    )
    labels = connected_components(spark.range(200).selectExpr("id", "id + 1"))
    assert collect_sorted(labels, "count(*)", "count(DISTINCT component)") == [(201, 1)]
    assert partition_counts[0] > 1


def test_components_converge_without_single_partition_pass(spark, monkeypatch):
    original_leaders = components._leaders
    monkeypatch.setattr(
        components,
        "_leaders",
        lambda edges, seed: original_leaders(edges.repartition(4), seed),
    )
    labels = connected_components(spark.range(60).selectExpr("id", "id + 1"))
    assert collect_sorted(labels, "count(*)", "count(DISTINCT component)") == [(61, 1)]


def test_components_handle_long_chains_and_star_graphs(spark, tiny_tasks):
    chain = [(f"c{n}", f"c{n + 1}") for n in range(60)]
    star = [(f"s{n}", "hub") for n in range(30)]
    edges = [
        *chain,
        *star,
        *star,
        ("x", "y"),
        ("y", "x"),
        ("alone", "alone"),
        ("half", None),
    ]
    nodes_by_component = defaultdict(set)
    labels = connected_components(make_df(spark, "a string, b string", edges))
    for node, component in labels.collect():
        nodes_by_component[component].add(node)
    expected = [
        {node for edge in subgraph for node in edge}
        for subgraph in ([("x", "y")], star, chain)
    ]
    assert sorted(nodes_by_component.values(), key=len) == expected
    assert all(label in nodes for label, nodes in nodes_by_component.items())
