"""Test ratings against reference implementations and forecasts on held-out matches."""

from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import spark_partition_id

from pitchlake.analytics.leagues import compute_standings
from pitchlake.models import queries
from pitchlake.models.goals import PRIOR_GOALS, GoalModel
from pitchlake.models.live import LiveModel
from pitchlake.models.seasons import projected_points
from pitchlake.models.strength import ConvergenceError, compute_strength_ratings
from pitchlake.models.styles import cluster_team_styles
from pitchlake.session import overriding
from pitchlake.sources.snapshot import Snapshot
from tests.support.awkward import EdgeCaseTableGenerator
from tests.support.build import (
    make_feed_df,
    match,
    make_silver_df,
    update,
    write_snapshot,
)
from tests.support.compare import assert_same_rows, collect_sorted

PROBABILITY_COLUMNS = ["p_home", "p_draw", "p_away"]
FEATURE_COLUMNS = ["scored_mean", "conceded_mean", "draw_share"]


def read_results(folder) -> pd.DataFrame:
    matches = pd.read_parquet(folder / "silver_matches.parquet")
    complete = matches.dropna(
        subset=["score_home", "score_away", "home_team", "away_team"]
    )
    results = complete.query("status == 'FINISHED' and home_team != away_team")
    return results.sort_values(["match_timestamp_utc", "match_id"])


def label_outcomes(scores: pd.DataFrame) -> pd.Series:
    return np.sign(scores.score_home - scores.score_away).map({1: "H", 0: "D", -1: "A"})


def relative_log_loss(forecasts: pd.DataFrame, past_outcomes: pd.Series) -> float:
    """Return the forecast log loss divided by that of a historical class-frequency baseline."""
    labeled = forecasts.dropna(subset="actual")
    assert len(labeled) >= 1000
    true_class_probs = np.select(
        [labeled.actual == label for label in "HDA"],
        [labeled[name] for name in PROBABILITY_COLUMNS],
    )
    class_priors = past_outcomes.value_counts(normalize=True)
    return (
        np.log(true_class_probs).mean()
        / np.log(labeled.actual.map(class_priors)).mean()
    )


class TestElo:
    @staticmethod
    def played_in_order(folder):
        ratings = defaultdict(lambda: [1500.0])
        for row in read_results(folder).dropna(subset="competition_code").itertuples():
            home, away = (
                ratings[row.competition_code, t] for t in (row.home_team, row.away_team)
            )
            actual_score = (np.sign(row.score_home - row.score_away) + 1) / 2
            delta = 20 * (actual_score - 1 / (1 + 10 ** ((away[-1] - home[-1]) / 400)))
            home.append(home[-1] + delta)
            away.append(away[-1] - delta)
        return [
            (*team, len(history) - 1, history[-1], max(history))
            for team, history in ratings.items()
        ]

    def test_matches_reference_on_sample_tables(self, spark, sample_tables):
        folder = sample_tables / "sf0.01"
        ratings = queries.team_elo_ratings(spark, str(folder))
        assert_same_rows(ratings.collect(), self.played_in_order(folder))

    def test_matches_reference_when_large_competitions_are_chunked(
        self, spark, tiny_tasks, awkward_snapshot
    ):
        ratings = queries.team_elo_ratings(spark, str(awkward_snapshot))
        assert_same_rows(ratings.collect(), self.played_in_order(awkward_snapshot))


class TestStrength:
    @staticmethod
    def check(spark, folder):
        results = read_results(folder)
        teams = sorted({*results.home_team, *results.away_team})
        home, away = (
            results[[side]].to_numpy() == teams for side in ("home_team", "away_team")
        )
        design_matrix = home.astype(float) - away
        margins = (results.score_home - results.score_away).to_numpy()
        normal_matrix = design_matrix.T @ design_matrix + 10 * np.eye(len(teams))
        ratings = 100 + np.linalg.solve(
            normal_matrix, design_matrix.T @ (margins - margins.mean())
        )
        expected = zip(
            teams, (home | away).sum(axis=0), ratings, [margins.mean()] * len(teams)
        )
        actual = queries.team_strength_ratings(spark, str(folder)).collect()
        assert_same_rows(actual, expected, tolerance=0.001)

    def test_matches_reference_on_sample_tables(self, spark, sample_tables):
        self.check(spark, sample_tables / "sf0.001")

    def test_matches_reference_when_skewed_team_keys_are_salted(
        self, spark, tiny_tasks, awkward_snapshot
    ):
        self.check(spark, awkward_snapshot)

    def test_raises_when_ratings_do_not_converge(self, spark, awkward_snapshot):
        with pytest.raises(ConvergenceError):
            compute_strength_ratings(
                Snapshot(spark, str(awkward_snapshot)).silver, 1e-30, max_steps=2
            )


class TestStyles:
    def test_clusters_are_compact_and_independent_of_partitioning(
        self, spark, sample_tables
    ):
        silver = Snapshot(spark, str(sample_tables / "sf0.01")).silver
        clustered = cluster_team_styles(silver)
        assert collect_sorted(clustered) == collect_sorted(
            cluster_team_styles(silver.repartition(5))
        )

        teams = clustered.toPandas()
        results = read_results(sample_tables / "sf0.01")
        match_counts = pd.concat([results.home_team, results.away_team]).value_counts()
        assert (
            dict(zip(teams.team, teams.played))
            == match_counts[match_counts >= 10].to_dict()
        )
        scaled_features = (
            teams[FEATURE_COLUMNS] - teams[FEATURE_COLUMNS].mean()
        ) / teams[FEATURE_COLUMNS].std(ddof=0)
        centroids = scaled_features.groupby(teams.cluster).mean()
        distances = (
            (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
        ).sum(axis=2)
        assert list(centroids.index) == [0, 1, 2, 3]
        assert (
            distances[teams.index, teams.cluster].sum() <= 0.55 * scaled_features.size
        )
        assert (distances.argmin(axis=1) == teams.cluster).mean() >= 0.95

    def test_four_different_teams_get_four_clusters(self, spark):
        matches = [
            match(1, (1, 0), teams=("A", "B")),
            match(2, (5, 2), teams=("C", "D")),
        ]
        clustered = cluster_team_styles(make_silver_df(spark, matches), min_results=1)
        expected = [
            ("A", 1, 0, 0, 1),
            ("B", 0, 1, 0, 0),
            ("C", 5, 2, 0, 3),
            ("D", 2, 5, 0, 2),
        ]
        assert (
            collect_sorted(clustered, "team", *FEATURE_COLUMNS, "cluster") == expected
        )


class TestForecasts:
    @pytest.fixture
    def folder(self, sample_tables):
        return sample_tables / "sf0.1"

    @pytest.fixture
    def training(self, folder):
        results = read_results(folder)
        return results[results.match_timestamp_utc < queries.FIXTURE_CUTOFF]

    def test_expected_goals_beat_mean_score_baseline(self, spark, folder, training):
        labeled = queries.expected_goals_model(spark, str(folder)).toPandas().dropna()
        actual = labeled[["actual_home", "actual_away"]].to_numpy()
        squared_error = (
            labeled[["expected_home", "expected_away"]].to_numpy() - actual
        ) ** 2
        baseline_error = (
            training[["score_home", "score_away"]].mean().to_numpy() - actual
        ) ** 2
        assert squared_error.mean() <= 0.95 * baseline_error.mean()

    def test_outcome_probabilities_beat_class_frequency_baseline(
        self, spark, folder, training
    ):
        forecasts = queries.match_outcome_model(spark, str(folder)).toPandas()
        assert relative_log_loss(forecasts, label_outcomes(training)) <= 0.97

    def test_projected_points_beat_points_per_game_baseline(self, spark, folder):
        join_keys = ["competition_code", "season", "team"]
        final_standings = compute_standings(
            Snapshot(spark, str(folder)).silver
        ).toPandas()
        projected = queries.season_projection(spark, str(folder)).toPandas()
        teams = projected.merge(
            final_standings, on=join_keys, suffixes=("", "_in_the_end")
        )
        teams = teams.query(
            "played > 0 < remaining and played + remaining == played_in_the_end"
        )
        baseline_points = teams.points / teams.played * teams.played_in_the_end
        assert len(teams) >= 100
        assert (
            (teams.projected_points - teams.points)
            .between(0, 3 * teams.remaining)
            .all()
        )
        squared_error = (teams.projected_points - teams.points_in_the_end) ** 2
        assert (
            squared_error.mean()
            < ((baseline_points - teams.points_in_the_end) ** 2).mean()
        )

    def test_live_probabilities_beat_class_frequency_baseline(self, spark, folder):
        updates = pd.read_parquet(folder / "match_updates.parquet").drop_duplicates(
            "update_id"
        )
        scored_updates = updates.dropna(subset=["match_id", "score_home", "score_away"])
        sorted_updates = scored_updates.sort_values(["updated_at", "update_id"])
        history = sorted_updates[sorted_updates.updated_at < queries.LIVE_CUTOFF]
        final_outcomes = label_outcomes(
            history[history.status == "FINISHED"].groupby("match_id").last()
        )
        live_updates = history[history.status.isin(["IN_PLAY", "PAUSED"])]
        forecasts = queries.live_win_probability(spark, str(folder)).toPandas()
        assert (
            relative_log_loss(forecasts, live_updates.match_id.map(final_outcomes))
            <= 0.8
        )

    @pytest.mark.parametrize(
        "query", [queries.match_outcome_model, queries.live_win_probability]
    )
    def test_edge_case_rows_get_valid_probabilities(
        self, spark, awkward_snapshot, query
    ):
        forecasts = query(
            spark, str(awkward_snapshot), cutoff=datetime(2019, 2, 16)
        ).toPandas()
        assert len(forecasts) > 0 and forecasts.iloc[:, 0].is_unique
        assert (forecasts[PROBABILITY_COLUMNS] > 0).all(axis=None)
        assert np.allclose(forecasts[PROBABILITY_COLUMNS].sum(axis=1), 1)

    def test_future_results_do_not_leak_into_forecasts(
        self, spark, awkward_snapshot, tmp_path
    ):
        matches = EdgeCaseTableGenerator(seed=1).all()["silver_matches"]
        holdout_rows = [
            row
            for row in matches
            if row["match_timestamp_utc"] >= queries.FIXTURE_CUTOFF
        ]
        for row in holdout_rows:
            row.update(status="FINISHED", score_home=0, score_away=9)
        original, perturbed = (
            collect_sorted(
                queries.match_outcome_model(spark, str(folder)),
                "match_id",
                *PROBABILITY_COLUMNS
            )
            for folder in (
                awkward_snapshot,
                write_snapshot(tmp_path, silver_matches=matches),
            )
        )
        assert original == perturbed and len(original) == len(holdout_rows)

    def test_future_updates_do_not_leak_into_live_forecasts(
        self, spark, awkward_snapshot, tmp_path
    ):
        cutoff = datetime(2019, 2, 16)
        updates = EdgeCaseTableGenerator(seed=1).all()["match_updates"]
        early_updates = [
            row for row in updates if row["updated_at"] < cutoff + timedelta(days=1)
        ]
        all_forecasts, early_forecasts = (
            collect_sorted(
                queries.live_win_probability(spark, str(folder), cutoff),
                "update_id",
                *PROBABILITY_COLUMNS
            )
            for folder in (
                awkward_snapshot,
                write_snapshot(tmp_path, match_updates=early_updates),
            )
        )
        assert set() < set(early_forecasts) < set(all_forecasts)

    def test_skewed_match_join_is_split_across_tasks(self, spark, query):
        now, n_updates = datetime(2026, 1, 10, 20), 6000
        live_updates = [
            update(n, n if n % 3 else 0, now, (n % 17, 0), status="IN_PLAY")
            for n in range(n_updates)
        ]
        feed = [*live_updates, update(n_updates, 0, now, (1, 0), status="FINISHED")]
        skew_join_conf = {
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        }
        with overriding(spark, skew_join_conf):
            forecasts = query("live_win_probability", match_updates=feed)
            # Counting in Spark would prune the columns, and AQE detects skew by shuffle bytes.
            partition_ids = (
                forecasts.withColumn("task", spark_partition_id()).toPandas().task
            )
        rows_per_partition = partition_ids.value_counts().tolist()
        assert (
            sum(rows_per_partition) == n_updates
            and max(rows_per_partition) < n_updates / 6
        )

    def test_goal_factors_converge_to_fixed_point(self, spark):
        silver = make_silver_df(
            spark, [match(n, (3, 1), teams=("A", "B")) for n in range(20)]
        )
        swapped = make_silver_df(
            spark, [match(n, (1, 3), teams=("B", "A")) for n in range(20)]
        )
        model = GoalModel.fit(silver.union(swapped), tolerance=0.001)
        (_, attack, _), (_, _, defence) = collect_sorted(model.factors)
        baseline_goals = 20 * (model.home_mean + model.away_mean) * defence
        assert attack == pytest.approx(
            (120 + PRIOR_GOALS) / (baseline_goals + PRIOR_GOALS), 0.001
        )
        with pytest.raises(ConvergenceError):
            GoalModel.fit(silver.union(swapped), max_passes=1)

    def test_predicts_winner_for_extreme_scores(self, spark):
        silver = make_silver_df(spark, [match(1, (5000, 3000))])
        assert (
            GoalModel.fit(silver).with_outcome_probabilities(silver).first().p_home
            > 0.99
        )

    def test_win_probability_increases_with_lead(self, spark):
        now = datetime(2026, 1, 10, 20)
        feed = [update(lead, 1, now, (lead, 0), status="IN_PLAY") for lead in (3, 4, 7)]
        forecasts = LiveModel.fit(make_feed_df(spark, [])).predict(
            make_feed_df(spark, feed)
        )
        p_lead_3, p_lead_4, p_lead_7 = (
            p_home for _, p_home in collect_sorted(forecasts, "update_id", "p_home")
        )
        assert 0.9 < p_lead_3 < p_lead_4 < p_lead_7 < 1

    def test_active_season_projection_includes_teams_without_remaining_fixtures(
        self, spark
    ):
        results = [match(1, (1, 0), teams=("A", "B")), match(2, (1, 0), season=2025)]
        fixtures = make_silver_df(spark, [match(3, teams=("B", "C"))])
        projected = projected_points(make_silver_df(spark, results), fixtures)
        expected = [("A", 3, 0), ("B", 0, 1), ("C", 0, 1)]
        assert collect_sorted(projected, "team", "points", "remaining") == expected
