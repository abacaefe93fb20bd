"""Goal and outcome forecasts from each team's attack and defence factors (Maher, 1982).

A side's goals are Poisson distributed with mean ``venue mean * own attack * opponent defence``.
Both factors are 1 for an average team, and a defence factor above 1 indicates a weak defence.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    count,
    exp,
    expr,
    greatest,
    lit,
    log,
    sequence,
    sqrt,
    struct,
    tanh,
    when,
)

from pitchlake.analytics.sides import get_team_results
from pitchlake.models.strength import ConvergenceError
from pitchlake.session import materialize

# Pseudo-count of goals scored and conceded at exactly the average rate. It shrinks the factors
# of teams with few results towards 1.
PRIOR_GOALS = 12.0

_MIN_PROBABILITY = 1e-6

# Fraction of each update to apply. Undamped, the attack and defence factors would oscillate.
_DAMPING = 2 / 3

# At or above this many total expected goals, the goal margin is approximately normal.
_NORMAL_APPROX_MIN_GOALS = 200


@dataclass(frozen=True)
class GoalModel:
    """Poisson model holding mean home and away goals and ``(team, attack, defence)`` factors."""

    home_mean: float
    away_mean: float
    factors: DataFrame

    @classmethod
    def fit(
        cls, silver: DataFrame, tolerance: float = 0.01, max_passes: int = 500
    ) -> "GoalModel":
        """Fit the model to the results in ``silver``.

        A factor is the ratio of a team's goals to those of an average team against the same
        opponents. The first iteration assumes average opponents; each later one uses the previous
        iteration's factors, until no factor's relative error exceeds ``tolerance``.
        """
        matchups = materialize(
            get_team_results(silver)
            .groupBy("team", "opponent", "is_home")
            .agg(
                count("*").alias("meetings"),
                F.sum(greatest("goals_for", lit(0))).alias("scored"),
                F.sum(greatest("goals_against", lit(0))).alias("conceded"),
            )
        )
        # Smooth with one synthetic 1-1 draw so the means are positive even with no results.
        home_mean, away_mean = (
            matchups.where("is_home")
            .selectExpr(
                "coalesce((sum(scored) + 1) / (sum(meetings) + 1), 1)",
                "coalesce((sum(conceded) + 1) / (sum(meetings) + 1), 1)",
            )
            .first()
        )
        team_mean = when(col("is_home"), home_mean).otherwise(away_mean)
        opponent_mean = when(col("is_home"), away_mean).otherwise(home_mean)

        factors = matchups.selectExpr("team", "1D AS attack", "1D AS defence").limit(0)
        for _ in range(max_passes):
            ratios = (
                _with_factors(matchups, factors, "opponent")
                .groupBy("team")
                .agg(
                    _smoothed_goal_ratio(
                        "scored", team_mean * col("opponent_defence")
                    ).alias("attack"),
                    _smoothed_goal_ratio(
                        "conceded", opponent_mean * col("opponent_attack")
                    ).alias("defence"),
                )
            )
            factors, max_error = _update_factors(ratios, factors)
            if max_error <= tolerance:
                return cls(home_mean, away_mean, factors)
        raise ConvergenceError(
            f"The factors did not come within {tolerance} in {max_passes} passes."
        )

    def with_expected_goals(self, fixtures: DataFrame) -> DataFrame:
        """Add ``expected_home`` and ``expected_away``. Unknown teams are treated as average."""
        enriched = fixtures
        for side in ("home_team", "away_team"):
            enriched = _with_factors(enriched, self.factors, side)
        expected_home = self.home_mean * expr("home_team_attack * away_team_defence")
        expected_away = self.away_mean * expr("away_team_attack * home_team_defence")
        return enriched.select(
            *fixtures.columns,
            expected_home.alias("expected_home"),
            expected_away.alias("expected_away"),
        )

    def with_outcome_probabilities(self, fixtures: DataFrame) -> DataFrame:
        """Add the expected goals and ``p_home``, ``p_draw`` and ``p_away``, which sum to 1."""
        probabilities = _outcome_probabilities(
            col("expected_home"), col("expected_away")
        )
        total = expr("chances.home + chances.draw + chances.away")
        return (
            self.with_expected_goals(fixtures)
            .withColumn("chances", probabilities)
            .withColumns(
                {
                    f"p_{outcome}": col(f"chances.{outcome}") / total
                    for outcome in ("home", "draw", "away")
                }
            )
            .drop("chances")
        )


def _with_factors(df: DataFrame, factors: DataFrame, team_col: str) -> DataFrame:
    factor_cols = [f"{team_col}_attack", f"{team_col}_defence"]
    return df.join(factors.toDF(team_col, *factor_cols), team_col, "left").fillna(
        1.0, factor_cols
    )


def _update_factors(ratios: DataFrame, factors: DataFrame) -> tuple[DataFrame, float]:
    """Return the updated factors, materialised, and the old ones' maximum absolute log error."""
    log_errors = {
        name: log(col(name) / col(f"team_{name}")) for name in ("attack", "defence")
    }
    damped_factors = (
        (col(f"team_{name}") * exp(_DAMPING * error)).alias(name)
        for name, error in log_errors.items()
    )
    max_error = greatest(*map(F.abs, log_errors.values())).alias("gap")
    updated = materialize(
        _with_factors(ratios, factors, "team").select(
            "team", *damped_factors, max_error
        )
    )
    return updated.drop("gap"), updated.agg(F.max("gap")).first()[0] or 0.0


def _smoothed_goal_ratio(goals_col: str, expected_per_match: Column) -> Column:
    # Decimal sums are exact, so the fit does not depend on row order.
    expected_goals = F.sum(
        (col("meetings") * expected_per_match).cast("decimal(28, 8)")
    ).cast("double")
    return (F.sum(goals_col) + PRIOR_GOALS) / (expected_goals + PRIOR_GOALS)


def _outcome_probabilities(home_mean: Column, away_mean: Column) -> Column:
    """Return a struct of strictly positive ``home``, ``draw`` and ``away`` probabilities."""
    total_mean = home_mean + away_mean

    def prob_margin_above(threshold: float) -> Column:
        # Page's approximation of the normal CDF.
        z = (home_mean - away_mean - threshold) / sqrt(total_mean)
        return (1 + tanh(0.7978845608 * (z + 0.044715 * z**3))) / 2

    p_home = prob_margin_above(0.5)
    p_home_or_draw = prob_margin_above(-0.5)
    probabilities = {
        "home": p_home,
        "draw": p_home_or_draw - p_home,
        "away": 1 - p_home_or_draw,
    }
    normal_approx = struct(
        [(p + _MIN_PROBABILITY).alias(outcome) for outcome, p in probabilities.items()]
    )
    return when(total_mean >= _NORMAL_APPROX_MIN_GOALS, normal_approx).otherwise(
        _sum_score_probabilities(home_mean, away_mean)
    )


def _sum_score_probabilities(home_mean: Column, away_mean: Column) -> Column:
    """Sum Poisson score probabilities into home win, draw and away win probabilities."""
    # Truncate where the remaining tail probability is negligible.
    max_goals = (ceil(2 * greatest(home_mean, away_mean)) + 8).cast("int")

    def make_struct(**fields: Column) -> Column:
        return struct(*(value.alias(name) for name, value in fields.items()))

    def add_score(acc: Column, next_score: Column) -> Column:
        return make_struct(
            home=acc.home + acc.home_at * acc.away_below,
            draw=acc.draw + acc.home_at * acc.away_at,
            away=acc.away + acc.away_at * acc.home_below,
            home_below=acc.home_below + acc.home_at,
            away_below=acc.away_below + acc.away_at,
            home_at=acc.home_at * home_mean / next_score,
            away_at=acc.away_at * away_mean / next_score,
        )

    min_probability = lit(_MIN_PROBABILITY)
    zero = lit(0.0)
    initial_state = make_struct(
        home=min_probability,
        draw=min_probability,
        away=min_probability,
        home_below=zero,
        away_below=zero,
        home_at=exp(-home_mean),
        away_at=exp(-away_mean),
    )
    scores = sequence(lit(1), max_goals)
    return aggregate(
        scores,
        initial_state,
        add_score,
        lambda acc: make_struct(home=acc.home, draw=acc.draw, away=acc.away),
    )
