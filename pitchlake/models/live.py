"""In-play win, draw and loss probabilities based on the score and elapsed time.

Each live update maps to a *game state*: the home side's lead and the five-minute step since
kick-off. A state's probabilities are its observed outcome frequencies, smoothed towards those for
the same lead across all steps to handle rare states. These are in turn smoothed towards a prior
that rises with the lead, which also serves as the fallback for unseen leads.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, floor, isnotnull, struct, when, zeroifnull

from pitchlake.functions.clock import parse_instant, seconds_between
from pitchlake.functions.football import (
    LIVE_STATUSES,
    has_final_score,
    has_score,
    match_outcome,
)
from pitchlake.operators.groups import join_null_safe
from pitchlake.plans.feed import get_latest_updates
from pitchlake.session import materialize

_STEP_SECONDS = 300

# Smoothing pseudo-count: the weight of the coarser estimate, as a number of updates.
_PRIOR_UPDATES = 10

# In the prior, each goal of lead adds this much to the log-odds of a win versus a draw.
_LOG_ODDS_PER_GOAL = 1.2
_MIN_WEIGHT = 1e-9

_GAME_STATE_KEYS = ["lead", "step"]
_OUTCOMES = {"p_home": "H", "p_draw": "D", "p_away": "A"}


def get_live_updates(updates: DataFrame) -> DataFrame:
    """Return deduplicated in-play updates with their ``lead`` and time ``step``.

    The step is null if the kick-off time cannot be parsed.
    """
    elapsed = seconds_between(parse_instant(col("utc_date")), col("updated_at"))
    return (
        updates.where(
            col("status").isin(*LIVE_STATUSES) & isnotnull("match_id") & has_score()
        )
        .select(
            "update_id",
            "match_id",
            (col("score_home") - col("score_away")).alias("lead"),
            floor(elapsed / _STEP_SECONDS).alias("step"),
        )
        .distinct()
    )


def get_final_outcomes(updates: DataFrame) -> DataFrame:
    """Return ``(match_id, actual)`` with H, D or A taken from each match's latest final score.

    The result is materialised because Spark cannot split a skewed join against window output.
    """
    final_updates = get_latest_updates(updates.where(has_final_score()))
    return materialize(
        final_updates.select("match_id", match_outcome().alias("actual"))
    )


@dataclass(frozen=True)
class LiveModel:
    """In-play model holding ``H``, ``D`` and ``A`` outcome counts per observed game state."""

    counts: DataFrame

    @classmethod
    def fit(cls, updates: DataFrame) -> "LiveModel":
        """Fit the model to the live updates of matches that have a final score in ``updates``."""
        outcome_counts = (
            F.sum(when(col("actual") == outcome, col("count")).otherwise(0)).alias(
                outcome
            )
            for outcome in _OUTCOMES.values()
        )
        counts_per_match = (
            get_live_updates(updates).groupBy("match_id", *_GAME_STATE_KEYS).count()
        )
        grouped_by_state = counts_per_match.join(
            get_final_outcomes(updates), "match_id"
        ).groupBy(*_GAME_STATE_KEYS)
        return cls(materialize(grouped_by_state.agg(*outcome_counts)))

    def predict(self, updates: DataFrame) -> DataFrame:
        """Predict outcome probabilities for each live update from its own game state only."""
        outcomes = list(_OUTCOMES.values())
        state_counts = self.counts.select(
            *_GAME_STATE_KEYS, struct(outcomes).alias("now")
        )
        totals = struct([F.sum(outcome).alias(outcome) for outcome in outcomes]).alias(
            "ever"
        )
        lead_counts = materialize(self.counts.groupBy("lead").agg(totals))
        enriched = join_null_safe(
            get_live_updates(updates), state_counts, _GAME_STATE_KEYS, "left"
        )
        probabilities = (
            _smoothed_probability(
                "now",
                outcome,
                _smoothed_probability("ever", outcome, _prior_probability(outcome)),
            ).alias(name)
            for name, outcome in _OUTCOMES.items()
        )
        return enriched.join(lead_counts, "lead", "left").select(
            "update_id", "match_id", *probabilities
        )


def _smoothed_probability(counts_col: str, outcome: str, prior: Column) -> Column:
    counts = {
        label: zeroifnull(f"{counts_col}.{label}") for label in _OUTCOMES.values()
    }
    return (counts[outcome] + _PRIOR_UPDATES * prior) / (
        sum(counts.values()) + _PRIOR_UPDATES
    )


def _prior_probability(outcome: str) -> Column:
    lead = col("lead").cast("double")
    weights = {
        label: exp(_LOG_ODDS_PER_GOAL * (sign * lead - F.abs(lead))) + _MIN_WEIGHT
        for label, sign in {"H": 1, "D": 0, "A": -1}.items()
    }
    return weights[outcome] / sum(weights.values())
