"""Team strength ratings on a common scale, in goals, fitted by ridge regression on goal margins.

The model is ``margin = home advantage + home rating - away rating``. With x as the ratings minus
the base rating, the best fit solves ``A x = b``: A is the Laplacian of the match graph plus the
L2 penalty on its diagonal, and b is each team's total margin net of home advantage.

The system is solved by conjugate gradient with a Jacobi (diagonal) preconditioner, using the
Chronopoulos and Gear (1989) variant, which needs one matrix-vector product and one reduction per
iteration. All vectors are columns of one table with a row per team; only scalars are collected
to the driver. The much larger edge table is partitioned once and never reshuffled.
"""

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, count_if, expr, lit

from pitchlake.analytics.sides import get_team_results
from pitchlake.session import cached, materialize, rows_per_task

BASE_RATING = 100.0

# Shrinks a team towards the base rating as strongly as this many draws against an average team.
L2_PENALTY = 10.0


class ConvergenceError(RuntimeError):
    """Raised when a fit cannot be shown to have converged to the requested tolerance."""


def compute_strength_ratings(
    silver: DataFrame, tolerance: float = 0.001, max_steps: int = 500
) -> DataFrame:
    """Return team ratings, provably within ``tolerance`` of the optimum, and the home advantage."""
    matchups = materialize(
        get_team_results(silver)
        .groupBy("team", "opponent")
        .agg(
            count("*").alias("meetings"),
            count_if("is_home").alias("at_home"),
            expr("sum(goals_for - goals_against) AS margin"),
            expr(
                "sum(goals_for - goals_against) FILTER (WHERE is_home) AS home_margin"
            ),
        )
    )
    home_advantage = (
        matchups.agg(F.sum("home_margin") / F.sum("at_home")).first()[0] or 0.0
    )
    teams = matchups.groupBy("team").agg(
        F.sum("meetings").alias("played"),
        ceil(count("*") / rows_per_task(silver.sparkSession)).alias("salts"),
        (F.sum("margin") - home_advantage * expr("sum(2 * at_home - meetings)")).alias(
            "b"
        ),
    )
    # Salt teams with many opponents across as many tasks as needed. Spark can split the skewed
    # join that assigns the salts only if its other side is a materialised table.
    teams = materialize(teams)
    edges = (
        matchups.join(teams.selectExpr("team AS opponent", "salts"), "opponent")
        .selectExpr(
            "team", "opponent", "meetings", "pmod(xxhash64(team), salts) AS salt"
        )
        .repartition("opponent", "salt")
    )
    with cached(edges):
        solution = _solve_conjugate_gradient(edges, teams, tolerance, max_steps)
    return solution.select(
        "team",
        "played",
        (BASE_RATING + col("x")).alias("rating"),
        lit(home_advantage).alias("home_advantage"),
    )


def _solve_conjugate_gradient(
    edges: DataFrame, teams: DataFrame, tolerance: float, max_steps: int
) -> DataFrame:
    """Solve ``A x = b`` by preconditioned conjugate gradient.

    Columns: solution x, residual r, preconditioned residual z and direction p; a_v denotes A v.
    """
    vectors = teams.selectExpr("*", "0D AS x", "b AS r", "0D AS p", "0D AS a_p")
    prev_rz = step_size = None
    for _ in range(max_steps):
        vectors, metrics = _checkpoint_and_reduce(_with_matvec_products(edges, vectors))
        # A is diagonally dominant by a margin of L2_PENALTY, so each rating's error is bounded
        # by the maximum absolute residual divided by L2_PENALTY.
        if metrics.worst_residual <= tolerance * L2_PENALTY:
            return vectors
        if not metrics.rz:
            break
        beta = metrics.rz / prev_rz if prev_rz else 0.0
        curvature = metrics.zaz - (beta * metrics.rz / step_size if prev_rz else 0.0)
        prev_rz = metrics.rz
        step_size = metrics.rz / curvature
        vectors = vectors.withColumns(
            {
                "p": col("z") + beta * col("p"),
                "a_p": col("a_z") + beta * col("a_p"),
            }
        ).withColumns(
            {
                "x": col("x") + step_size * col("p"),
                "r": col("r") - step_size * col("a_p"),
            }
        )
    raise ConvergenceError(
        f"The ratings did not come within {tolerance} in {max_steps} steps."
    )


def _with_matvec_products(edges: DataFrame, vectors: DataFrame) -> DataFrame:
    """Add z, A z and A x. The last gives the true residual, free of accumulated error."""
    passthrough_cols = ["played", "salts", "b", "x", "r", "p", "a_p", "z"]
    diagonal = col("played") + L2_PENALTY
    preconditioned = vectors.withColumn("z", col("r") / diagonal)
    diagonal_terms = preconditioned.select(
        "team",
        *passthrough_cols,
        col("r").alias("a_z"),
        (diagonal * col("x")).alias("a_x"),
    )
    salted_vectors = preconditioned.selectExpr(
        "team AS opponent", "explode(sequence(0, salts - 1)) AS salt", "z", "x"
    )
    off_diagonal_terms = edges.join(salted_vectors, ["opponent", "salt"]).selectExpr(
        "team", "-meetings * z AS a_z", "-meetings * x AS a_x"
    )
    return (
        diagonal_terms.unionByName(off_diagonal_terms, allowMissingColumns=True)
        .groupBy("team")
        .agg(*(F.sum(name).alias(name) for name in [*passthrough_cols, "a_z", "a_x"]))
    )


def _checkpoint_and_reduce(vectors: DataFrame) -> tuple[DataFrame, Row]:
    """Checkpoint the vectors and compute the iteration's three scalar metrics in the same pass."""
    observation = Observation()
    observed = vectors.observe(
        observation,
        expr("sum(r * z) AS rz"),
        expr("sum(z * a_z) AS zaz"),
        expr("coalesce(max(abs(b - a_x)), 0) AS worst_residual"),
    )
    return materialize(observed), Row(**observation.get)
