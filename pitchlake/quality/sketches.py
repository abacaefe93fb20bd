"""Volume and delay estimates from fixed-size sketches, which keep shuffles small at any scale."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    percentile_approx,
    trunc,
)

from pitchlake.functions.clock import seconds_between
from pitchlake.plans.cleansing import explode_matches

# 2 ** 13 HyperLogLog registers give a standard error of about 1.1%.
_HLL_LG_CONFIG_K = 13

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def build_monthly_coverage_sketches(bronze: DataFrame) -> DataFrame:
    """Count entries and build match and team HLL sketches per competition and ingestion month."""
    month = trunc(col("ingestion_ts").cast("date"), "month").alias("ingest_month")
    # Prefix the team names because HLL sketches ignore empty strings.
    home_sketch, away_sketch = (
        hll_sketch_agg(concat(lit(":"), team_column), _HLL_LG_CONFIG_K)
        for team_column in ("home_team", "away_team")
    )
    return (
        explode_matches(bronze, ["home_team", "away_team"])
        .groupBy("competition_code", month)
        .agg(
            count("*").alias("entries"),
            hll_sketch_agg("raw_id", _HLL_LG_CONFIG_K).alias("match_sketch"),
            hll_union(home_sketch, away_sketch).alias("team_sketch"),
        )
    )


def estimate_coverage(sketches: DataFrame) -> DataFrame:
    """Roll up sketches into distinct match and team estimates by month, competition and overall."""
    return (
        sketches.rollup("competition_code", "ingest_month")
        .agg(
            expr("decode(grouping_id(), 0, 'month', 1, 'competition', 'all') AS level"),
            F.sum("entries").alias("entries"),
            hll_sketch_estimate(hll_union_agg("match_sketch")).alias("approx_matches"),
            hll_sketch_estimate(hll_union_agg("team_sketch")).alias("approx_teams"),
        )
        .select(
            "level",
            "competition_code",
            "ingest_month",
            "entries",
            "approx_matches",
            "approx_teams",
        )
    )


def estimate_delay_quantiles(updates: DataFrame) -> DataFrame:
    """Estimate p50, p90, p99 and max publication-to-delivery delay in seconds, per competition."""
    delay = seconds_between(col("updated_at"), col("received_at")).cast("double")
    return (
        updates.select("update_id", "competition_code", delay.alias("delay"))
        .distinct()
        .groupBy("competition_code")
        .agg(
            count("*").alias("updates"),
            percentile_approx("delay", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
            F.max("delay").alias("max_seconds"),
        )
        .selectExpr(
            "competition_code",
            "updates",
            "quantiles[0] AS p50_seconds",
            "quantiles[1] AS p90_seconds",
            "quantiles[2] AS p99_seconds",
            "max_seconds",
        )
    )


def find_heavy_hitters(
    df: DataFrame, columns: list[str], min_share: float = 0.002
) -> DataFrame:
    """Return values found in at least ``min_share`` of rows, for each of the string ``columns``.

    A frequent-items sketch yields at most ``2 / min_share`` candidates per column, with no false
    negatives. A second pass counts only those candidates, so the long tail is never shuffled.
    """
    candidates = df.freqItems(columns, min_share / 2).toDF(*columns)
    candidate_values = candidates.unpivot([], columns, "column_name", "values").select(
        "column_name", explode("values").alias("key_value")
    )
    return (
        df.unpivot([], columns, "column_name", "key_value")
        .join(broadcast(candidate_values), ["column_name", "key_value"], "semi")
        .groupBy("column_name", "key_value")
        .agg(count("*").alias("approx_rows"))
        .withColumn("total_rows", df.agg(count("*")).scalar())
        .where(col("approx_rows") / col("total_rows") >= min_share)
    )
