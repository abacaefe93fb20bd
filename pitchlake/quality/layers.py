"""Data quality and reconciliation checks for the bronze and silver layers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    explode_outer,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    row_number,
    struct,
    trim,
    upper,
    when,
)

from pitchlake.functions.clock import (
    SECONDS_PER_HOUR,
    parse_local_date,
    add_seconds,
    whole_seconds_between,
)
from pitchlake.functions.football import (
    FINISHED,
    KNOWN_STATUSES,
    LIVE_STATUSES,
    UPCOMING_STATUSES,
    requested_season,
    is_valid_match_id,
    has_final_score,
    has_score,
    is_played_as_scheduled,
)
from pitchlake.functions.names import with_normalized_names
from pitchlake.plans.bronze import with_lineage
from pitchlake.plans.cleansing import (
    EXTRACTION_ORDER,
    SCORE_FIELDS,
    get_expected_matches,
    explode_matches,
)
from pitchlake.plans.feed import PUBLICATION_ORDER
from pitchlake.plans.gold import compute_daily_stats
from pitchlake.session import materialize

# A match still open this long after kick-off will not get its result from a scheduled run.
_OVERDUE_SECONDS = 24 * SECONDS_PER_HOUR


def find_unmapped_codes(bronze: DataFrame, leagues: DataFrame) -> DataFrame:
    """Return competition codes with no league mapping, suggesting a league for likely typos."""
    code = col("competition_code")
    unmapped_codes = (
        bronze.select(
            code, "source_file", "ingestion_ts", col("matches.id").alias("ids")
        )
        .join(leagues, code == col("code"), "anti")
        .withColumn("id", explode_outer("ids"))
        .groupBy(code)
        .agg(
            count_distinct("source_file").alias("files"),
            count_distinct("id").alias("matches"),
            F.min("ingestion_ts").alias("first_ingested"),
            F.max("ingestion_ts").alias("last_ingested"),
        )
    )
    suggestions = leagues.selectExpr("code", "league_name AS suggested_league")
    return unmapped_codes.join(
        suggestions, upper(trim(code)) == col("code"), "left"
    ).drop("code")


def reconcile(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Reconcile silver against bronze for each day that has bronze files.

    Expected matches are classified as ``missing``, ``wrong_day``, ``stale`` or ``agreeing``.
    A silver match that is not expected on any day is ``unexpected``.
    """
    finding = expr("""
        CASE WHEN due.match_day IS NULL THEN 'unexpected'
             WHEN held.match_day IS NULL THEN 'missing'
             WHEN held.match_day != due.match_day THEN 'wrong_day'
             WHEN held.status <=> due.status AND held.score_home <=> due.score_home
                  AND held.score_away <=> due.score_away THEN 'agreeing'
             ELSE 'stale' END AS finding""")
    findings = (
        get_expected_matches(bronze, SCORE_FIELDS)
        .alias("due")
        .join(silver.alias("held"), "match_id", "full")
        .select(coalesce("due.match_day", "held.match_day").alias("match_day"), finding)
    )
    counts = findings.groupBy("match_day").agg(
        count_if(col("finding") != "unexpected").alias("expected"),
        *(
            count_if(col("finding") == name).alias(name)
            for name in ("missing", "wrong_day", "stale", "agreeing", "unexpected")
        ),
    )
    return _file_days(bronze).join(counts, "match_day", "left").fillna(0)


def detect_stats_drift(gold: DataFrame, silver: DataFrame) -> DataFrame:
    """Return the (day, league) pairs whose match or goal totals differ between gold and silver.

    The daily job builds gold from that day's files, while the dashboard's match cards read
    silver, which later moves and merges keep changing. Gold rows are deduplicated, and missing
    totals are treated as 0.
    """
    silver_stats = compute_daily_stats(silver)
    gold_stats = gold.select(*silver_stats.columns).distinct()
    combined_stats = gold_stats.selectExpr("*", "'gold' AS layer").union(
        silver_stats.selectExpr("*", "'silver'")
    )
    return (
        combined_stats.groupBy("match_day", "league_name")
        .pivot("layer", ["gold", "silver"])
        .agg(
            F.sum("total_matches").alias("matches"), F.sum("total_goals").alias("goals")
        )
        .fillna(0)
        .where("gold_matches != silver_matches OR gold_goals != silver_goals")
    )


def find_unmerged_matches(bronze: DataFrame) -> DataFrame:
    """Find valid matches that no daily run merges because they only appear in other days' files.

    Returns the latest record for each match. The ``reason`` is ``day_not_run`` if bronze has no
    files for the match day, and ``not_listed`` if that day's files omit the match.
    """
    version_struct = struct(*EXTRACTION_ORDER, "match_day", "status")
    unmerged = (
        explode_matches(bronze, ["utc_date", "status"])
        .where(is_valid_match_id(col("raw_id")) & isnotnull("file_ts"))
        .withColumn("match_day", parse_local_date(col("utc_date")))
        .groupBy(col("raw_id").alias("match_id"))
        .agg(
            bool_or(col("match_day") == col("file_day")).alias("merged"),
            F.max(when(isnotnull("match_day"), version_struct)).alias("last"),
        )
        .where("NOT merged")
        .select("match_id", "last.*")
    )
    run_days = _file_days(bronze).withColumn("was_run", lit(True))
    return unmerged.join(run_days, "match_day", "left").selectExpr(
        "match_id",
        "competition_code",
        "match_day",
        "status",
        "source_file",
        "IF(was_run, 'not_listed', 'day_not_run') AS reason",
    )


def _file_days(bronze: DataFrame) -> DataFrame:
    return with_lineage(bronze).selectExpr("file_day AS match_day").distinct().dropna()


def compute_staleness(silver: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each silver match's provider state as of ingestion and its lag behind newer updates.

    Silver has one row per match, so the as-of join reduces to an equi-join and an aggregation.
    Deduplicating between the two lets Spark apply skew join optimization to hot match ids.
    """
    silver_matches = silver.selectExpr(
        "match_id", "status AS stored_status", "ingestion_ts"
    )
    provider_updates = updates.select("match_id", *PUBLICATION_ORDER, "status")
    is_newer = col("updated_at") > col("ingestion_ts")
    lag_seconds = whole_seconds_between(col("ingestion_ts"), col("updated_at"))
    update_stats = (
        provider_updates.join(silver_matches.drop("stored_status"), "match_id")
        .dropDuplicates(["update_id"])
        .groupBy("match_id")
        .agg(
            F.max(when(~is_newer, struct(*PUBLICATION_ORDER, "status"))).alias("asof"),
            count_if(is_newer).alias("newer_updates"),
            F.max(when(is_newer, lag_seconds)).alias("behind_seconds"),
        )
    )
    return silver_matches.join(update_stats, "match_id", "left").selectExpr(
        "match_id",
        "stored_status",
        "asof.update_id AS asof_update_id",
        "asof.status AS asof_status",
        "zeroifnull(newer_updates) AS newer_updates",
        "behind_seconds",
    )


def profile_quality_issues(silver: DataFrame) -> DataFrame:
    """Count silver data quality issues that affect gold or the dashboard, per competition."""
    status = col("status")
    issue_conditions = {
        "no_league": isnull("league_name"),
        "no_team": expr("(home_team != '' AND away_team != '') IS NOT TRUE"),
        "no_logo": expr("(logo_home != '' AND logo_away != '') IS NOT TRUE"),
        "half_score": isnull("score_home") != isnull("score_away"),
        "finished_unscored": (status == FINISHED) & ~has_score(),
        "unknown_status": status.isNull() | ~status.isin(*KNOWN_STATUSES),
        "overdue": col("is_overdue"),
    }
    return (
        _with_overdue(silver, is_open=status.isin(*UPCOMING_STATUSES, *LIVE_STATUSES))
        .groupBy("competition_code")
        .agg(
            count("*").alias("matches"),
            *(
                count_if(condition).alias(name)
                for name, condition in issue_conditions.items()
            ),
        )
    )


def plan_refetch_requests(silver: DataFrame, leagues: DataFrame) -> DataFrame:
    """Build the provider requests needed to backfill overdue results in tracked competitions.

    Extraction only requests current and future dates, so missed results are never refetched.
    An overdue match is one past its deadline with no final score, regardless of status, unless it
    is known not to have been played. Each request covers consecutive UTC days with such matches.
    A null season defaults to the season that extraction requested on that day.
    """
    season_keys = ["competition_code", "season"]
    day = col("match_timestamp_utc").cast("date")
    overdue_days = (
        _with_overdue(silver, is_open=is_played_as_scheduled() & ~has_final_score())
        .where("is_overdue")
        .withColumn(
            "season", coalesce("season", requested_season(col("competition_code"), day))
        )
        .groupBy(*season_keys, day.alias("day"))
        .count()
        .join(leagues, col("competition_code") == col("code"), "semi")
    )
    # Gaps and islands: date minus row number is constant across consecutive days.
    island_key = date_sub(
        "day", row_number().over(Window.partitionBy(*season_keys).orderBy("day"))
    )
    return (
        overdue_days.withColumn("run", island_key)
        .groupBy(*season_keys, "run")
        .agg(
            F.min("day").alias("date_from"),
            F.max("day").alias("date_to"),
            F.sum("count").alias("open_matches"),
        )
        .drop("run")
    )


def _with_overdue(silver: DataFrame, is_open: Column) -> DataFrame:
    latest_ingestion_ts = silver.agg(F.max("ingestion_ts")).scalar()
    deadline = add_seconds(col("match_timestamp_utc"), _OVERDUE_SECONDS)
    return silver.withColumn("is_overdue", is_open & (deadline < latest_ingestion_ts))


def find_duplicate_fixtures(
    silver: DataFrame, *, prefer_results: bool = False
) -> DataFrame:
    """Find matches with the same kick-off and teams but different ids, and flag the id to keep.

    Team names are normalized before comparison. The most recently ingested row is kept, with ties
    broken by lowest id. With ``prefer_results``, rows with a final score take priority so that
    deduplication does not lose a result.
    """
    matches_with_teams = silver.dropna(subset=["home_team", "away_team"]).select(
        "match_id",
        "match_day",
        "ingestion_ts",
        "match_timestamp_utc",
        (has_final_score() & lit(prefer_results)).alias("is_preferred"),
        col("home_team").alias("home"),
        col("away_team").alias("away"),
    )
    fixtures = materialize(with_normalized_names(matches_with_teams, "home", "away"))
    fixture_keys = ["match_timestamp_utc", "home", "away"]
    # The bitwise complement reverses the order of the ids, and unlike negation cannot overflow.
    precedence = expr("struct(is_preferred, ingestion_ts, ~match_id)")
    kept_match_id = max_by("match_id", precedence).alias("kept_match_id")
    row_count = count("*").alias("copies")
    duplicates = (
        fixtures.groupBy(*fixture_keys)
        .agg(kept_match_id, row_count)
        .where("copies > 1")
    )
    return fixtures.join(duplicates, fixture_keys).selectExpr(
        "match_id",
        "match_day",
        "kept_match_id",
        "match_id = kept_match_id AS is_kept",
        "copies",
    )
