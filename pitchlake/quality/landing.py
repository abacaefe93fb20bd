"""Data quality audits of landing files, given as ``(file_path, landed_at, body)`` rows."""

from collections.abc import Iterator
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_except,
    array_position,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    date_add,
    element_at,
    expr,
    flatten,
    forall,
    from_json,
    get,
    inline,
    is_variant_null,
    isnotnull,
    isnull,
    lit,
    map_entries,
    map_filter,
    map_keys,
    map_values,
    octet_length,
    raise_error,
    reverse,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from pitchlake import schemas
from pitchlake.functions.clock import parse_local_date, to_local
from pitchlake.functions.file_names import parse_file_timestamp
from pitchlake.functions.football import is_valid_match_id
from pitchlake.functions.strict_json import (
    ANY_VALUE,
    UNLIMITED,
    allowing_repeated_keys,
    parse_whole,
)
from pitchlake.plans.bronze import filter_timestamped_files
from pitchlake.session import materialize
from pitchlake.sources.landing import parse_files
from pitchlake.sources.tables import Table

# Explodes a parsed file into its match entries in file order, or one null row if it has none.
_ENTRIES = "posexplode_outer(flatten(array_compact(envelopes.matches))) AS (entry_offset, entry)"


def audit_files(files: DataFrame, quarantine: Table) -> DataFrame:
    """Classify every file, and copy the invalid ones to ``quarantine``.

    Invalid files have a ``verdict`` of ``bad_name``, ``blank`` or ``malformed``. Valid files are
    ``no_matches`` or ``ok``, and include their envelope and match counts.
    """
    is_valid = isnotnull("file_ts") & isnotnull("envelopes")
    match_count = aggregate(
        "envelopes",
        lit(0).cast("bigint"),
        lambda acc, envelope: acc + zeroifnull(array_size(envelope["matches"])),
    )
    verdict = (
        when(isnull("file_ts"), "bad_name")
        .when(col("is_malformed"), "malformed")
        .when(isnull("envelopes"), "blank")
        .when(match_count == 0, "no_matches")
        .otherwise("ok")
    )
    audited = materialize(
        parse_files(files).select(
            "file_path",
            "file_ts",
            verdict.alias("verdict"),
            when(is_valid, size("envelopes")).cast("bigint").alias("envelopes"),
            when(is_valid, match_count).alias("matches"),
            octet_length("body").cast("bigint").alias("body_bytes"),
            when(~is_valid, col("body")).alias("body"),
        )
    )
    invalid_files = audited.where("envelopes IS NULL").select(
        "file_path", "verdict", "body"
    )
    quarantine.overwrite(invalid_files.hint("rebalance"))
    return audited.drop("body")


def build_run_ledger(files: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Report, for each day in a range, whether it had input and its match entry counts by outcome.

    Entries are rejected as ``bad_id``, ``bad_date`` or ``other_day``. The rest are either
    ``kept``, or ``superseded`` by another entry for the same match.
    """
    outcome = (
        when(isnull("entry_offset"), None)
        .when(~is_valid_match_id(col("entry.id")), "bad_id")
        .when(isnull("kickoff_day"), "bad_date")
        .when(col("kickoff_day") != col("run_day"), "other_day")
        .otherwise("accepted")
    )
    entries = (
        filter_timestamped_files(files)
        .where(col("file_day").between(first_day, last_day))
        .selectExpr(
            "file_day AS run_day", "corrupt_body IS NOT NULL AS is_malformed", _ENTRIES
        )
        .withColumn("kickoff_day", parse_local_date(col("entry.utcDate")))
        .withColumn("fate", outcome)
    )
    daily_counts = entries.groupBy("run_day").agg(
        expr("count_if(zeroifnull(entry_offset) = 0) AS files"),
        expr("count_if(is_malformed) AS malformed_files"),
        expr("count(fate) AS listed"),
        *(
            count_if(col("fate") == name).alias(name)
            for name in ("bad_id", "bad_date", "other_day", "accepted")
        ),
        expr("count(DISTINCT IF(fate = 'accepted', entry.id, NULL)) AS kept"),
    )
    date_spine = files.sparkSession.range(
        (last_day - first_day).days + 1, numPartitions=1
    ).select(date_add(lit(first_day), col("id").cast("int")).alias("run_day"))
    return (
        date_spine.join(daily_counts, "run_day", "left")
        .fillna(0)
        .selectExpr(
            "run_day",
            "IF(files = 0, 'no_input', 'ok') AS status",
            "files",
            "malformed_files",
            "listed",
            "bad_id",
            "bad_date",
            "other_day",
            "accepted - kept AS superseded",
            "kept",
        )
    )


def compute_late_file_impact(files: DataFrame) -> DataFrame:
    """Count each day's late-arriving files and the matches that reprocessing would add or change.

    A file is late if it landed after its day ended, so a job that only processes the current day
    never reads it. ``added_matches`` appear only in late files. ``changed_matches`` have a newer,
    different status or score in a late file.
    """
    file_ts = parse_file_timestamp(col("file_path"))
    landed_ts = to_local(col("landed_at"))
    flagged_files = files.withColumn(
        "is_late", landed_ts.cast("date") > file_ts.cast("date")
    )
    daily_counts = flagged_files.groupBy(file_ts.cast("date").alias("file_day")).agg(
        count("*").alias("files"), count_if("is_late").alias("late_files")
    )
    state = "struct(entry.status, entry.score.fullTime.home, entry.score.fullTime.away) AS state"
    version = expr(f"struct(file_ts, source_file, entry_offset, {state})")
    is_same_day = parse_local_date(col("entry.utcDate")) == col("file_day")
    impact = (
        filter_timestamped_files(flagged_files, "is_late")
        .selectExpr("file_day", "file_ts", "source_file", "is_late", _ENTRIES)
        .where(is_valid_match_id(col("entry.id")) & is_same_day)
        .groupBy("file_day", "entry.id")
        .agg(
            F.max(version).alias("last"),
            F.max(when(~col("is_late"), version)).alias("seen"),
        )
        .groupBy("file_day")
        .agg(
            expr("count_if(seen IS NULL) AS added_matches"),
            expr("count_if(seen.state != last.state) AS changed_matches"),
        )
    )
    return daily_counts.dropna().join(impact, "file_day", "left").fillna(0)


def detect_schema_drift(files: DataFrame) -> DataFrame:
    """Report provider fields missing from the raw schema, and when they were first and last seen.

    ``field_path`` is relative to the envelope, e.g. ``matches.homeTeam.id``. Fields nested under
    an unknown field are not listed. If an object has duplicate keys, the last value is used.
    """
    envelope_schema = DataType.fromDDL(schemas.ENVELOPE)
    envelope_json = col("text").cast("string")
    headers = parse_whole("body", f"array<map<string, {ANY_VALUE}>>", "file_path")
    envelopes = (
        files.withColumn("header", headers)
        .where(forall("header", isnotnull))
        .withColumn("text", from_json("body", "array<string>", UNLIMITED))
        .select("file_path", "landed_at", inline(arrays_zip("header", "text")))
    )
    unknown_match_fields = _unknown_fields(
        _extract_matches(envelope_json), DataType.fromDDL(schemas.MATCH), "matches."
    )
    all_unknown_fields = concat(
        _unknown_keys(col("header"), envelope_schema), unknown_match_fields
    )
    report = (
        envelopes.select("file_path", "landed_at", inline(all_unknown_fields))
        .groupBy("field_path")
        .agg(
            count("*").alias("occurrences"),
            count_if("is_null").alias("null_values"),
            count_distinct("file_path").alias("files"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )
    with allowing_repeated_keys(files.sparkSession):
        return materialize(report)


def _extract_matches(envelope: Column) -> Column:
    """Extract the ``matches`` objects, parsing each separately due to the variant size limit."""

    def parse_as(type_ddl: str) -> Column:
        options = {**UNLIMITED, "columnNameOfCorruptRecord": "unparsed"}
        parsed = array(
            from_json(envelope, f"matches {type_ddl}, unparsed string", options)
        )
        return get(
            F.filter(parsed, lambda record: ~record.unparsed.eqNullSafe(envelope)), 0
        )

    size_error = raise_error(
        concat("file_path", lit(" has a match too large to parse."))
    )
    fallback = array(coalesce(parse_as("variant"), size_error)["matches"])
    variants = coalesce(parse_as("array<variant>")["matches"], fallback)
    return flatten(transform(variants, _extract_objects))


def _unknown_keys(fields: Column, schema: StructType) -> Column:
    """Like ``_unknown_fields``, but for one object's top-level keys, which may have duplicates."""
    keys = reverse(map_keys(fields))
    values = reverse(map_values(fields))

    def describe_key(key: Column) -> Column:
        last_value = element_at(values, array_position(keys, key).cast("int"))
        return struct(key.alias("field_path"), isnull(last_value).alias("is_null"))

    return transform(array_except(keys, lit(schema.names)), describe_key)


def _unknown_fields(objects: Column, schema: StructType, prefix: str) -> Column:
    """Return a ``(field_path, is_null)`` array for the keys in ``objects`` not in ``schema``."""

    def find_unknown_in_object(fields: Column) -> Column:
        extra_fields = map_filter(fields, lambda key, _: ~key.isin(schema.names))
        top_level_fields = transform(
            map_entries(extra_fields),
            lambda entry: struct(
                concat(lit(prefix), entry["key"]).alias("field_path"),
                is_variant_null(entry["value"]).alias("is_null"),
            ),
        )
        nested_fields = (
            _unknown_fields(
                _extract_objects(fields[name]), child_schema, f"{prefix}{name}."
            )
            for name, child_schema in _nested_structs(schema)
        )
        return concat(top_level_fields, *nested_fields)

    return flatten(transform(objects, find_unknown_in_object))


def _nested_structs(schema: StructType) -> Iterator[tuple[str, StructType]]:
    for field in schema:
        data_type = field.dataType
        data_type = (
            data_type.elementType if isinstance(data_type, ArrayType) else data_type
        )
        if isinstance(data_type, StructType):
            yield field.name, data_type


def _extract_objects(value: Column) -> Column:
    """Convert a JSON object or array into an array of maps, dropping non-object values."""
    elements = coalesce(value.try_cast("array<variant>"), array(value))
    return array_compact(
        transform(elements, lambda v: v.try_cast("map<string, variant>"))
    )
