"""Team name normalization for matching across case, spacing and Unicode differences."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    length,
    lower,
    octet_length,
    pandas_udf,
    regexp_replace,
    trim,
    when,
)

from pitchlake.session import materialize
from pitchlake.tasks import compose_accents


def normalize_name(name: Column) -> Column:
    """Compose Unicode accents in ``name``, lowercase it, and trim and collapse spaces."""
    # ASCII needs no Unicode normalization, so most names never leave the JVM.
    return _normalize_case_and_spaces(
        coalesce(_normalize_unicode(when(_has_non_ascii(name), name)), name)
    )


def with_normalized_names(df: DataFrame, *columns: str) -> DataFrame:
    """Apply ``normalize_name`` to low-cardinality columns, composing each distinct name once."""
    name = col("name")
    non_ascii_df = df.select(explode(array(*columns)).alias("name")).where(
        _has_non_ascii(name)
    )
    composed_df = materialize(
        non_ascii_df.distinct().withColumn("_composed", _normalize_unicode(name))
    )
    lookup_df = composed_df.where("name != _composed")
    for column in columns:
        joined_df = df.join(lookup_df.withColumnRenamed("name", column), column, "left")
        df = joined_df.withColumn(
            column, _normalize_case_and_spaces(coalesce("_composed", column))
        ).drop("_composed")
    return df


def _has_non_ascii(name: Column) -> Column:
    return octet_length(name) > length(name)


def _normalize_unicode(name: Column) -> Column:
    return pandas_udf(compose_accents, "string")(name)


def _normalize_case_and_spaces(name: Column) -> Column:
    return trim(regexp_replace(lower(name), " {2,}", " "))
