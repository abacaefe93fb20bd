"""Migration of existing bronze, silver and gold tables from another pipeline."""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from pitchlake import schemas
from pitchlake.functions.clock import to_utc
from pitchlake.plans.bronze import with_lineage
from pitchlake.sources.lake import Lake
from pitchlake.sources.tables import DayPartitionedTable, WriteRejected

StoredLayer = Literal["bronze", "silver", "gold"]


def import_table(lake: Lake, layer: StoredLayer, df: DataFrame) -> None:
    """Import an existing table, in any layout, into a layer that does not exist yet.

    Timezone-aware timestamps are assumed to come from a UTC session. Bronze's ``source_file`` is
    made relative to the landing folder, so that later runs recognise the files already loaded.
    """
    table: DayPartitionedTable = getattr(lake, layer)
    if table.exists():
        raise WriteRejected(f"There already is a table at {table.folder.path}.")
    if layer == "bronze":
        relative_path = lake.landing.relative(col("source_file"))
        df = with_lineage(
            _conform_to_schema(df, schemas.BRONZE).withColumn(
                "source_file", relative_path
            )
        )
    elif layer == "silver":
        local_date = col("match_timestamp_br").cast("date")
        df = _conform_to_schema(df, schemas.SILVER).withColumn("match_day", local_date)
    else:
        df = _conform_to_schema(df, schemas.GOLD)
    table.overwrite(df)


def _conform_to_schema(df: DataFrame, schema_ddl: str) -> DataFrame:
    """Cast ``df`` to the schema, adding missing columns as null and keeping extra columns."""
    source_types = dict(df.dtypes)

    def resolve_column(name: str) -> Column:
        if name not in source_types:
            return lit(None)
        return to_utc(col(name)) if source_types[name] == "timestamp" else col(name)

    return df.withColumns(
        {
            field.name: resolve_column(field.name).cast(field.dataType)
            for field in StructType.fromDDL(schema_ddl)
        }
    )
