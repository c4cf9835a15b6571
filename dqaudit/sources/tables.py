"""Reading the delivered tables and exporting reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dqaudit.schema import (
    CORRECTION_DISPATCH_SCHEMA,
    CORRECTION_RESPONSE_SCHEMA,
    EXTRACT_SCHEMA,
    INTEGER_COLUMNS,
    PROFILE_COLUMNS,
    RULE_OWNER_SCHEMA,
    STAGING_SCHEMA,
)
from dqaudit.sources.storage import store

EMPLOYEE_PROFILE = "employee_profile"
CORRECTION_RESPONSE = "correction_response"
CORRECTION_DISPATCH = "correction_dispatch"
RULE_OWNER = "rule_owner"

_SCHEMAS = {
    EMPLOYEE_PROFILE: EXTRACT_SCHEMA,
    CORRECTION_RESPONSE: CORRECTION_RESPONSE_SCHEMA,
    CORRECTION_DISPATCH: CORRECTION_DISPATCH_SCHEMA,
    RULE_OWNER: RULE_OWNER_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One delivered table from ``data_dir`` (``<name>.parquet``) under its declared schema."""
    reader = spark.read
    if name in _SCHEMAS:
        reader = reader.schema(_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw employee extract with its delivery columns (15 columns)."""
    return read_table(spark, data_dir, EMPLOYEE_PROFILE)


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 13 profile columns of the raw employee extract, exactly as delivered."""
    return read_extracts(spark, data_dir).select(*PROFILE_COLUMNS)


def load_raw_csv(
    spark: SparkSession, path: str, schema: T.StructType = STAGING_SCHEMA, null_value: str = "\\N"
) -> DataFrame:
    """A delivered CSV extract under a declared schema, never an inferred one.

    Text is read verbatim: empty strings stay empty (NULL is spelled ``null_value``),
    surrounding spaces and leading zeros are kept.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("nullValue", null_value)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def export_csv(
    df: DataFrame,
    path: str,
    single_file: bool = False,
    null_value: str = "\\N",
    partition_by: list[str] | None = None,
) -> None:
    """Write a report as CSV with a header row at the new path ``path``, keeping blanks
    and spaces (NULL is written as ``null_value``).

    ``single_file`` gathers the rows into one file; use it only for reports whose
    size is bounded (summaries, samples), never for record-level tables.
    ``partition_by`` writes one folder per value (for example one per owner).
    """
    out = df.coalesce(1) if single_file else df
    writer = out.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    (
        writer.mode("errorifexists")
        .option("header", True)
        .option("nullValue", null_value)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


#: How a text column of numbers spells a missing value.
MISSING_NUMBER = "N/A"


def stage_table(delivery: DataFrame) -> DataFrame:
    """Conform a delivery to the 13 staging columns and types.

    Columns are matched by name, ignoring case; their order and further columns don't
    matter. Text stays as it is. Numbers may come as text, with ``N/A`` for a missing one;
    any other text that is no number is an error.
    """
    names = {c.lower(): F.col(f"`{c}`") for c in delivery.columns}

    def conform(field: T.StructField) -> Column:
        value = names[field.name]
        if field.name in INTEGER_COLUMNS:
            value = F.nullif(value.cast("string"), F.lit(MISSING_NUMBER))
        return value.cast(field.dataType).alias(field.name)

    return delivery.select(*[conform(f) for f in STAGING_SCHEMA.fields])


def stage_deliveries(spark: SparkSession, deliveries: list[DataFrame], path: str) -> DataFrame:
    """Store deliveries of differing layouts as one staging table at the new path ``path``;
    every delivered row stays, repeated ones too. Without any delivery the table is empty."""
    nothing = spark.createDataFrame([], STAGING_SCHEMA)
    return store(reduce(DataFrame.unionByName, map(stage_table, deliveries), nothing), path)
