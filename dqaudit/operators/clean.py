"""Standardizing deduplicated records and typing their dates.

All seven cleaners and both date conversions run in one projection, so the whole
standardization is a single pipelined, code-generated stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dqaudit.functions import cleaners
from dqaudit.functions.measures import byte_length


def standardize(stg: DataFrame) -> DataFrame:
    """Each standardized column replaced by its cleaned text; other columns unchanged."""
    return stg.withColumns({c: fn(c) for c, fn in cleaners.CLEANERS.items()})


def finalize_types(stg: DataFrame) -> DataFrame:
    """Cleaned ``dob`` and ``start_date`` text to dates; text that is not a real
    ``yyyy-M-d`` day becomes NULL and the record stays."""
    return stg.withColumns(
        {"dob": cleaners.to_audit_date("dob"), "start_date": cleaners.to_audit_date("start_date")}
    )


def rejected_dates(stg: DataFrame) -> DataFrame:
    """Cleaned date values that do not convert (``field``, ``value``, ``records``).

    A cleaned date that is not a real ``yyyy-M-d`` day becomes NULL in production while
    its record stays; this lists those values so their source can be fixed."""
    stacked = stg.select(
        F.explode(
            F.array(
                F.struct(F.lit("dob").alias("field"), F.col("dob").alias("value")),
                F.struct(F.lit("start_date").alias("field"), F.col("start_date").alias("value")),
            )
        ).alias("_d")
    ).select("_d.*")
    return (
        stacked.filter(F.col("value").isNotNull() & cleaners.to_audit_date("value").isNull())
        .groupBy("field", "value")
        .agg(F.count(F.lit(1)).alias("records"))
    )


# Preview columns: raw column, name of its cleaned twin.
PREVIEW_PAIRS = [
    ("branch_id", "new_branch"),
    ("dob", "new_dob"),
    ("phone_number", "new_phone"),
    ("start_date", "new_sdate"),
    ("gender", "new_gender"),
    ("group_sal", "new_group"),
    ("email", "new_email"),
]


def preview_cleaning(stg: DataFrame) -> DataFrame:
    """Dry run: every record's original values beside what each cleaner makes of them."""
    out = []
    for raw_col, new_col in PREVIEW_PAIRS:
        out.append(F.col(raw_col))
        out.append(cleaners.CLEANERS[raw_col](raw_col).alias(new_col))
        if new_col == "new_phone":
            out.append(byte_length(cleaners.clean_phone("phone_number")).alias("digits"))
    return stg.select(*out)


def value_cleaning(df: DataFrame, column: str) -> DataFrame:
    """Each distinct delivered value of ``column`` (binary, NULL once) and its cleaned form."""
    fn = cleaners.CLEANERS[column]
    return df.select(F.col(column).alias("raw_value")).distinct().select(
        "raw_value", fn("raw_value").alias("clean_value")
    )
