"""Profiling the raw extract before anything is changed.

Every profile is one aggregate or one filter over a scan: one-row profiles use a
single ``agg`` (partial aggregation, one tiny shuffle), domain listings group on
the collated value and report the class by its binary-smallest spelling.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dqaudit.functions.cleaners import clean_phone
from dqaudit.functions.collation import ci
from dqaudit.functions.measures import PAY_CEILING, PAY_FLOOR, byte_length
from dqaudit.schema import INTEGER_COLUMNS, PROFILE_COLUMNS


def profile_key_counts(raw: DataFrame, keys: tuple[str, str] = ("id_num", "employee_id")) -> DataFrame:
    """Rows, and exact distinct non-NULL ``id_num`` and ``employee_id`` (ignoring case and accents)."""
    return raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct(ci(keys[0])).alias("unique_id"),
        F.count_distinct(ci(keys[1])).alias("unique_emp_id"),
    )


def _blank(c: str) -> Column:
    return F.col(c).isNull() | (F.trim(F.col(c)) == "")


# Missing-value counts: output column, input column, whether blank text counts.
MISSING_PROFILE = [
    ("missing_name", "name", True),
    ("missing_branch", "branch_id", True),
    ("missing_dob", "dob", False),
    ("missing_phone", "phone_number", True),
    ("missing_sdate", "start_date", True),
    ("missing_gender", "gender", True),
    ("missing_group", "group_sal", True),
    ("missing_thp", "thp", False),
    ("missing_email", "email", True),
]


def profile_missing(raw: DataFrame) -> DataFrame:
    """Per column, rows whose value is NULL or blank (``dob`` and ``thp``: NULL only).
    An empty input gives NULL everywhere, as SQL ``sum`` does."""
    return raw.agg(
        *[
            F.sum(F.when(_blank(c) if blank else F.col(c).isNull(), 1).otherwise(0)).cast("long").alias(out)
            for out, c, blank in MISSING_PROFILE
        ]
    )


def profile_ranges(raw: DataFrame) -> DataFrame:
    """Smallest and largest raw birth date and start date, compared as text ignoring
    case and accents (each reported by the binary-smallest spelling of its class),
    and smallest and largest pay. Tiny per-column aggregates are unioned and folded
    into one row, so no join is needed."""
    stacked = raw.select(
        F.explode(
            F.array(
                F.struct(F.lit("dob").alias("_c"), F.col("dob").alias("_v")),
                F.struct(F.lit("sdate").alias("_c"), F.col("start_date").alias("_v")),
            )
        ).alias("_s")
    ).select("_s.*")
    text = (
        stacked.filter(F.col("_v").isNotNull())
        .groupBy("_c", ci("_v").alias("_k"))
        .agg(F.min("_v").alias("_v"))
        .groupBy("_c")
        .agg(F.min_by("_v", "_k").alias("_lo"), F.max_by("_v", "_k").alias("_hi"))
        .select("_c", "_lo", "_hi", F.lit(None).cast("int").alias("_lo_i"), F.lit(None).cast("int").alias("_hi_i"))
    )
    pay = raw.agg(
        F.lit("thp").alias("_c"),
        F.lit(None).cast("string").alias("_lo"),
        F.lit(None).cast("string").alias("_hi"),
        F.min("thp").alias("_lo_i"),
        F.max("thp").alias("_hi_i"),
    )
    parts = text.unionByName(pay)

    def pick(column: str, field: str) -> Column:
        return F.max(F.when(F.col("_c") == column, F.col(field)))

    return parts.agg(
        pick("dob", "_lo").alias("min_dob"),
        pick("dob", "_hi").alias("max_dob"),
        pick("sdate", "_lo").alias("min_sdate"),
        pick("sdate", "_hi").alias("max_sdate"),
        pick("thp", "_lo_i").alias("min_thp"),
        pick("thp", "_hi_i").alias("max_thp"),
    )


def profile_distinct_values(raw: DataFrame, columns: tuple[str, ...] = ("branch_id", "gender", "group_sal")) -> DataFrame:
    """Distinct spellings per code column (classes ignoring case and accents; NULL is one)."""
    stacked = raw.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])).alias("_s")
    ).select("_s.*")
    return stacked.groupBy("column_name", ci("value").alias("_k")).agg(F.min("value").alias("value")).select(
        "column_name", "value"
    )


def profile_value_counts(stg: DataFrame, column: str = "gender") -> DataFrame:
    """Records per spelling class of ``column``, most frequent first; the NULL class counts 0."""
    return (
        stg.groupBy(ci(column).alias("_k"))
        .agg(F.min(column).alias(column), F.count(column).alias("counts"))
        .select(column, "counts")
        .orderBy(F.desc("counts"), F.col(column).asc_nulls_first())
    )


def profile_duplicate_keys(stg: DataFrame, keys: tuple[str, ...] = ("id_num", "employee_id")) -> DataFrame:
    """Key values held by two or more records, with how many; most repeated first."""
    stacked = stg.select(
        F.explode(F.array(*[F.struct(F.lit(k).alias("key_column"), F.col(k).alias("key_value")) for k in keys])).alias("_s")
    ).select("_s.*")
    return (
        stacked.filter(F.col("key_value").isNotNull())
        .groupBy("key_column", ci("key_value").alias("_k"))
        .agg(F.min("key_value").alias("key_value"), F.count(F.lit(1)).alias("total"))
        .filter(F.col("total") > 1)
        .select("key_column", "key_value", "total")
        .orderBy(F.desc("total"), "key_value", "key_column")
    )


def profile_bad_characters(stg: DataFrame, column: str = "name", pattern: str = "[^a-zA-Z ]") -> DataFrame:
    """Values containing anything but ASCII letters and spaces."""
    return stg.filter(F.col(column).rlike(pattern)).select(column)


def profile_blank_values(stg: DataFrame, column: str = "phone_number") -> DataFrame:
    """Values that are exactly the empty string, with their byte length (0)."""
    return stg.filter(F.col(column) == "").select(column, byte_length(column).alias("digits"))


def profile_value_lengths(stg: DataFrame) -> DataFrame:
    """Every cleaned phone number with its byte length."""
    cleaned = clean_phone("phone_number")
    return stg.select(cleaned.alias("phone_number"), byte_length(cleaned).alias("digits"))


def profile_out_of_range(stg: DataFrame, column: str = "thp", lo: int = PAY_FLOOR, hi: int = PAY_CEILING) -> DataFrame:
    """Values below ``lo`` or above ``hi`` (bounds in range, NULL not listed)."""
    return stg.filter(~F.col(column).between(lo, hi)).select(column)


def profile_row_count(prod: DataFrame) -> DataFrame:
    return prod.agg(F.count(F.lit(1)).alias("production_total_rows"))


def layout_of(value: Column) -> Column:
    """How a text is written: ``a`` for a run of letters, ``9`` for one or two digits, ``999``
    for more, and one space for a run of spaces; other characters stay."""
    letters = F.regexp_replace(value, r"[\p{L}\p{M}]+", "a")
    longer = F.regexp_replace(letters, "[0-9]{3,}", "999")
    return F.regexp_replace(F.regexp_replace(longer, "(?<![0-9])[0-9]{1,2}(?![0-9])", "9"), " +", " ")


def _count_layouts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The layouts in each batch of (value, layout) column pairs, by the place of the pair."""
    names = ["place", "layout", "total_rows", "shortest", "longest", "example"]
    for batch in batches:
        for place in range(batch.num_columns // 2):
            value, layout = batch.column(2 * place), batch.column(2 * place + 1)
            rows = pa.table({"layout": layout, "value": value, "length": pc.utf8_length(value)}).filter(pc.is_valid(value))
            found = rows.group_by("layout", use_threads=False).aggregate([("length", "count"), ("length", "min"), ("length", "max"), ("value", "min")])
            columns = [found[c] for c in ("layout", "length_count", "length_min", "length_max", "value_min")]
            yield from pa.table([pa.array([place] * len(found), pa.int32()), *columns], names=names).to_batches()


def value_formats(raw: DataFrame) -> DataFrame:
    """The layouts in which each text column is written, rare ones last.

    Per column and layout: rows written so, fewest and most characters and the binary-smallest
    value. NULL is left out; the empty string has the empty layout.

    Spark sorts all rows to find a smallest text per group. Batches are therefore summed up
    first, and only one row for each layout in a batch is left to sort."""
    texts = [c for c in PROFILE_COLUMNS if c not in INTEGER_COLUMNS]
    pairs = raw.select(*[x for c in texts for x in (F.col(c), layout_of(F.col(c)).alias(f"{c}_layout"))])
    counted = pairs.mapInArrow(_count_layouts, "place int, layout string, total_rows long, shortest int, longest int, example string")
    return (
        counted.groupBy("place", "layout")
        .agg(F.sum("total_rows").alias("total_rows"), F.min("shortest").alias("shortest"), F.max("longest").alias("longest"), F.min("example").alias("example"))
        .orderBy("place", F.desc("total_rows"), "layout")
        .select(F.get(F.array(*map(F.lit, texts)), "place").alias("column_name"), "layout", "total_rows", "shortest", "longest", "example")
    )
