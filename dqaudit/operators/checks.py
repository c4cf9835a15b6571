"""Standalone validation checks: each returns the failing production rows with evidence.

These are the exploratory twins of the rules: filters over the production table
that show why a value fails, without writing to the log. A NULL tested value never
selects a row. All are narrow scans (the filters and column pruning reach Parquet).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dqaudit.functions.measures import byte_length, completed_years, embedded, pay_band
from dqaudit.operators.rules import EMPLOYEE_ID_LENGTH, ID_NUM_LENGTH, START_AGE_MAX, START_AGE_MIN

PHONE_MIN_LENGTH = 10
PHONE_MAX_LENGTH = 12


def check_id_length(prod: DataFrame) -> DataFrame:
    """Identity numbers (non-NULL) whose UTF-8 length is not 16, with the length."""
    return prod.filter(F.col("id_num").isNotNull() & (byte_length("id_num") != ID_NUM_LENGTH)).select(
        "id_num", byte_length("id_num").alias("len")
    )


def check_employee_id_length(prod: DataFrame) -> DataFrame:
    """Employee IDs (non-NULL) whose UTF-8 length is not 18, with the length."""
    return prod.filter(
        F.col("employee_id").isNotNull() & (byte_length("employee_id") != EMPLOYEE_ID_LENGTH)
    ).select("employee_id", byte_length("employee_id").alias("len"))


def check_dob_in_id(prod: DataFrame) -> DataFrame:
    """Identity numbers whose characters 5-12 differ from the birth date (yyyyMMdd)."""
    embedded_dob = embedded("id_num", 5, 8)
    return prod.filter(
        F.col("id_num").isNotNull() & F.col("dob").isNotNull() & (embedded_dob != F.date_format("dob", "yyyyMMdd"))
    ).select("id_num", "dob", embedded_dob.alias("dob_from_id"))


def check_dob_in_employee_id(prod: DataFrame) -> DataFrame:
    """Employee IDs whose characters 1-8 differ from the birth date (yyyyMMdd)."""
    embedded_dob = embedded("employee_id", 1, 8)
    return prod.filter(
        F.col("employee_id").isNotNull()
        & F.col("dob").isNotNull()
        & (embedded_dob != F.date_format("dob", "yyyyMMdd"))
    ).select("employee_id", "dob", embedded_dob.alias("dob_from_emp_id"))


def check_start_in_employee_id(prod: DataFrame) -> DataFrame:
    """Employee IDs whose characters 9-14 differ from the start month (yyyyMM)."""
    embedded_start = embedded("employee_id", 9, 6)
    return prod.filter(
        F.col("employee_id").isNotNull()
        & F.col("start_date").isNotNull()
        & (embedded_start != F.date_format("start_date", "yyyyMM"))
    ).select("employee_id", "start_date", embedded_start.alias("sdate_from_emp_id"))


def check_start_age(prod: DataFrame) -> DataFrame:
    """Records whose completed years at start are below 18 or above 45."""
    age = completed_years("dob", "start_date")
    return (
        prod.filter(F.col("dob").isNotNull() & F.col("start_date").isNotNull())
        .select("prod_id", "dob", "start_date", age.alias("age_start"))
        .filter((F.col("age_start") < START_AGE_MIN) | (F.col("age_start") > START_AGE_MAX))
    )


def check_start_day(prod: DataFrame) -> DataFrame:
    """Start dates after the first day of their month, with the day."""
    return prod.filter(F.col("start_date").isNotNull() & (F.dayofmonth("start_date") > 1)).select(
        "prod_id", "start_date", F.dayofmonth("start_date").alias("start_day")
    )


def check_salary_band(prod: DataFrame) -> DataFrame:
    """Group disagreeing with the pay band, out-of-range pay included (``under``/``over``)."""
    return (
        prod.filter(F.col("group_sal").isNotNull() & F.col("thp").isNotNull())
        .select("thp", "group_sal", pay_band("thp").alias("supposed_thp"))
        .filter(F.col("group_sal") != F.col("supposed_thp"))
    )


def check_phone_length(prod: DataFrame) -> DataFrame:
    """Phone numbers (non-NULL) shorter than 10 or longer than 12 bytes, with the length."""
    length = byte_length("phone_number")
    return prod.filter(
        F.col("phone_number").isNotNull() & ~length.between(PHONE_MIN_LENGTH, PHONE_MAX_LENGTH)
    ).select("phone_number", length.alias("len"))
