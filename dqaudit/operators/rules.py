"""The sixteen validation rules and the exception log they feed.

A rule is metadata plus a predicate over :func:`rule_features`. The log evaluates
all rules in one pass: each record builds an array holding a struct for every rule it
fails (a NULL predicate yields nothing) and the array is expanded with ``inline``.
That is one scan and one ``Generate``, instead of sixteen filtered scans glued
together with ``union``.

Repeat counts of ``id_num``, ``employee_id`` and ``email`` are aggregated in one
pass over the three keys (map-side partial aggregation keeps a shared mailbox held
by a large share of the records cheap); only repeated values are kept, stored, and
joined back. Unmatched keys count 1 and NULL keys 0. When the stored table is
measured small it is broadcast, so the sixteen rules run in a single stage over one
scan of production; otherwise the joins shuffle, and adaptive execution splits a key
held by a large share of the records.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dqaudit.functions.collation import plain_columns, same_value
from dqaudit.functions.measures import byte_length, completed_years, embedded, pay_band
from dqaudit.operators.dedup import possible_repeats
from dqaudit.schema import LOG_COLUMNS, PRODUCTION_COLUMNS
from dqaudit.sources.storage import shared_dir

# Keys whose repeats the duplicate rules count, with the feature column they fill.
REPEAT_KEYS = (("id_num", "id_count"), ("employee_id", "emp_id_count"), ("email", "email_count"))

FEATURE_COLUMNS = [
    "id_count",
    "emp_id_count",
    "birth_year",
    "age_start",
    "start_day",
    "supposed_thp",
    "email_count",
]

START_AGE_MIN = 18
START_AGE_MAX = 45
ID_NUM_LENGTH = 16
EMPLOYEE_ID_LENGTH = 18


@dataclass(frozen=True)
class Rule:
    rule_id: str
    issue_category: str
    error_type: str
    affected_field: str
    severity: str
    recommended_action: str
    fails: Callable[[], Column]
    error_type_of: Callable[[], Column] | None = None

    def error_type_column(self) -> Column:
        return self.error_type_of() if self.error_type_of else F.lit(self.error_type)

    def entry(self) -> Column:
        """The log fields this rule writes, as a struct."""
        return F.struct(
            F.lit(self.rule_id).alias("rule_id"),
            F.lit(self.issue_category).alias("issue_category"),
            self.error_type_column().alias("error_type"),
            F.lit(self.affected_field).alias("affected_field"),
            F.lit(self.severity).alias("severity"),
            F.lit(self.recommended_action).alias("recommended_action"),
        )


def _c(name: str) -> Column:
    return F.col(name)


def _both(a: str, b: str) -> Column:
    return _c(a).isNotNull() & _c(b).isNotNull()


def _start_age_fails() -> Column:
    age = _c("age_start")
    return _both("dob", "start_date") & ((age < START_AGE_MIN) | (age > START_AGE_MAX))


def _start_age_error_type() -> Column:
    return F.when(_c("age_start") < START_AGE_MIN, F.lit("Start_Age_Under_18")).otherwise(
        F.lit("Start_Age_Over_45")
    )


# The rule catalog: id, category, error type, affected field(s), severity and the
# recommended action written to the log, then the failing condition.
RULES: tuple[Rule, ...] = (
    Rule("VR001", "DUPLICATE_RECORD", "Duplicate_ID", "id_num", "HIGH",
         "Review duplicated ID number against the source system",
         lambda: _c("id_count") > 1),
    Rule("VR002", "DUPLICATE_RECORD", "Duplicate_Employee_ID", "employee_id", "HIGH",
         "Review duplicated employee ID against HR or master employee records",
         lambda: _c("emp_id_count") > 1),
    Rule("VR003", "FORMAT_ERROR", "Invalid_ID_Length", "id_num", "HIGH",
         "Review ID number length. Expected 16 digits",
         lambda: _c("id_num").isNotNull() & (byte_length("id_num") != ID_NUM_LENGTH)),
    Rule("VR004", "FORMAT_ERROR", "Invalid_Employee_ID_Length", "employee_id", "HIGH",
         "Review employee ID length. Expected 18 digits",
         lambda: _c("employee_id").isNotNull() & (byte_length("employee_id") != EMPLOYEE_ID_LENGTH)),
    Rule("VR005", "CROSS_FIELD_MISMATCH", "DOB_Mismatch_in_ID", "id_num, dob", "HIGH",
         "Compare DOB column with the DOB embedded inside the ID number",
         lambda: _both("id_num", "dob")
         & (embedded("id_num", 5, 8) != F.date_format("dob", "yyyyMMdd"))),
    Rule("VR006", "CROSS_FIELD_MISMATCH", "DOB_Mismatch_in_Employee_ID", "employee_id, dob", "HIGH",
         "Compare DOB column with the DOB embedded inside the employee ID",
         lambda: _both("employee_id", "dob")
         & (embedded("employee_id", 1, 8) != F.date_format("dob", "yyyyMMdd"))),
    Rule("VR007", "CROSS_FIELD_MISMATCH", "Start_Date_Mismatch_in_Employee_ID", "employee_id, start_date",
         "MEDIUM", "Compare start_date column with the start date embedded inside the employee ID",
         lambda: _both("employee_id", "start_date")
         & (embedded("employee_id", 9, 6) != F.date_format("start_date", "yyyyMM"))),
    Rule("VR008", "BUSINESS_RULE_EXCEPTION", "Start_Age_Under_18", "start_date, dob", "HIGH",
         "Review whether the employee start age is valid based on policy",
         _start_age_fails, _start_age_error_type),
    Rule("VR009", "BUSINESS_RULE_EXCEPTION", "Start_Date_Not_First_Day", "start_date, employee_id", "LOW",
         "Confirm whether start_date should always begin on the first day of the month",
         lambda: _c("start_date").isNotNull() & (_c("start_day") > 1)),
    Rule("VR010", "SALARY_VALIDATION", "Mismatched_Group_Salary_and_THP", "thp, group_sal", "MEDIUM",
         "Review whether group_sal matches the expected THP salary range",
         lambda: _both("thp", "group_sal")
         & ~_c("supposed_thp").isin("over", "under")
         & (_c("group_sal") != _c("supposed_thp"))),
    Rule("VR011", "SALARY_VALIDATION", "THP_Under", "thp, group_sal", "MEDIUM",
         "Review whether THP value is below the expected salary range",
         lambda: _c("supposed_thp") == "under"),
    Rule("VR012", "SALARY_VALIDATION", "THP_Over", "thp, group_sal", "MEDIUM",
         "Review whether THP value is above the expected salary range",
         lambda: _c("supposed_thp") == "over"),
    Rule("VR013", "DUPLICATE_RECORD", "Duplicate_Email", "email", "MEDIUM",
         "Review whether the email is shared, duplicated, or assigned to the wrong employee",
         lambda: _c("email_count") > 1),
    Rule("VR014", "MISSING_DATA", "Missing_Email", "email", "LOW",
         "Request or complete the missing employee email value",
         lambda: _c("email").isNull()),
    Rule("VR015", "MISSING_DATA", "Missing_Branch_ID", "branch_id", "MEDIUM",
         "Review source record and assign the correct branch ID",
         lambda: _c("branch_id").isNull()),
    Rule("VR016", "MISSING_DATA", "Missing_Phone_Number", "phone_number", "LOW",
         "Request or complete the missing phone number",
         lambda: _c("phone_number").isNull()),
)

RULES_BY_ID = {r.rule_id: r for r in RULES}
RULE_IDS = [r.rule_id for r in RULES]
SEVERITY_ORDER = ("HIGH", "MEDIUM", "LOW")


# Largest repeated-key table broadcast to every task, in bytes of key text; above it
# the keys are joined with a shuffle (sort-merge, split by adaptive execution when
# one key holds a large share of the records).
BROADCAST_KEY_BYTES = 64 * 1024 * 1024


def repeated_keys(prod: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Spellings of key values held by two or more records, for several keys in one
    pass: ``kind`` (the key column), ``_key`` (an exact spelling) and ``_repeats`` (records
    whose value equals it ignoring case and accents).

    Values whose hash no other has drop out first, which are most. The others are counted
    per exact spelling with a hash aggregate (partial counts map-side, so a shared mailbox
    collapses before the shuffle); the class total is then a window over the distinct
    spellings of each class. Keeping exact
    spellings lets production join this table on plain binary equality, which Spark
    can broadcast; collated keys would force a sort-merge join.
    """
    keys = keys or [k for k, _ in REPEAT_KEYS]
    stacked = prod.select(
        F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("value")) for k in keys])).alias("_s")
    ).select("_s.kind", "_s.value")
    same = same_value(keys, plain_columns(prod, keys))
    held = possible_repeats(stacked.filter(F.col("value").isNotNull()), same[0])
    spellings = held.groupBy("kind", "value").agg(F.count(F.lit(1)).alias("_n"))
    per_class = Window.partitionBy(*same)
    return (
        spellings.withColumn("_repeats", F.sum("_n").over(per_class))
        .filter(F.col("_repeats") > 1)
        .select("kind", F.col("value").alias("_key"), "_repeats")
    )


def stored_repeated_keys(prod: DataFrame, keys: list[str] | None = None) -> tuple[DataFrame, bool]:
    """:func:`repeated_keys`, checkpointed to the shared folder, and whether it is small
    enough to broadcast (measured, not estimated)."""
    shared_dir(prod.sparkSession)
    dups = repeated_keys(prod, keys).checkpoint(eager=True)
    size = dups.agg(F.coalesce(F.sum(F.octet_length("_key") + 24), F.lit(0))).first()[0]
    return dups, size <= BROADCAST_KEY_BYTES


def join_repeat_count(prod: DataFrame, dups: DataFrame, small: bool, key: str, name: str) -> DataFrame:
    """``prod`` plus ``name``: records sharing its ``key`` (1 when unique, 0 for NULL)."""
    part = dups.filter(F.col("kind") == key).select("_key", "_repeats")
    if small:
        part = F.broadcast(part)
    joined = prod.join(part, prod[key] == part["_key"], "left")
    return joined.withColumn(
        name,
        F.when(F.col(key).isNull(), F.lit(0).cast("long")).otherwise(
            F.coalesce(F.col("_repeats"), F.lit(1).cast("long"))
        ),
    ).drop("_key", "_repeats")


def rule_features(prod: DataFrame) -> DataFrame:
    """Every production record with the inputs the rules test."""
    dups, small = stored_repeated_keys(prod)
    out = prod
    for key, name in REPEAT_KEYS:
        out = join_repeat_count(out, dups, small, key, name)
    return out.select(
        *PRODUCTION_COLUMNS,
        "id_count",
        "emp_id_count",
        F.year("dob").alias("birth_year"),
        completed_years("dob", "start_date").alias("age_start"),
        F.dayofmonth("start_date").alias("start_day"),
        pay_band("thp").alias("supposed_thp"),
        "email_count",
    )


def as_timestamp(run_time) -> Column:
    """A run time given as text ``yyyy-MM-dd HH:mm:ss``, a datetime or a Column."""
    if isinstance(run_time, Column):
        return run_time.cast("timestamp")
    return F.lit(str(run_time)).cast("timestamp")


def failures(rules: tuple[Rule, ...] = RULES) -> Column:
    """The log fields of every rule a record fails, as rows."""
    return F.inline(F.array_compact(F.array(*[F.when(rule.fails(), rule.entry()) for rule in rules])))


def exception_log(features: DataFrame, run_time, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per record and failed rule, all rules evaluated in one pass."""
    return features.select("prod_id", failures(rules)).select(*LOG_COLUMNS[:-1], as_timestamp(run_time).alias("logged_at"))


def rule_log(features: DataFrame, rule_id: str, run_time) -> DataFrame:
    """The log rows of a single rule."""
    rule = RULES_BY_ID[rule_id]
    entry = rule.entry()
    return features.filter(rule.fails()).select(
        "prod_id", entry.alias("_e")
    ).select("prod_id", "_e.*", as_timestamp(run_time).alias("logged_at"))


# Rules that compare a record with the others, by the key whose repeats they count.
DUPLICATE_RULE_KEYS = {"VR001": "id_num", "VR002": "employee_id", "VR013": "email"}
ROW_RULES = tuple(r for r in RULES if r.rule_id not in DUPLICATE_RULE_KEYS)


def with_row_features(df: DataFrame) -> DataFrame:
    """``df`` plus the derived inputs of the row-level rules (no repeat counts)."""
    return df.withColumns(
        {
            "birth_year": F.year("dob"),
            "age_start": completed_years("dob", "start_date"),
            "start_day": F.dayofmonth("start_date"),
            "supposed_thp": pay_band("thp"),
        }
    )


def features_of(prod: DataFrame, rule_id: str) -> DataFrame:
    """The inputs of one rule: a repeat count only for a rule that compares records, and
    then only of its own key."""
    key = DUPLICATE_RULE_KEYS.get(rule_id)
    if key is None:
        return with_row_features(prod)
    return join_repeat_count(prod, *stored_repeated_keys(prod, [key]), key, dict(REPEAT_KEYS)[key])
