"""Audit controls: evidence that production and the log are complete and consistent.

Each control returns its evidence with an ``ok`` column, so a healthy run still
yields rows and a failing one shows where. Controls recompute what they check from
production independently of the log (for the rules, from the standalone checks'
definitions), then compare with anti/semi joins on ``(prod_id, rule_id)``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dqaudit.functions.collation import plain_columns, same_value
from dqaudit.functions.measures import byte_length, completed_years, embedded, pay_band
from dqaudit.operators.dedup import group_count, possible_repeats
from dqaudit.operators.rules import (
    BROADCAST_KEY_BYTES,
    EMPLOYEE_ID_LENGTH,
    ID_NUM_LENGTH,
    RULE_IDS,
    START_AGE_MAX,
    START_AGE_MIN,
)
from dqaudit.schema import PROFILE_COLUMNS
from dqaudit.sources.storage import shared_dir


def _fold(parts: DataFrame, names: list[str]) -> DataFrame:
    return parts.agg(*[F.max(F.when(F.col("_m") == n, F.col("_v"))).alias(n) for n in names])


def reconcile_row_counts(raw: DataFrame, prod: DataFrame) -> DataFrame:
    """Production equals raw rows minus the copies deduplication removed (13 columns)."""
    raw_rows = raw.agg(F.count(F.lit(1)).alias("_v")).select(F.lit("raw_rows").alias("_m"), "_v")
    groups = group_count(raw, PROFILE_COLUMNS).select(F.lit("groups").alias("_m"), F.col("groups").alias("_v"))
    prod_rows = prod.agg(F.count(F.lit(1)).alias("_v")).select(F.lit("production_rows").alias("_m"), "_v")
    folded = _fold(raw_rows.unionByName(groups).unionByName(prod_rows), ["raw_rows", "groups", "production_rows"])
    removed = F.col("raw_rows") - F.col("groups")
    return folded.select(
        "raw_rows",
        removed.alias("removed_rows"),
        "production_rows",
        (F.col("production_rows") == F.col("raw_rows") - removed).alias("ok"),
    )


# Keys whose repeats must all be logged, with the rule that logs them.
DUPLICATE_KEY_RULES = (("id_num", "VR001"), ("employee_id", "VR002"), ("email", "VR013"))


def _repeated_values(prod: DataFrame) -> tuple[DataFrame, bool]:
    """Values held by two or more records, in every spelling that occurs, and whether they
    are few enough to broadcast.

    Holders are counted per value ignoring case and accents, apart from how the log counts
    them, so a fault there shows up in the controls.
    """
    shared_dir(prod.sparkSession)
    keys = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("_key")) for k, _ in DUPLICATE_KEY_RULES])
    held = prod.select(F.inline(keys)).filter("_key IS NOT NULL")
    columns = [k for k, _ in DUPLICATE_KEY_RULES]
    values = same_value(columns, plain_columns(prod, columns), value="_key")
    held = possible_repeats(held, values[0]).select("kind", "_key", *values)
    same = held.columns[2:]
    shared = held.groupBy(*same).agg(F.count("*").alias("_n")).filter("_n > 1")
    spellings = held.join(shared, same, "left_semi").select("kind", "_key").distinct().checkpoint()
    size = spellings.agg(F.sum(F.octet_length("_key") + 24)).first()[0] or 0
    return spellings, size <= BROADCAST_KEY_BYTES


def reconcile_duplicates(prod: DataFrame, log: DataFrame, repeated: tuple[DataFrame, bool] | None = None) -> DataFrame:
    """For each key: records sharing a non-NULL value, and how many of them lack the rule's flag.

    ``repeated`` takes the result of :func:`_repeated_values` when it is at hand."""
    stacked = prod.select(
        "prod_id",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(k).alias("key"), F.lit(r).alias("rule_id"), F.col(k).alias("value"))
                    for k, r in DUPLICATE_KEY_RULES
                ]
            )
        ).alias("_s"),
    ).select("prod_id", "_s.*").filter(F.col("value").isNotNull())
    dups, small = repeated or _repeated_values(prod)
    repeated = dups.select(F.col("kind").alias("key"), "_key")
    if small:
        repeated = F.broadcast(repeated)
    members = stacked.join(
        repeated, (stacked["key"] == repeated["key"]) & (stacked["value"] == repeated["_key"]), "left_semi"
    )
    paired = log.filter(F.col("rule_id").isin(*[r for _, r in DUPLICATE_KEY_RULES]))
    logged = paired.select("prod_id", "rule_id").distinct().withColumn("_logged", F.lit(True))
    checked = members.join(logged, ["prod_id", "rule_id"], "left")
    counts = checked.groupBy("key").agg(
        F.count(F.lit(1)).alias("duplicated"),
        F.count_if(F.col("_logged").isNull()).alias("unlogged"),
    )
    keys = prod.sparkSession.createDataFrame([(k,) for k, _ in DUPLICATE_KEY_RULES], "key string")
    return (
        keys.join(counts, "key", "left")
        .select(
            "key",
            F.coalesce("duplicated", F.lit(0)).cast("long").alias("duplicated"),
            F.coalesce("unlogged", F.lit(0)).cast("long").alias("unlogged"),
        )
        .withColumn("ok", F.col("unlogged") == 0)
    )


# Expected domains of the standardized columns.
GENDER_CODES = ("F", "M")
PAY_GROUP_CODES = ("1", "2", "3", "4")


def verify_cleaning(prod: DataFrame) -> DataFrame:
    """Standardized columns hold only expected values or NULL (compared exactly)."""
    domains = {
        "gender": F.col("gender").isin(*GENDER_CODES),
        "group_sal": F.col("group_sal").isin(*PAY_GROUP_CODES),
        "branch_id": F.col("branch_id").rlike(r"^[0-9]{2}\z"),
        "email": (F.col("email") != "") & (F.col("email") == F.trim(F.col("email"))),
    }
    agg = prod.agg(
        *[
            F.count_if(F.col(c).isNotNull() & ~ok).alias(f"{c}__unexpected")
            for c, ok in domains.items()
        ],
        *[F.count_if(F.col(c).isNull()).alias(f"{c}__nulls") for c in domains],
    )
    return agg.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column"),
                        F.col(f"{c}__unexpected").alias("unexpected"),
                        F.col(f"{c}__nulls").alias("nulls"),
                    )
                    for c in domains
                ]
            )
        )
    ).withColumn("ok", F.col("unexpected") == 0)


def _both(a: str, b: str) -> Column:
    return F.col(a).isNotNull() & F.col(b).isNotNull()


def _standalone_conditions(prod: DataFrame, repeated: tuple[DataFrame, bool] | None = None) -> DataFrame:
    """``(prod_id, rule_id)`` for every record meeting each rule's definition,
    derived from production alone (repeats counted by :func:`_repeated_values`)."""
    flags: list[DataFrame] = []
    dups, small = repeated or _repeated_values(prod)
    for key, rule_id in DUPLICATE_KEY_RULES:
        part = dups.filter(F.col("kind") == key).select("_key")
        if small:
            part = F.broadcast(part)
        flags.append(
            prod.join(part, prod[key] == part["_key"], "left_semi").select(
                "prod_id", F.lit(rule_id).alias("rule_id")
            )
        )
    age = completed_years("dob", "start_date")
    band = pay_band("thp")
    row_rules: list[tuple[str, Column]] = [
        ("VR003", F.col("id_num").isNotNull() & (byte_length("id_num") != ID_NUM_LENGTH)),
        ("VR004", F.col("employee_id").isNotNull() & (byte_length("employee_id") != EMPLOYEE_ID_LENGTH)),
        ("VR005", _both("id_num", "dob") & (embedded("id_num", 5, 8) != F.date_format("dob", "yyyyMMdd"))),
        ("VR006", _both("employee_id", "dob") & (embedded("employee_id", 1, 8) != F.date_format("dob", "yyyyMMdd"))),
        (
            "VR007",
            _both("employee_id", "start_date")
            & (embedded("employee_id", 9, 6) != F.date_format("start_date", "yyyyMM")),
        ),
        ("VR008", _both("dob", "start_date") & ((age < START_AGE_MIN) | (age > START_AGE_MAX))),
        ("VR009", F.col("start_date").isNotNull() & (F.dayofmonth("start_date") > 1)),
        ("VR010", _both("thp", "group_sal") & band.isin("1", "2", "3", "4") & (F.col("group_sal") != band)),
        ("VR011", F.col("thp") < 8_000_000),
        ("VR012", F.col("thp") > 12_000_000),
        ("VR014", F.col("email").isNull()),
        ("VR015", F.col("branch_id").isNull()),
        ("VR016", F.col("phone_number").isNull()),
    ]
    rows = prod.select(
        "prod_id",
        F.explode(
            F.array_compact(F.array(*[F.when(cond, F.lit(rule_id)) for rule_id, cond in row_rules]))
        ).alias("rule_id"),
    )
    out = rows
    for f in flags:
        out = out.unionByName(f)
    return out


def reconcile_rules(prod: DataFrame, log: DataFrame, repeated: tuple[DataFrame, bool] | None = None) -> DataFrame:
    """Rule by rule: records meeting the rule's definition versus its log rows.

    Expected and logged flags meet in one full outer join on ``(prod_id, rule_id)``
    and one aggregate per rule counts both sides and the differences.
    """
    expected = _standalone_conditions(prod, repeated).distinct().withColumn("_e", F.lit(True))
    logged = log.select("prod_id", "rule_id").withColumn("_l", F.lit(True))
    both = expected.join(logged, ["prod_id", "rule_id"], "full")
    counts = both.groupBy("rule_id").agg(
        F.count_if(F.col("_e").isNotNull()).alias("expected"),
        F.count_if(F.col("_l").isNotNull()).alias("logged"),
        F.count_if(F.col("_e").isNotNull() & F.col("_l").isNull()).alias("missing"),
        F.count_if(F.col("_l").isNotNull() & F.col("_e").isNull()).alias("extra"),
    )
    rules = prod.sparkSession.createDataFrame([(r,) for r in RULE_IDS], "rule_id string")
    cols = ["expected", "logged", "missing", "extra"]
    return (
        rules.join(counts, "rule_id", "left")
        .select("rule_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])
        .withColumn("ok", (F.col("missing") == 0) & (F.col("extra") == 0))
        .orderBy("rule_id")
    )


def verify_cross_field(prod: DataFrame, log: DataFrame) -> DataFrame:
    """Both sides of every birth-date mismatch in ``id_num`` and whether VR005 logged it."""
    from_id = embedded("id_num", 5, 8)
    from_column = F.date_format("dob", "yyyyMMdd")
    mismatches = prod.filter(F.col("id_num").isNotNull() & F.col("dob").isNotNull() & (from_id != from_column)).select(
        "prod_id", "id_num", "dob", from_id.alias("dob_from_id"), from_column.alias("dob_from_column")
    )
    logged = log.filter(F.col("rule_id") == "VR005").select("prod_id").distinct().withColumn("_l", F.lit(True))
    return mismatches.join(logged, "prod_id", "left").select(
        "prod_id", "id_num", "dob", "dob_from_id", "dob_from_column", F.coalesce("_l", F.lit(False)).alias("ok")
    )


SALARY_RULES = ("VR010", "VR011", "VR012")


def verify_salary(prod: DataFrame, log: DataFrame) -> DataFrame:
    """Each pay-band disagreement and whether a salary rule flagged the record."""
    band = pay_band("thp")
    mismatches = prod.filter(F.col("thp").isNotNull() & F.col("group_sal").isNotNull() & (F.col("group_sal") != band)).select(
        "prod_id", "thp", "group_sal", band.alias("expected_group_sal")
    )
    logged = log.filter(F.col("rule_id").isin(*SALARY_RULES)).select("prod_id").distinct().withColumn("_l", F.lit(True))
    return mismatches.join(logged, "prod_id", "left").select(
        "prod_id", "thp", "group_sal", "expected_group_sal", F.coalesce("_l", F.lit(False)).alias("ok")
    )


def verify_traceability(prod: DataFrame, log: DataFrame) -> DataFrame:
    """Every log row names a rule, category and error type and points at a production
    record and a catalogued rule."""
    unknown_prod = log.join(prod.select("prod_id"), "prod_id", "left_anti").agg(F.count(F.lit(1)).alias("_v"))
    counts = log.agg(
        F.count_if(F.col("rule_id").isNull()).alias("null_rule_id"),
        F.count_if(F.col("prod_id").isNull()).alias("null_prod_id"),
        F.count_if(F.col("issue_category").isNull()).alias("null_issue_category"),
        F.count_if(F.col("error_type").isNull()).alias("null_error_type"),
        F.count_if(F.col("rule_id").isNotNull() & ~F.col("rule_id").isin(*RULE_IDS)).alias("unknown_rule_id"),
    )
    stacked = counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("check"), F.col(c).alias("violations"))
                    for c in ("null_rule_id", "null_prod_id", "null_issue_category", "null_error_type", "unknown_rule_id")
                ]
            )
        )
    )
    unknown = unknown_prod.select(F.lit("unknown_prod_id").alias("check"), F.col("_v").alias("violations"))
    return stacked.unionByName(unknown).withColumn("ok", F.col("violations") == 0)


def reconcile_summary(log: DataFrame, report: DataFrame) -> DataFrame:
    """A stored issue-summary report against a fresh count of the log."""
    keys = ["issue_category", "error_type", "severity"]
    fresh = log.groupBy(*keys).agg(F.count(F.lit(1)).alias("total_issues"))
    stored = report.groupBy(*keys).agg(F.sum("total_records").alias("reported"))
    return (
        fresh.join(stored, keys, "full")
        .select(
            *keys,
            F.coalesce("total_issues", F.lit(0)).cast("long").alias("total_issues"),
            F.coalesce("reported", F.lit(0)).cast("long").alias("reported"),
        )
        .withColumn("ok", F.col("total_issues") == F.col("reported"))
    )


def failed_controls(raw: DataFrame, prod: DataFrame, log: DataFrame, issue_summary: DataFrame) -> DataFrame:
    """All eight controls over one run: per ``control``, how many of its rows are not ok (``failed``)."""
    repeated = _repeated_values(prod)
    controls = {
        "reconcile_row_counts": reconcile_row_counts(raw, prod),
        "reconcile_duplicates": reconcile_duplicates(prod, log, repeated),
        "verify_cleaning": verify_cleaning(prod),
        "reconcile_rules": reconcile_rules(prod, log, repeated),
        "verify_cross_field": verify_cross_field(prod, log),
        "verify_salary": verify_salary(prod, log),
        "verify_traceability": verify_traceability(prod, log),
        "reconcile_summary": reconcile_summary(log, issue_summary),
    }
    parts = [rows.agg(F.count_if(~F.col("ok")).alias("failed")).select(F.lit(name).alias("control"), "failed") for name, rows in controls.items()]
    return reduce(DataFrame.unionByName, parts)
