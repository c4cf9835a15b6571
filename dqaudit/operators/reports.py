"""Reports over the production table and its exception log.

Grouped reports aggregate the log with partial aggregation, so their shuffles carry
one row per group and input partition. Record-level reports join production with
the *distinct* flagged ids: the flagged-id side is aggregated before the join and
both sides are keyed on ``prod_id``, a well-spread key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dqaudit.functions.collation import ci
from dqaudit.operators.dedup import surplus_rows
from dqaudit.operators.rules import SEVERITY_ORDER
from dqaudit.schema import LOG_COLUMNS, PRODUCTION_COLUMNS, PROFILE_COLUMNS


def _severity_rank(c: str | Column = "severity") -> Column:
    col = F.col(c) if isinstance(c, str) else c
    rank = F.lit(len(SEVERITY_ORDER))
    for i, name in reversed(list(enumerate(SEVERITY_ORDER))):
        rank = F.when(col == name, F.lit(i)).otherwise(rank)
    return rank


def percent(part: Column, whole: Column) -> Column:
    """``part * 100 / whole`` in decimal arithmetic, rounded half up to two decimals;
    NULL when ``whole`` is 0."""
    ratio = F.try_divide(part.cast("decimal(20,0)") * F.lit(100).cast("decimal(3,0)"), whole.cast("decimal(20,0)"))
    return F.round(ratio, 2).cast("decimal(5,2)")


def issue_summary(log: DataFrame) -> DataFrame:
    """Flags per rule and error type, most common first."""
    return (
        log.groupBy("rule_id", "error_type", "issue_category", "severity")
        .agg(F.count(F.lit(1)).alias("total_records"))
        .select("rule_id", "error_type", "issue_category", "severity", "total_records")
        .orderBy(F.desc("total_records"), "rule_id", "error_type")
    )


def balanced_sample(log: DataFrame, per_rule: int = 10, n: int = 100) -> DataFrame:
    """A review sample: each rule's ``per_rule`` lowest prod_ids, interleaved by rank,
    then rule_id and prod_id, cut at ``n``. The per-rule top-k runs before and after
    the shuffle (window group limit), so no rule's whole log moves."""
    ranked = log.withColumn("_rank", F.row_number().over(Window.partitionBy("rule_id").orderBy("prod_id")))
    return (
        ranked.filter(F.col("_rank") <= per_rule)
        .orderBy("_rank", "rule_id", "prod_id")
        .limit(n)
        .select(*LOG_COLUMNS)
    )


def issues_by_severity(log: DataFrame) -> DataFrame:
    """Flags per severity, HIGH first."""
    return (
        log.groupBy("severity")
        .agg(F.count(F.lit(1)).alias("total_issues"))
        .orderBy(_severity_rank(), "severity")
    )


def issues_by_category(log: DataFrame) -> DataFrame:
    """Flags per issue category, most common first."""
    return (
        log.groupBy("issue_category")
        .agg(F.count(F.lit(1)).alias("total_issues"))
        .orderBy(F.desc("total_issues"), "issue_category")
    )


def flagged_records(log: DataFrame) -> DataFrame:
    """Distinct flagged ``prod_id`` values."""
    return log.select("prod_id").distinct()


def record_status(prod: DataFrame, log: DataFrame) -> DataFrame:
    """Every production record labelled ``REVIEW`` (at least one flag) or ``PASSED``."""
    flagged = flagged_records(log).withColumn("_flagged", F.lit(True))
    return prod.join(flagged, "prod_id", "left").select(
        *PRODUCTION_COLUMNS,
        F.when(F.col("_flagged"), F.lit("REVIEW")).otherwise(F.lit("PASSED")).alias("status"),
    )


def passed_vs_review(prod: DataFrame, log: DataFrame) -> DataFrame:
    """Production records split into those needing review and those that passed."""
    status = record_status(prod, log)
    return status.agg(
        F.count(F.lit(1)).alias("total_production_records"),
        F.count_if(F.col("status") == "REVIEW").alias("records_requiring_review"),
        F.count_if(F.col("status") == "PASSED").alias("passed_records"),
    )


def review_queue(log: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` flagged records to review first: most HIGH, then MEDIUM, then LOW flags."""
    return (
        log.groupBy("prod_id")
        .agg(
            F.count_if(F.col("severity") == "HIGH").alias("high_flags"),
            F.count_if(F.col("severity") == "MEDIUM").alias("medium_flags"),
            F.count_if(F.col("severity") == "LOW").alias("low_flags"),
        )
        .orderBy(F.desc("high_flags"), F.desc("medium_flags"), F.desc("low_flags"), "prod_id")
        .limit(n)
    )


def record_issue_profile(log: DataFrame) -> DataFrame:
    """Per flagged record: its failed rules (sorted), flag count and worst severity."""
    return log.groupBy("prod_id").agg(
        F.array_sort(F.collect_set("rule_id")).alias("rule_ids"),
        F.count(F.lit(1)).cast("int").alias("flags"),
        F.element_at(F.array(*[F.lit(s) for s in SEVERITY_ORDER]), F.min(_severity_rank()) + 1).alias(
            "worst_severity"
        ),
    )


def duplicate_email_clusters(prod: DataFrame) -> DataFrame:
    """Email classes (ignoring case and accents) shared by two or more records, largest first."""
    return (
        prod.filter(F.col("email").isNotNull())
        .groupBy(ci("email").alias("_k"))
        .agg(
            F.min("email").alias("email"),
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("branch_id").alias("branches"),
            F.min("prod_id").alias("first_prod_id"),
            F.max("prod_id").alias("last_prod_id"),
        )
        .filter(F.col("records") > 1)
        .select("email", "records", "branches", "first_prod_id", "last_prod_id")
        .orderBy(F.desc("records"), "email")
    )


def branch_quality_scorecard(prod: DataFrame, log: DataFrame) -> DataFrame:
    """Per cleaned branch: records, flagged records and pass rate, worst first."""
    status = record_status(prod, log)
    counts = status.groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("status") == "REVIEW").alias("records_with_issues"),
    )
    return counts.select(
        "branch_id",
        "records",
        "records_with_issues",
        percent(F.col("records") - F.col("records_with_issues"), F.col("records")).alias("pass_rate"),
    ).orderBy("pass_rate", F.col("branch_id").asc_nulls_first())


# The validation summary's metrics, in report order.
SUMMARY_METRICS = [
    "total_raw_rows",
    "duplicate_rows_removed",
    "total_clean_records",
    "records_with_issues",
    "records_passed_validation",
    "total_issue_flags",
    "validation_pass_rate",
]

# Columns compared when counting removed copies for the summary: all but ``age``.
SUMMARY_DUPLICATE_COLUMNS = [c for c in PROFILE_COLUMNS if c != "age"]


def validation_summary(raw: DataFrame, prod: DataFrame, log: DataFrame) -> DataFrame:
    """The seven audit metrics as ``(metric, value)`` text rows.

    ``duplicate_rows_removed`` compares copies on every column but ``age``, so rows
    differing only in age count as removed even though both stay in production.
    Each input is aggregated once into a one-row frame; the frames are unioned and
    folded, with no join.
    """
    raw_counts = raw.agg(F.count(F.lit(1)).alias("_v")).select(F.lit("total_raw_rows").alias("_m"), "_v")
    removed = surplus_rows(raw, SUMMARY_DUPLICATE_COLUMNS).select(
        F.lit("duplicate_rows_removed").alias("_m"), F.col("surplus_rows").alias("_v")
    )
    clean = prod.agg(F.count(F.lit(1)).alias("_v")).select(F.lit("total_clean_records").alias("_m"), "_v")
    log_counts = log.agg(
        F.count_distinct("prod_id").alias("records_with_issues"), F.count(F.lit(1)).alias("total_issue_flags")
    ).select(
        F.explode(
            F.array(
                F.struct(F.lit("records_with_issues").alias("_m"), F.col("records_with_issues").alias("_v")),
                F.struct(F.lit("total_issue_flags").alias("_m"), F.col("total_issue_flags").alias("_v")),
            )
        ).alias("_s")
    ).select("_s.*")
    parts = raw_counts.unionByName(removed).unionByName(clean).unionByName(log_counts)

    def metric(name: str) -> Column:
        return F.max(F.when(F.col("_m") == name, F.col("_v")))

    folded = parts.agg(*[metric(m).alias(m) for m in SUMMARY_METRICS[:4] + ["total_issue_flags"]])
    passed = F.col("total_clean_records") - F.col("records_with_issues")
    rate = percent(passed, F.col("total_clean_records"))
    values = {
        "total_raw_rows": F.col("total_raw_rows").cast("string"),
        "duplicate_rows_removed": F.col("duplicate_rows_removed").cast("string"),
        "total_clean_records": F.col("total_clean_records").cast("string"),
        "records_with_issues": F.col("records_with_issues").cast("string"),
        "records_passed_validation": passed.cast("string"),
        "total_issue_flags": F.col("total_issue_flags").cast("string"),
        "validation_pass_rate": F.concat(rate.cast("string"), F.lit("%")),
    }
    return folded.select(
        F.inline(
            F.array(*[F.struct(F.lit(m).alias("metric"), values[m].alias("value")) for m in SUMMARY_METRICS])
        )
    )


def remediation_report(prod: DataFrame, log: DataFrame, corrected: DataFrame, second: DataFrame) -> DataFrame:
    """The audit metrics of the first validation beside those after remediation."""

    def stage(records: DataFrame, flags: DataFrame, name: str) -> DataFrame:
        found = flags.agg(F.count_distinct("prod_id").alias("flagged"), F.count("*").alias("flags"))
        # Two tables of one row each.
        one = records.agg(F.count("*").alias("records"), F.lit(1).alias("_one")).join(found.withColumn("_one", F.lit(1)), "_one")
        passed = F.col("records") - F.col("flagged")
        values = {
            "total_clean_records": F.col("records").cast("string"),
            "records_with_issues": F.col("flagged").cast("string"),
            "records_passed_validation": passed.cast("string"),
            "total_issue_flags": F.col("flags").cast("string"),
            "validation_pass_rate": F.concat(percent(passed, F.col("records")).cast("string"), F.lit("%")),
        }
        return one.select(F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), v.alias(name)) for m, v in values.items()])))

    return stage(prod, log, "initial_value").join(stage(corrected, second, "final_value"), "metric")


def audit_proof_sample(prod: DataFrame, log: DataFrame, size: int = 1000, seed: int = 1) -> DataFrame:
    """Records to prove by hand, a quarter of ``size`` from each class: worst severity, or PASSED.

    ``weight`` is how many records of its class a drawn one stands for, so a share of errors
    found in the sample, weighted, estimates that of the whole table. Each record draws a random
    number from ``seed`` and its ``prod_id`` and the smallest are taken: the same records and
    seed give the same sample in whatever order they come.
    """
    rank = F.min(F.array_position(F.array(*map(F.lit, SEVERITY_ORDER)), F.col("severity"))).alias("rank")
    worst = log.groupBy("prod_id").agg(rank)
    label = F.coalesce(F.get(F.array(*map(F.lit, SEVERITY_ORDER)), (F.col("rank") - 1).cast("int")), F.lit("PASSED"))
    classes = prod.select("prod_id").join(worst, "prod_id", "left").select("prod_id", label.alias("class"), F.xxhash64(F.lit(seed).cast("long"), "prod_id").alias("draw"))
    drawn = classes.withColumn("place", F.row_number().over(Window.partitionBy("class").orderBy("draw", "prod_id"))).filter(F.col("place") <= size // 4)
    sizes = classes.groupBy("class").agg(F.count("*").alias("class_records"))
    taken = F.least("class_records", F.lit(size // 4).cast("long"))
    return drawn.join(F.broadcast(sizes), "class").select("prod_id", "class", "class_records", taken.alias("class_drawn"), (F.col("class_records") / taken).alias("weight"))
