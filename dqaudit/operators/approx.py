"""Cheap estimates for routine profiling at scale.

Distinct counts use HyperLogLog++ (``approx_count_distinct``), which keeps a fixed
few-kilobyte sketch per partition whatever the data size; quantiles use Spark's
Greenwald-Khanna summaries (``percentile_approx``). Both merge partial results
map-side, so each shuffles one sketch per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dqaudit.functions.collation import ci

# Relative standard deviation asked of the distinct-count sketches. 0.015 gives 8192
# registers (a standard error of about 1.22%), so a 5% error bound sits at about four
# standard errors, at half the sketch size (and merge cost) of 1%.
DISTINCT_RSD = 0.015

# Pay quantiles reviewed against the salary bands.
PAY_QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)

# Rank accuracy of the quantile summary: rank error at most N / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_profile_key_counts(raw: DataFrame) -> DataFrame:
    """Exact row count and estimated distinct ``id_num``, ``employee_id`` and ``email``
    (ignoring case and accents)."""
    return raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[
            F.approx_count_distinct(ci(c), DISTINCT_RSD).cast("double").alias(out)
            for c, out in (("id_num", "est_unique_id"), ("employee_id", "est_unique_emp_id"), ("email", "est_unique_email"))
        ],
    )


def approx_pay_quantiles(prod: DataFrame, quantiles: tuple[float, ...] = PAY_QUANTILES) -> DataFrame:
    """One row per quantile with a pay value whose rank is within N / accuracy of q * N;
    the values are NULL when no record states its pay."""
    none = F.array(*[F.lit(None).cast("int") for _ in quantiles])
    summary = prod.agg(
        F.coalesce(F.percentile_approx("thp", list(quantiles), QUANTILE_ACCURACY), none).alias("_values")
    )
    return summary.select(
        F.inline(
            F.arrays_zip(
                F.array(*[F.lit(q) for q in quantiles]).alias("quantile"),
                F.col("_values").alias("thp"),
            )
        )
    ).select(F.col("quantile").cast("double"), F.col("thp").cast("int"))


# Share of all records from which an address counts as a shared mailbox.
SHARED_MAILBOX_SHARE = 0.01


def approx_top_emails(prod: DataFrame, share: float = SHARED_MAILBOX_SHARE) -> DataFrame:
    """Email classes held by at least ``share`` of the records, with their record counts.

    Counts are aggregated per class with a map-side partial count, so a mailbox held
    by a large share of the records leaves each partition as one row. The counts are
    exact, which is within any tolerance an estimate would be given.
    """
    classes = (
        prod.groupBy(ci("email").alias("_k"))
        .agg(F.min("email").alias("email"), F.count("email").alias("est_records"))
        .filter(F.col("email").isNotNull())
    )
    total = prod.count()
    return (
        classes.filter(F.col("est_records") >= F.lit(total * share))
        .select("email", "est_records")
        .orderBy(F.desc("est_records"), "email")
    )
