"""How far each monthly extract's pay and dates moved from those of the months before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dqaudit.functions import cleaners

#: Pay and dates as whole numbers; this many low bits of one form a bucket.
_BUCKET_BITS = 12
COLUMNS = ("thp", "dob", "start_date")


def extract_drift(extracts: DataFrame) -> DataFrame:
    """Per extract month and column: the largest difference between the share of the month's
    values up to any x and the same share of all earlier months' values (``drift``, 0 to 1).

    Dates count as production reads them; NULL and what is no date is left out, copies count.
    ``drift`` is NULL if the month or the earlier ones have no values.

    Exact, without sorting rows: values are counted per month first. Running counts add up
    within buckets of 4,096 neighbouring values, and each bucket starts from the totals of
    those before it, so no task holds a column's whole range.
    """
    spark = extracts.sparkSession
    months = sorted(r[0] for r in extracts.select("extract_month").distinct().collect())
    day = lambda c: F.unix_date(cleaners.to_audit_date(cleaners.CLEANERS[c](c)))
    numbers = {"thp": F.col("thp"), "dob": day("dob"), "start_date": day("start_date")}
    stacked = extracts.select("extract_month", F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), numbers[c].cast("long").alias("x")) for c in COLUMNS]))).filter("x IS NOT NULL")
    per_month = stacked.groupBy("column_name", "x", "extract_month").agg(F.count("*").alias("n"))
    own = [f"n{i}" for i in range(len(months))]
    counts = per_month.groupBy("column_name", "x").agg(*[F.coalesce(F.sum(F.when(F.col("extract_month") == m, F.col("n"))), F.lit(0)).alias(c) for c, m in zip(own, months)])
    counts = counts.withColumn("bucket", F.shiftright("x", _BUCKET_BITS)).checkpoint()
    before = Window.partitionBy("column_name").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = counts.groupBy("column_name", "bucket").agg(*[F.sum(c).alias(c) for c in own])
    starts = buckets.select("column_name", "bucket", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"s_{c}") for c in own])
    within = Window.partitionBy("column_name", "bucket").orderBy("x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = counts.select("column_name", "bucket", *[F.sum(c).over(within).alias(c) for c in own]).join(starts, ["column_name", "bucket"])
    running = running.select("column_name", F.array(*[F.col(c) + F.col(f"s_{c}") for c in own]).alias("upto"))
    # One row for each column and month from here on.
    totals = {r.column_name: [r[c] for c in own] for r in buckets.groupBy("column_name").agg(*[F.sum(c).alias(c) for c in own]).collect()}
    rows = [(m, c, i, n[i], sum(n[:i])) for c in COLUMNS for n in [totals.get(c, [0] * len(months))] for i, m in enumerate(months)]
    sizes = spark.createDataFrame(rows, "extract_month string, column_name string, i int, month_values long, earlier_values long")
    earlier = F.aggregate(F.slice("upto", 1, F.col("i")), F.lit(0).cast("long"), lambda a, b: a + b)
    apart = F.abs(F.get("upto", F.col("i")) / F.col("month_values") - earlier / F.col("earlier_values"))
    moved = running.join(F.broadcast(sizes.filter("month_values > 0 AND earlier_values > 0")), "column_name")
    drift = moved.groupBy("extract_month", "column_name").agg(F.max(apart).alias("drift"))
    return sizes.drop("i").join(drift, ["extract_month", "column_name"], "left").orderBy("extract_month", "column_name")
