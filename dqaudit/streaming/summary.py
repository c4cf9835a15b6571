"""The issue summary after every landed month, kept up without reworking history.

The summary is a sum of changes, so only what a batch changes is evaluated:

* a record that lands for the first time adds its flags. A copy changes nothing, unless its
  spelling comes before that of the record it repeats: then it takes that record's place;
* a key value's holders are all flagged from the second on, so a change in their number
  tells how the duplicate rules' totals move, without looking at the holders.

History is read for two look-ups only: earlier rows that can be copies of the batch's, and
the number of holders of the keys that change. Both compare values that Spark can hash, so
history is scanned but not sorted or shuffled. A batch may hold several months; its cost
doesn't depend on how many.

Each micro-batch is stored in a folder of its own and committed under its batch id, so one
that is replayed after a failure isn't counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dqaudit.functions.collation import compare_keys, plain_columns, plain_kinds, same_value
from dqaudit.operators.clean import finalize_types, standardize
from dqaudit.operators.dedup import first_copies, possible_copies, possible_equals, shared_hashes
from dqaudit.operators.extracts import utc_month
from dqaudit.operators.rules import DUPLICATE_RULE_KEYS, ROW_RULES, RULES_BY_ID, failures, with_row_features
from dqaudit.schema import PROFILE_COLUMNS
from dqaudit.sources.storage import shared_dir, store
from dqaudit.sources.versions import commit, committed, new_attempt
from dqaudit.streaming.extracts import read_landing

RULE_FIELDS = ["rule_id", "error_type", "issue_category", "severity"]
#: Stands before every month: what landed in earlier batches.
_EARLIER = ""


def _stored(spark: SparkSession, work_dir: str, table: str) -> DataFrame | None:
    """``table`` of every committed batch."""
    runs = sorted(committed(spark, work_dir, latest=False).values())
    return spark.read.parquet(*[f"{run}/{table}" for run in runs]) if runs else None


def _record_changes(arrivals: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """The records that come (``sign`` 1) and go (-1) in each landed month."""
    rows = arrivals
    if earlier is not None:
        copies = possible_copies(earlier.filter("sign = 1").select(*PROFILE_COLUMNS), arrivals.select("row.*"))
        rows = rows.unionByName(copies.select(F.lit(_EARLIER).alias("landed_month"), F.struct(*PROFILE_COLUMNS).alias("row")))
    row = [F.col(f"row.{c}").alias(c) for c in PROFILE_COLUMNS]
    whole = rows.select("landed_month", "row", *row)
    plain = plain_columns(whole, PROFILE_COLUMNS)
    keys = compare_keys(PROFILE_COLUMNS, plain=plain)
    alone = None
    # A row whose hash no other has is a record of its own, which most are.
    if plain:
        hashed = whole.withColumn("_hash", keys[0])
        if (shared := shared_hashes(hashed.select("_hash"))) is not None:
            alone = hashed.join(shared, "_hash", "left_anti").select("landed_month", "row", F.lit(None).cast(rows.schema["row"].dataType).alias("before"))
            whole = hashed.join(shared, "_hash", "left_semi")
    # Stored, since Spark takes very long to plan a filter above so many keys and a hash of them.
    shared_dir(whole.sparkSession)
    keyed = whole.select("landed_month", "row", *keys).checkpoint()
    keys = [c for c in keyed.columns if c.startswith("_k")]
    before = Window.partitionBy(*keys).orderBy("landed_month").rowsBetween(Window.unboundedPreceding, -1)
    found = keyed.select("landed_month", "row", F.min("row").over(before).alias("before"))
    found = found if alone is None else found.unionByName(alone)
    found = found.filter((F.col("landed_month") != _EARLIER) & (F.col("before").isNull() | (F.col("row") < F.col("before"))))
    signed = F.array(F.struct(F.lit(1).alias("sign"), F.col("row").alias("r")), F.struct(F.lit(-1).alias("sign"), F.col("before").alias("r")))
    return found.select("landed_month", F.inline(F.filter(signed, lambda x: x["r"].isNotNull()))).select("landed_month", "sign", "r.*")


def _duplicate_changes(touched: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """How each month's key changes move the totals of the duplicate rules."""
    counts = touched
    if earlier is not None:
        counts = counts.unionByName(possible_equals(earlier, touched).withColumn("landed_month", F.lit(_EARLIER)))
    plain = plain_kinds(counts)
    counts = counts.select("landed_month", "kind", "n", *same_value(DUPLICATE_RULE_KEYS.values(), plain))
    # A value that one record holds is never flagged, so it stays out unless its hash occurs again.
    if (shared := shared_hashes(counts.select(F.col("_same0").alias("_hash")))) is not None:
        again = F.col("_same0") == F.col("_hash")
        counts = counts.filter("n > 1").join(shared, again, "left_anti").unionByName(counts.join(shared, again, "left_semi"))
    keys = [c for c in counts.columns if c.startswith("_same")]
    months = counts.groupBy("kind", *keys, "landed_month").agg(F.sum("n").alias("n"))
    after = F.sum("n").over(Window.partitionBy(*keys).orderBy("landed_month"))
    flagged = lambda n: F.when(n > 1, n).otherwise(0)
    moved = months.withColumn("after", after).filter(F.col("landed_month") != _EARLIER)
    moved = moved.select("landed_month", "kind", (flagged(F.col("after")) - flagged(F.col("after") - F.col("n"))).alias("change"))
    parts = [F.when(F.col("kind") == key, RULES_BY_ID[rule].entry()) for rule, key in DUPLICATE_RULE_KEYS.items()]
    return moved.select("landed_month", F.coalesce(*parts).alias("e"), "change").select("landed_month", *[f"e.{c}" for c in RULE_FIELDS], "change")


def _add_batch(batch: DataFrame, batch_id: int, work_dir: str) -> None:
    """Store what a micro-batch changes: records, key counts and flag totals."""
    spark = batch.sparkSession
    key = f"batch={batch_id:012d}"
    if key in committed(spark, work_dir, latest=False):
        return
    run = new_attempt(work_dir, key)
    months = _stored(spark, work_dir, "months")
    latest = months.agg(F.max("landed_month")).first()[0] if months is not None else None
    # A row read after a later month was counted belongs to that month: totals never change in hindsight.
    landed = F.greatest(utc_month(F.col("loaded_at"), spark.conf.get("spark.sql.session.timeZone")), F.lit(latest))
    columns = ["landed_month", *PROFILE_COLUMNS]
    arrivals = first_copies(batch.select(landed.alias("landed_month"), *PROFILE_COLUMNS), columns, plain_columns(batch, PROFILE_COLUMNS) | {"landed_month"})
    arrivals = store(arrivals.select("landed_month", F.struct(*PROFILE_COLUMNS).alias("row")), f"{run}/arrivals")
    store(arrivals.select("landed_month").distinct(), f"{run}/months")
    records = store(_record_changes(arrivals, _stored(spark, work_dir, "records")), f"{run}/records")

    typed = with_row_features(finalize_types(standardize(records)))
    by_record = typed.select("landed_month", "sign", failures(ROW_RULES)).groupBy("landed_month", *RULE_FIELDS).agg(F.sum("sign").alias("change"))
    keys = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("value")) for k in DUPLICATE_RULE_KEYS.values()])
    holders = typed.select("landed_month", "sign", F.inline(keys)).filter("value IS NOT NULL")
    holders = holders.groupBy("landed_month", "kind", "value").agg(F.sum("sign").alias("n")).filter("n <> 0")
    holders = store(holders, f"{run}/holders")
    by_key = _duplicate_changes(holders, _stored(spark, work_dir, "holders"))
    by_key = by_key.groupBy("landed_month", *RULE_FIELDS).agg(F.sum("change").alias("change"))
    store(by_record.unionByName(by_key).coalesce(1), f"{run}/flags")
    commit(spark, work_dir, key, run)


def follow_extracts(spark: SparkSession, landing_dir: str, work_dir: str, checkpoint_dir: str, files_per_batch: int | None = None) -> None:
    """Take in everything that has landed since the last call."""
    stream = read_landing(spark, landing_dir, files_per_batch).writeStream.option("checkpointLocation", checkpoint_dir)
    stream.foreachBatch(lambda batch, batch_id: _add_batch(batch, batch_id, work_dir)).trigger(availableNow=True).start().awaitTermination()


def summary_by_month(spark: SparkSession, work_dir: str) -> DataFrame:
    """The issue summary as it stood at the end of each month in which rows landed."""
    flags, months = _stored(spark, work_dir, "flags"), _stored(spark, work_dir, "months")
    if flags is None:
        return spark.createDataFrame([], "landed_month string, rule_id string, error_type string, issue_category string, severity string, total_records long")
    # One entry for each calendar month.
    landed = sorted(r[0] for r in months.distinct().collect() if r[0] is not None)
    later = F.filter(F.array(*[F.lit(m) for m in landed]), lambda m: m >= F.col("landed_month"))
    totals = flags.select(F.explode(later).alias("landed_month"), *RULE_FIELDS, "change")
    totals = totals.groupBy("landed_month", *RULE_FIELDS).agg(F.sum("change").alias("total_records"))
    return totals.filter("total_records > 0").orderBy("landed_month", F.desc("total_records"), "rule_id", "error_type")


def current_summary(spark: SparkSession, work_dir: str) -> DataFrame:
    """The issue summary over everything landed so far."""
    months = summary_by_month(spark, work_dir)
    latest = months.agg(F.max("landed_month")).first()[0]
    return months.filter(F.col("landed_month") == latest).drop("landed_month").orderBy(F.desc("total_records"), "rule_id", "error_type")
