"""The exception log kept up while extracts land, with record numbers that last.

New records get the next numbers and never change afterwards, so flags are only ever
added: those of a batch's own records, and that of an earlier record whose identity
number, employee ID or email a batch repeats for the first time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dqaudit.functions.collation import plain_kinds, same_value
from dqaudit.operators.dedup import possible_equals
from dqaudit.operators.extracts import merge_extract, read_merged
from dqaudit.operators.rules import DUPLICATE_RULE_KEYS, ROW_RULES, RULES_BY_ID, as_timestamp, failures, with_row_features
from dqaudit.schema import LOG_COLUMNS
from dqaudit.sources.storage import shared_dir
from dqaudit.sources.versions import committed, write_committed
from dqaudit.streaming.extracts import read_landing


def _repeat_flags(new: DataFrame, earlier: DataFrame) -> DataFrame:
    """Duplicate flags that the new records bring, on themselves and on earlier records."""
    keys = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("value")) for k in DUPLICATE_RULE_KEYS.values()])
    mine = new.select("prod_id", F.inline(keys)).filter("value IS NOT NULL")
    others = possible_equals(earlier.select("prod_id", F.inline(keys)).filter("value IS NOT NULL"), mine)
    # Records are counted for each exact spelling first, so a shared mailbox is one row here.
    counts = (
        mine.withColumn("old", F.lit(None).cast("long"))
        .unionByName(others.withColumn("old", F.col("prod_id")))
        .groupBy("kind", "value")
        .agg(F.count("*").alias("n"), F.count("old").alias("n_old"), F.min("old").alias("old"))
    )
    shared_dir(new.sparkSession)
    counts = counts.checkpoint()
    same = Window.partitionBy(*same_value(DUPLICATE_RULE_KEYS.values(), plain_kinds(counts)))
    repeated = counts.select(
        "kind", "value", *[F.sum(c).over(same).alias(c) for c in ("n", "n_old")], F.min("old").over(same).alias("old")
    ).filter("n > 1 AND n > n_old")
    flagged = mine.join(repeated, ["kind", "value"]).select("prod_id", "kind")
    joined = repeated.filter("n_old = 1").select(F.col("old").alias("prod_id"), "kind").distinct()
    entry = F.coalesce(*[F.when(F.col("kind") == key, RULES_BY_ID[rule].entry()) for rule, key in DUPLICATE_RULE_KEYS.items()])
    return flagged.unionByName(joined).select("prod_id", entry.alias("e")).select("prod_id", "e.*")


def _add_batch(batch: DataFrame, batch_id: int, work_dir: str, run_time) -> None:
    spark = batch.sparkSession
    key, production, log = f"batch={batch_id:012d}", f"{work_dir}/production", f"{work_dir}/log"
    merge_extract(spark, batch.withColumn("extract_month", F.lit(key)), key, production)
    if key in committed(spark, log, latest=False):
        return
    records = read_merged(spark, production, "production")
    new, earlier = records.filter(F.col("extract_month") == key), records.filter(F.col("extract_month") < key)
    flags = with_row_features(new).select("prod_id", failures(ROW_RULES)).unionByName(_repeat_flags(new, earlier))
    write_committed(flags.withColumn("logged_at", as_timestamp(run_time)).select(*LOG_COLUMNS), log, key)


def maintain_exception_log(
    spark: SparkSession, landing_dir: str, work_dir: str, checkpoint_dir: str, run_time, files_per_batch: int | None = None
) -> DataFrame:
    """Take in everything that has landed since the last call; return the whole log.

    A replayed micro-batch that was committed before is not added again. Of copies, the
    record that landed first stays. The records are in ``work_dir/production``.
    """
    stream = read_landing(spark, landing_dir, files_per_batch).writeStream.option("checkpointLocation", checkpoint_dir)
    stream = stream.foreachBatch(lambda batch, batch_id: _add_batch(batch, batch_id, work_dir, run_time))
    stream.trigger(availableNow=True).start().awaitTermination()
    return spark.read.parquet(*sorted(committed(spark, f"{work_dir}/log", latest=False).values()))
