import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from dqaudit.functions.collation import ci, compare_keys, plain_columns, plain_rank
from dqaudit.operators import dedup
from dqaudit.operators.dedup import mark_duplicates, profile_duplicate_rows, remove_duplicates, surplus_rows
from dqaudit.operators.numbering import number_rows
from dqaudit.operators.production import clean_records, production_order
from dqaudit.plans import jobs
from dqaudit.schema import PROFILE_COLUMNS
from dqaudit.sources.tables import read_raw
from tests.helpers import raw_rows, record


def test_mark_duplicates_matches_a_window(spark, tiny_dir):
    raw = read_raw(spark, tiny_dir)
    fast = mark_duplicates(raw)
    # Brute force: one window per group of copies, binary order inside the group.
    w = Window.partitionBy(*compare_keys(PROFILE_COLUMNS)).orderBy(*[F.col(c).asc_nulls_first() for c in PROFILE_COLUMNS])
    slow = raw.withColumn("row_num", F.row_number().over(w))
    assert sorted(map(tuple, fast.collect()), key=repr) == sorted(map(tuple, slow.collect()), key=repr)


def test_mark_duplicates_hot_group_spread_over_partitions(spark):
    # One group of copies holding most rows, read from many partitions.
    rows = [record()] * 300 + [record(name=f"Other {i}") for i in range(50)]
    raw = raw_rows(spark, rows).repartition(7).cache()
    marked = mark_duplicates(raw)
    nums = sorted(r[0] for r in marked.filter(F.col("name") == record()["name"]).select("row_num").collect())
    assert nums == list(range(1, 301))
    assert marked.filter(F.col("row_num") == 1).count() == 51
    assert profile_duplicate_rows(raw).count() == 299


def test_mark_duplicates_expands_many_copies_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(dedup, "COPIES_PER_BLOCK", 7)
    marked = mark_duplicates(raw_rows(spark, [record(name="ANA")] * 3 + [record(name="Ana")] * 40))
    assert sorted(r.row_num for r in marked.collect()) == list(range(1, 44))
    assert {r.row_num for r in marked.filter("name = 'ANA'").collect()} == {1, 2, 3}


def test_mark_duplicates_reads_the_table_for_counts_only(spark, tiny_dir):
    plan = mark_duplicates(read_raw(spark, tiny_dir))._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "SPARK_PARTITION_ID" not in plan


def test_record_tags_do_not_depend_on_how_files_are_split(spark, tiny_dir):
    records = jobs._records(spark, tiny_dir, "tags")
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    first = {tuple(r[1:]): r[0] for r in records.collect()}
    try:
        spark.conf.set(key, "20k")
        again = spark.read.parquet(*records.inputFiles()).select(*records.columns)
        assert {tuple(r[1:]): r[0] for r in again.collect()} == first
    finally:
        spark.conf.set(key, before)


def test_case_variants_are_copies_and_smallest_survives(spark):
    rows = [record(name="ana putri"), record(name="Ana Putri"), record(name="ÁNA PUTRI"), record(name="Ana  Putri")]
    raw = raw_rows(spark, rows)
    kept = sorted(r["name"] for r in remove_duplicates(raw).collect())
    assert kept == ["Ana  Putri", "Ana Putri"]
    assert surplus_rows(raw, PROFILE_COLUMNS).first()[0] == 2


def test_dedup_is_idempotent(spark, tiny_dir):
    once = remove_duplicates(read_raw(spark, tiny_dir))
    twice = remove_duplicates(once)
    assert once.count() == twice.count()
    assert once.exceptAll(twice).count() == 0


def test_number_rows_equals_global_row_number_whatever_the_partitioning(spark, tiny_dir, scratch):
    records = clean_records(read_raw(spark, tiny_dir))
    expected = {
        tuple(r[1:]): r[0]
        for r in records.select(F.row_number().over(Window.orderBy(*production_order())).alias("id"), *PROFILE_COLUMNS).collect()
    }
    for i, parts in enumerate((1, 5, 13)):
        numbered = number_rows(records.repartition(parts), production_order(), f"{scratch}/n{i}")
        got = {tuple(r[1:]): r[0] for r in numbered.select("prod_id", *PROFILE_COLUMNS).collect()}
        assert got == expected
        assert sorted(got.values()) == list(range(1, len(expected) + 1))


def test_numbering_plan_has_no_single_partition_exchange(spark, tiny_dir, scratch):
    records = clean_records(read_raw(spark, tiny_dir))
    numbered = number_rows(records, production_order(), f"{scratch}/plan")
    plan = numbered._jdf.queryExecution().executedPlan().toString()
    # The offsets, one row per partition, are the only thing ordered in one task.
    assert plan.count("Exchange SinglePartition") <= 1
    assert "PythonUDF" not in plan


def test_plain_values_sort_byte_by_byte_as_the_collation_sorts_them(spark):
    letters = random.Random(5)
    texts = [("".join(chr(letters.randrange(32, 127)) for _ in range(letters.randrange(5))),) for _ in range(3000)]
    df = spark.createDataFrame([*texts, ("ab",), ("AB",), ("a",), (None,)], "v string")
    assert plain_columns(df, ["v"]) == {"v"}
    by_collation = Window.orderBy(ci("v").asc_nulls_first())
    by_bytes = Window.orderBy(plain_rank("v").asc_nulls_first())
    ranked = df.select(F.rank().over(by_collation).alias("a"), F.rank().over(by_bytes).alias("b"))
    assert ranked.filter("a <> b").count() == 0


def test_copies_are_compared_by_collation_only_where_a_column_needs_it(spark):
    rows = [("A1", "Jose"), ("a1", "JOS\u00c9"), ("A1", "Jos"), ("a2", None), ("A2", None), (None, "Jose")]
    df = spark.createDataFrame(rows, "id_num string, name string")
    assert plain_columns(df, ["id_num", "name"]) == {"id_num"}
    kept = remove_duplicates(df, ["id_num", "name"])
    assert {tuple(r) for r in kept.collect()} == {("A1", "Jose"), ("A1", "Jos"), ("A2", None), (None, "Jose")}
    plain = remove_duplicates(df.select("id_num"), ["id_num"])
    assert "collate" not in plain._jdf.queryExecution().toString().lower()


def test_rows_without_a_copy_are_not_compared(spark, monkeypatch):
    rows = [(f"A{i}", "Jose") for i in range(50)] + [("a1", "JOS\u00c9"), ("A2", "Jos"), ("a3", None), ("A3", None)]
    df = spark.createDataFrame(rows, "id_num string, name string")
    compared = dedup.possible_repeats(df, compare_keys(df.columns, plain={"id_num"})[0])
    assert {r.id_num for r in compared.collect()} == {"A1", "a1", "A2", "A3", "a3"}
    kept = sorted(map(str, remove_duplicates(df, df.columns).collect()))
    assert len(kept) == 52
    # Too many hashes for a broadcast: all rows are compared.
    monkeypatch.setattr(dedup, "MAX_BROADCAST_HASHES", 1)
    assert sorted(map(str, remove_duplicates(df, df.columns).collect())) == kept
