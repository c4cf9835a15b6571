from dqaudit.sources.tables import export_csv, load_raw_csv, read_raw
from dqaudit.sources.storage import store
from tests.helpers import raw_rows, record


def test_csv_round_trip_keeps_blanks_spaces_and_zeros(spark, scratch):
    rows = [
        record(branch_id="", phone_number="  ", email=" a@example.org ", name=None, group_sal="007"),
        record(branch_id=" 07 ", phone_number="0812", email="", gender=" f", thp=None),
    ]
    df = raw_rows(spark, rows)
    export_csv(df, f"{scratch}/out")
    back = load_raw_csv(spark, f"{scratch}/out")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_staging_store_round_trip(spark, tiny_dir, scratch):
    raw = read_raw(spark, tiny_dir)
    back = store(raw, f"{scratch}/staging")
    assert back.schema == raw.schema
    assert raw.exceptAll(back).count() == 0 and back.exceptAll(raw).count() == 0


def test_store_never_overwrites(spark, scratch):
    import pytest
    from pyspark.errors import AnalysisException

    df = spark.range(3)
    store(df, f"{scratch}/t")
    with pytest.raises(AnalysisException):
        store(df, f"{scratch}/t")


def test_rerun_into_same_location_replaces_result_and_keeps_history(spark, tiny_dir, scratch):
    from dqaudit.plans.audit import latest_audit, run_audit_at

    src = f"{tiny_dir}/employee_profile.parquet"
    first = {r["metric"]: r["value"] for r in run_audit_at(spark, src, f"{scratch}/audit", "2025-01-01 00:00:00").collect()}
    path1 = latest_audit(spark, f"{scratch}/audit")
    second = run_audit_at(spark, src, f"{scratch}/audit", "2025-02-01 00:00:00")
    path2 = latest_audit(spark, f"{scratch}/audit")
    assert path1 != path2
    assert {r["metric"]: r["value"] for r in second.collect()} == first
    log = spark.read.parquet(f"{path2}/exception_log")
    assert {str(r[0]) for r in log.select("logged_at").distinct().collect()} == {"2025-02-01 00:00:00"}
    assert spark.read.parquet(f"{path1}/exception_log").count() == log.count()
    header = spark.read.text(f"{path2}/reports/validation_summary").first()[0]
    assert header == "metric,value"
