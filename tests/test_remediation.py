import datetime as dt

from pyspark.sql import functions as F

from dqaudit.operators import remediate
from dqaudit.operators.reconcile import reconcile_duplicates, reconcile_rules, verify_traceability
from dqaudit.operators.rules import exception_log, rule_features
from dqaudit.plans.audit import build_production_table
from dqaudit.schema import CORRECTION_RESPONSE_SCHEMA
from tests.helpers import raw_rows, record

RUN = "2025-01-01 00:00:00"
T = dt.datetime(2025, 2, 1, 10, 0, 0)


def answers(spark, rows):
    cols = [f.name for f in CORRECTION_RESPONSE_SCHEMA.fields]
    full = [dict(zip(cols, [None] * len(cols)), responded_at=T, **r) for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in full], CORRECTION_RESPONSE_SCHEMA)


def setup(spark, scratch):
    a = record(name="A", email="dup@example.org", id_num="3201199004250011", employee_id="199004252015030011")
    b = record(name="B", email="dup@example.org", id_num="3201199004250012", employee_id="199004252015030012")
    c = record(name="C", thp=7_999_999, id_num="3201199004250013", employee_id="199004252015030013")
    prod = build_production_table(raw_rows(spark, [a, b, c]), scratch)
    return prod, a, b, c


def test_apply_corrections_and_revalidate(spark, scratch):
    prod, a, b, c = setup(spark, scratch)
    resp = answers(spark, [
        dict(response_id=1, employee_id=a["employee_id"], id_num=a["id_num"], rule_id="VR013",
             affected_field="email", corrected_value=" new@example.org", review_status=" corrected "),
        dict(response_id=2, employee_id=c["employee_id"], id_num=c["id_num"], rule_id="VR011",
             affected_field="thp", corrected_value="8500000", review_status="Corrected"),
        dict(response_id=3, employee_id=c["employee_id"], id_num=c["id_num"], rule_id="VR011",
             affected_field="thp", corrected_value="8500000", review_status="Corrected"),
        dict(response_id=4, employee_id="nobody", id_num="nobody", rule_id="VR014",
             affected_field="email", corrected_value="x@example.org", review_status="Corrected"),
        dict(response_id=5, employee_id=b["employee_id"], id_num=b["id_num"], rule_id="VR015",
             affected_field="salary_grade", corrected_value="3", review_status="Corrected"),
        dict(response_id=6, employee_id=b["employee_id"], id_num=b["id_num"], rule_id="VR009",
             affected_field="start_date", corrected_value="31-02-2015", review_status="Corrected"),
        dict(response_id=7, employee_id=b["employee_id"], id_num=b["id_num"], rule_id="VR015",
             affected_field="branch_id", corrected_value="BR-09", review_status="Corrected"),
        dict(response_id=8, employee_id=b["employee_id"], id_num=b["id_num"], rule_id="VR015",
             affected_field="branch_id", corrected_value="10", review_status="Corrected"),
        dict(response_id=9, employee_id=b["employee_id"], id_num=b["id_num"], rule_id="VR013",
             affected_field="email", corrected_value="b2@example.org", review_status="Confirmed"),
        dict(response_id=10, employee_id=b["employee_id"], id_num=b["id_num"], rule_id="VR013",
             affected_field="email", corrected_value=None, review_status="Corrected"),
    ])
    corrected, rejected = remediate.apply_corrections(prod, resp)
    by_name = {r["name"]: r for r in corrected.collect()}
    assert by_name["A"]["email"] == "new@example.org"
    assert by_name["C"]["thp"] == 8_500_000
    assert by_name["B"]["email"] == "dup@example.org" and by_name["B"]["branch_id"] == "07"
    ids = {r["name"]: r["prod_id"] for r in prod.collect()}
    assert {n: r["prod_id"] for n, r in by_name.items()} == ids
    reasons = {r["response_id"]: r["reason"] for r in rejected.collect()}
    assert reasons == {4: "unknown record", 5: "unknown field", 6: "bad value", 7: "conflict", 8: "conflict"}

    before = exception_log(rule_features(prod), RUN)
    after = remediate.revalidate(corrected, RUN)
    cycle = {r["rule_id"]: (r["resolved"], r["persisting"], r["introduced"]) for r in remediate.compare_runs(before, after).collect()}
    # Fixing A's email clears B's duplicate flag too; C's pay moves from under-range to a band mismatch.
    assert cycle["VR013"] == (2, 0, 0)
    assert cycle["VR011"] == (1, 0, 0)
    assert cycle["VR010"] == (0, 0, 1)
    gate = remediate.quality_gate(corrected, after).first()
    assert str(gate["pass_rate"]) == "66.67" and gate["ok"] is False
    assert remediate.validated_dataset(corrected, after).count() == 2


def test_controls_pass_then_fail_when_tampered(spark, scratch):
    prod, *_ = setup(spark, scratch)
    log = exception_log(rule_features(prod), RUN)
    assert all(r["ok"] for r in reconcile_rules(prod, log).collect())
    assert all(r["ok"] for r in reconcile_duplicates(prod, log).collect())
    assert all(r["ok"] for r in verify_traceability(prod, log).collect())
    dropped = log.filter(F.col("rule_id") != "VR013")
    assert not all(r["ok"] for r in reconcile_duplicates(prod, dropped).collect())
    assert not all(r["ok"] for r in reconcile_rules(prod, dropped).collect())
    forged = log.unionByName(log.limit(1).withColumn("prod_id", F.lit(999)).withColumn("rule_id", F.lit("VR099")))
    checks = {r["check"]: r["ok"] for r in verify_traceability(prod, forged).collect()}
    assert checks["unknown_prod_id"] is False and checks["unknown_rule_id"] is False
