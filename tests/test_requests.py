"""Review cases, deadlines, follow-ups, published reports and staging, on rows made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dqaudit.operators import cases, reconcile, reports, requests
from dqaudit.operators.rules import exception_log, rule_features
from dqaudit.plans.audit import build_production_table
from dqaudit.schema import CORRECTION_DISPATCH_SCHEMA, CORRECTION_RESPONSE_SCHEMA, RULE_OWNER_SCHEMA, STAGING_SCHEMA
from dqaudit.sources.tables import stage_deliveries
from tests.helpers import production_rows, raw_rows, record

RUN = "2025-01-01 00:00:00"


def table(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def day(n, hour=0):
    return dt.datetime(2025, 1, n, hour)


def test_cases_follow_chains_and_ignore_blanks(spark):
    keys = [("a", "x"), ("A", "y"), ("b", "Y"), ("c", "z"), ("", " "), (None, " "), ("", None), ("é", "p"), ("e", "q")]
    prod = production_rows(spark, [dict(prod_id=i, id_num=a, employee_id=b) for i, (a, b) in enumerate(keys, 1)])
    found = sorted(map(tuple, cases.duplicate_review_cases(prod).collect()))
    assert found == [(1, 1, 3, 2, 2), (2, 1, 3, 2, 2), (3, 1, 3, 2, 2), (8, 8, 2, 1, 2), (9, 8, 2, 1, 2)]
    assert cases.duplicate_review_cases(prod.limit(0)).count() == 0


OWNERS = [dict(rule_id="VR001", responsible_owner=" Desk ", due_days=2), dict(rule_id="VR002", responsible_owner="Office", due_days=1)]


def test_deadlines(spark):
    ask = lambda n, rule, at, who="e": dict(request_id=n, employee_id=who, id_num="i", rule_id=rule, sent_at=at)
    reply = lambda rule, at, status="Corrected", who="e": dict(employee_id=who, id_num="i", rule_id=rule, responded_at=at, review_status=status)
    sent = [ask(1, " vr001", day(1)), ask(2, "VR001", day(4)), ask(3, "VR001", day(9)), ask(4, "VR002", day(1)), ask(4, "VR002", day(1)),
            ask(5, "VR009", day(1)), ask(6, "VR001", day(1), None), ask(7, "VR001", None)]
    replies = [reply("VR001", day(3)), reply("vr001 ", day(4), "pending"), reply("VR001", day(8), " REJECTED"), reply("VR002", day(2, 1)),
               reply("VR009", day(1)), reply("VR001", day(1), who=None)]
    found = requests.owner_response_deadlines(
        table(spark, CORRECTION_DISPATCH_SCHEMA, sent), table(spark, CORRECTION_RESPONSE_SCHEMA, replies), table(spark, RULE_OWNER_SCHEMA, OWNERS)
    )
    assert [tuple(r) for r in found.collect()] == [("Desk", 5, 1, 1, 0, 3), ("Office", 2, 0, 2, 0, 0), ("Unassigned", 1, 0, 0, 1, 0)]


def test_follow_ups_leave_out_confirmed_values(spark):
    prod = production_rows(spark, [dict(prod_id=i, id_num="i", employee_id=e) for i, e in ((1, "e"), (2, "e"), (3, "f"), (4, None))])
    flags = lambda rows: spark.createDataFrame(rows, "prod_id long, rule_id string")
    reply = lambda n, who, rule, at, status: dict(response_id=n, employee_id=who, id_num="i", rule_id=rule, responded_at=at, review_status=status)
    replies = [reply(1, "e", "vr001", day(1), "Confirmed"), reply(2, "e", "VR001", day(1), None), reply(3, "f", "VR001", day(2), " Confirmed "),
               reply(4, "f", "VR001", day(1), "Pending"), reply(5, None, "VR001", day(1), "Pending")]
    after = flags([(1, "VR001"), (2, "VR001"), (3, "VR001"), (4, "VR001"), (3, "VR003")])
    found = requests.follow_up_requests(prod, flags([(1, "VR001"), (4, "VR001")]), after, table(spark, CORRECTION_RESPONSE_SCHEMA, replies), table(spark, RULE_OWNER_SCHEMA, OWNERS))
    assert sorted(map(tuple, found.collect())) == [
        (1, "VR001", "Desk", 2, None, False), (2, "VR001", "Desk", 2, None, True), (3, "VR003", "Unassigned", 0, None, True), (4, "VR001", "Desk", 0, None, False),
    ]


def test_deliveries_of_differing_layouts(spark, scratch):
    rows = [record(), record(), record(name="N/A", age=None, branch_id=" 07", email="")]
    plain = raw_rows(spark, rows)
    turned = plain.select(*[F.coalesce(F.col(c).cast("string"), F.lit("N/A")).alias(c.upper()) if c in ("age", "thp") else F.col(c).alias(c.upper()) for c in reversed(plain.columns)])
    assert stage_deliveries(spark, [], f"{scratch}/nothing").schema == STAGING_SCHEMA
    staged = stage_deliveries(spark, [plain, turned.withColumn("EXTRA", F.lit(1))], f"{scratch}/staging")
    assert staged.dtypes == [(f.name, f.dataType.simpleString()) for f in STAGING_SCHEMA]
    assert sorted(map(repr, staged.collect())) == sorted(map(repr, plain.collect() * 2))


def test_every_control_notices_damage(spark, scratch):
    rows = [record(name=n, id_num=f"32011990042{i}0001", employee_id=f"19900425201503000{i}") for i, n in enumerate("ABCD")]
    rows[0]["id_num"], rows[1]["group_sal"] = "3201199104250001", "4"
    raw = raw_rows(spark, rows)
    prod = build_production_table(raw, scratch)
    log = exception_log(rule_features(prod), RUN)
    summary = reports.issue_summary(log)
    failed = lambda *run: {r.control: r.failed for r in reconcile.failed_controls(raw, *run).collect()}
    assert set(failed(prod, log, summary).values()) == {0} and len(failed(prod, log, summary)) == 8
    # Two records are lost, one code is spoilt, and the log keeps only flags of a lost record.
    lost = prod.filter("name <> 'D'").withColumn("gender", F.when(F.col("name") == "A", "x").otherwise("F"))
    stray = log.limit(1).withColumn("prod_id", F.lit(99).cast("long"))
    assert all(n > 0 for n in failed(lost, stray, summary).values())


def test_remediation_report(spark):
    flags = lambda ids: spark.createDataFrame([(i,) for i in ids], "prod_id long")
    three = flags([1, 2, 3])
    found = {r.metric: tuple(r)[1:] for r in reports.remediation_report(three, flags([1, 1, 2]), three, flags([])).collect()}
    assert found == {
        "total_clean_records": ("3", "3"), "records_with_issues": ("2", "0"), "records_passed_validation": ("1", "3"),
        "total_issue_flags": ("3", "0"), "validation_pass_rate": ("33.33%", "100.00%"),
    }
    none = {r.metric: r.final_value for r in reports.remediation_report(flags([]), flags([]), flags([]), flags([])).collect()}
    assert none["validation_pass_rate"] is None and none["total_clean_records"] == "0"
