import uuid

from pyspark.sql import functions as F

from dqaudit.operators import rules
from dqaudit.operators.production import clean_records
from dqaudit.operators.rules import exception_log, rule_features
from dqaudit.plans.audit import build_production_table
from dqaudit.operators.reports import validation_summary
from tests.helpers import raw_rows, record

RUN = "2025-01-01 00:00:00"


def flags_for(spark, scratch, rows):
    prod = build_production_table(raw_rows(spark, rows), f"{scratch}/{uuid.uuid4().hex}")
    log = exception_log(rule_features(prod), RUN)
    out = {}
    for r in log.join(prod.select("prod_id", "name"), "prod_id").collect():
        out.setdefault(r["name"], set()).add(r["rule_id"] if r["rule_id"] != "VR008" else f"VR008:{r['error_type']}")
    return out, prod, log


def single(spark, scratch, **changes):
    flags, _, _ = flags_for(spark, scratch, [record(**changes)])
    return flags.get(record(**changes)["name"], set())


def test_valid_row_passes(spark, scratch):
    assert single(spark, scratch) == set()


def test_lengths_and_embedded_dates(spark, scratch):
    assert single(spark, scratch, id_num="320119900425000") == {"VR003"}
    assert single(spark, scratch, employee_id="1990042520150300019") == {"VR004"}
    assert single(spark, scratch, id_num="ABCD19900425WXYZ") == set()
    assert single(spark, scratch, id_num="") == {"VR003", "VR005"}
    assert single(spark, scratch, dob="1990-04-26") == {"VR005", "VR006"}
    # Day-first reading of an ambiguous start date: 3 January.
    assert single(spark, scratch, start_date="03-01-2015") == {"VR007", "VR009"}


def test_start_age_bounds(spark, scratch):
    def ids(dob, start):
        return {"id_num": "3201" + dob.replace("-", "") + "0001",
                "employee_id": dob.replace("-", "") + start.replace("-", "")[:6] + "0001"}

    assert single(spark, scratch, dob="1997-03-02", **ids("1997-03-02", "2015-03-01")) == {"VR008:Start_Age_Under_18"}
    assert single(spark, scratch, dob="1997-03-01", **ids("1997-03-01", "2015-03-01")) == set()
    assert single(spark, scratch, dob="1969-03-02", **ids("1969-03-02", "2015-03-01")) == set()
    assert single(spark, scratch, dob="1969-03-01", **ids("1969-03-01", "2015-03-01")) == {"VR008:Start_Age_Over_45"}
    leap = ids("2000-02-29", "2018-02-28")
    assert single(spark, scratch, dob="2000-02-29", start_date="2018-02-28", **leap) == {
        "VR008:Start_Age_Under_18", "VR009"}


def test_pay_bands(spark, scratch):
    assert single(spark, scratch, thp=9000001) == set()
    assert single(spark, scratch, thp=10000000) == set()
    for thp in (8000000, 9000000, 10000001, 12000000):
        assert single(spark, scratch, thp=thp) == {"VR010"}
    assert single(spark, scratch, thp=7999999) == {"VR011"}
    assert single(spark, scratch, thp=12000001) == {"VR012"}
    assert single(spark, scratch, group_sal="") == {"VR010"}
    assert single(spark, scratch, group_sal=None) == set()
    assert single(spark, scratch, group_sal=None, thp=7999999) == {"VR011"}


def test_nulls_fail_only_required_fields(spark, scratch):
    assert single(spark, scratch, id_num=None, employee_id=None, dob=None, start_date=None, thp=None) == set()
    assert single(spark, scratch, email="") == {"VR014"}
    assert single(spark, scratch, branch_id="") == {"VR015"}
    assert single(spark, scratch, phone_number="") == {"VR016"}


def test_cross_record_rules(spark, scratch):
    a = record(name="A", email="same@example.org", id_num="3201199004250002", employee_id="199004252015030002")
    b = record(name="B", email="SAME@example.org", id_num="3201199004250003", employee_id="199004252015030003")
    c = record(name="C", email=None, id_num="3201199004250004", employee_id="199004252015030004")
    d = record(name="D", email=None, id_num="3201199004250005", employee_id="199004252015030005")
    e = record(name="E", email=" ", id_num="3201199004250006", employee_id="199004252015030006")
    f = record(name="F", email=" ", id_num="3201199004250007", employee_id="199004252015030007")
    flags, _, _ = flags_for(spark, scratch, [a, b, c, d, e, f])
    assert flags["A"] == {"VR013"} and flags["B"] == {"VR013"}
    assert flags["C"] == {"VR014"} and flags["D"] == {"VR014"}
    assert flags["E"] == {"VR013"} and flags["F"] == {"VR013"}


def test_copies_and_age_variants(spark, scratch):
    base = record()
    rows = [base, dict(base), dict(base), record(age=36), record(dob="25-04-1990")]
    flags, prod, log = flags_for(spark, scratch, rows)
    assert prod.count() == 3
    assert flags[base["name"]] == {"VR001", "VR002", "VR013"}
    raw = raw_rows(spark, rows)
    summary = {r["metric"]: r["value"] for r in validation_summary(raw, prod, log).collect()}
    assert summary["total_raw_rows"] == "5"
    assert summary["duplicate_rows_removed"] == "3"
    assert summary["total_clean_records"] == "3"
    assert summary["validation_pass_rate"] == "0.00%"


def test_log_is_unique_per_record_and_rule(spark, scratch):
    rows = [record(name=f"P{i}", email="shared@example.org", id_num=f"32011990042500{i:02d}") for i in range(12)]
    _, _, log = flags_for(spark, scratch, rows)
    assert log.groupBy("prod_id", "rule_id").count().filter("count > 1").count() == 0
    assert log.select(F.countDistinct("logged_at")).first()[0] == 1


def test_empty_input_summary(spark, scratch):
    raw = raw_rows(spark, [])
    prod = build_production_table(raw, scratch)
    log = exception_log(rule_features(prod), RUN)
    summary = {r["metric"]: r["value"] for r in validation_summary(raw, prod, log).collect()}
    assert summary == {
        "total_raw_rows": "0", "duplicate_rows_removed": "0", "total_clean_records": "0",
        "records_with_issues": "0", "records_passed_validation": "0", "total_issue_flags": "0",
        "validation_pass_rate": None,
    }


def test_shared_mailbox_on_a_third_of_records(spark, scratch):
    rows = [
        record(name=f"P{i}", id_num=f"3201199004{i:06d}", employee_id=f"19900425201503{i:04d}",
               email="HR.Shared@example.org" if i % 3 == 0 else f"p{i}@example.org")
        for i in range(600)
    ]
    rows += [record(name="Q", id_num="3201199004999999", employee_id="199004252015039999", email="hr.shared@EXAMPLE.org ")]
    prod = build_production_table(raw_rows(spark, rows).repartition(9), scratch)
    features = rule_features(prod)
    counts = {r["email"]: r["email_count"] for r in features.select("email", "email_count").distinct().collect()}
    assert counts["HR.Shared@example.org"] == 201
    # Cleaning trims the trailing space before counting, so this spelling joins the same class.
    assert counts["hr.shared@EXAMPLE.org"] == 201
    log = exception_log(features, RUN)
    assert log.filter(F.col("rule_id") == "VR013").count() == 201
    plan = log._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan


# What one failing record per rule leaves in the log, with the change that makes it fail.
EXPECTED_FLAGS = [
    ({"id_num": "32011990042500011"}, "VR003", "FORMAT_ERROR", "Invalid_ID_Length", "id_num", "HIGH"),
    ({"employee_id": "1990042520150300011"}, "VR004", "FORMAT_ERROR", "Invalid_Employee_ID_Length", "employee_id", "HIGH"),
    ({"id_num": "3201199104250001"}, "VR005", "CROSS_FIELD_MISMATCH", "DOB_Mismatch_in_ID", "id_num, dob", "HIGH"),
    ({"employee_id": "199104252015030001"}, "VR006", "CROSS_FIELD_MISMATCH", "DOB_Mismatch_in_Employee_ID", "employee_id, dob", "HIGH"),
    ({"employee_id": "199004252015040001"}, "VR007", "CROSS_FIELD_MISMATCH", "Start_Date_Mismatch_in_Employee_ID", "employee_id, start_date", "MEDIUM"),
    ({"start_date": "2007-03-01", "employee_id": "199004252007030001"}, "VR008", "BUSINESS_RULE_EXCEPTION", "Start_Age_Under_18", "start_date, dob", "HIGH"),
    ({"start_date": "2036-05-01", "employee_id": "199004252036050001"}, "VR008", "BUSINESS_RULE_EXCEPTION", "Start_Age_Over_45", "start_date, dob", "HIGH"),
    ({"start_date": "2015-03-02"}, "VR009", "BUSINESS_RULE_EXCEPTION", "Start_Date_Not_First_Day", "start_date, employee_id", "LOW"),
    ({"group_sal": "3"}, "VR010", "SALARY_VALIDATION", "Mismatched_Group_Salary_and_THP", "thp, group_sal", "MEDIUM"),
    ({"thp": 7999999}, "VR011", "SALARY_VALIDATION", "THP_Under", "thp, group_sal", "MEDIUM"),
    ({"thp": 12000001}, "VR012", "SALARY_VALIDATION", "THP_Over", "thp, group_sal", "MEDIUM"),
    ({"email": ""}, "VR014", "MISSING_DATA", "Missing_Email", "email", "LOW"),
    ({"branch_id": ""}, "VR015", "MISSING_DATA", "Missing_Branch_ID", "branch_id", "MEDIUM"),
    ({"phone_number": ""}, "VR016", "MISSING_DATA", "Missing_Phone_Number", "phone_number", "LOW"),
]


def test_each_row_rule_logs_exactly_its_own_entry(spark):
    people = [record(name=f"Person {i:02}", email=f"p{i}@example.org") | change for i, (change, *_) in enumerate(EXPECTED_FLAGS)]
    records = clean_records(raw_rows(spark, people)).withColumn("prod_id", F.substring("name", 8, 2).cast("long"))
    log = rules.exception_log(rules.with_row_features(records), "2025-01-01 00:00:00", rules.ROW_RULES)
    found = sorted(tuple(r)[:6] for r in log.collect())
    assert found == [(i, rule, category, error, field, severity) for i, (_, rule, category, error, field, severity) in enumerate(EXPECTED_FLAGS)]
