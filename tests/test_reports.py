import datetime as dt

from pyspark.sql import functions as F

from dqaudit.operators import reports
from dqaudit.operators.rules import RULES
from dqaudit.schema import LOG_COLUMNS

RUN = dt.datetime(2025, 1, 1)


def log_of(spark, flags):
    """A log from (prod_id, rule_id) pairs, with each rule's catalogue fields."""
    meta = {r.rule_id: r for r in RULES}
    rows = [
        (pid, rid, meta[rid].issue_category, meta[rid].error_type, meta[rid].affected_field, meta[rid].severity,
         meta[rid].recommended_action, RUN)
        for pid, rid in flags
    ]
    schema = ("prod_id bigint, rule_id string, issue_category string, error_type string, affected_field string, "
              "severity string, recommended_action string, logged_at timestamp")
    return spark.createDataFrame(rows, schema)


def test_balanced_sample_interleaves_rules(spark):
    rules = [r.rule_id for r in RULES][:13]
    log = log_of(spark, [(i * 100 + k, rid) for k, rid in enumerate(rules) for i in range(12)])
    sample = reports.balanced_sample(log).collect()
    assert len(sample) == 100
    per_rule = {}
    for r in sample:
        per_rule[r["rule_id"]] = per_rule.get(r["rule_id"], 0) + 1
    assert [per_rule[r] for r in rules] == [8] * 9 + [7] * 4
    assert [r["rule_id"] for r in sample[:13]] == rules
    assert list(sample[0].asDict()) == LOG_COLUMNS


def test_balanced_sample_with_few_rules(spark):
    log = log_of(spark, [(i, rid) for rid in ("VR001", "VR002", "VR003") for i in range(50)])
    sample = reports.balanced_sample(log)
    assert sample.count() == 30
    assert sample.groupBy("rule_id").count().filter(F.col("count") != 10).count() == 0


def test_severity_order_and_review_queue(spark):
    log = log_of(spark, [(1, "VR014"), (2, "VR001"), (2, "VR016"), (3, "VR001"), (3, "VR002"), (4, "VR015")])
    assert [r["severity"] for r in reports.issues_by_severity(log).collect()] == ["HIGH", "MEDIUM", "LOW"]
    queue = [r["prod_id"] for r in reports.review_queue(log, n=3).collect()]
    assert queue == [3, 2, 4]
    profile = {r["prod_id"]: (r["rule_ids"], r["flags"], r["worst_severity"]) for r in reports.record_issue_profile(log).collect()}
    assert profile[2] == (["VR001", "VR016"], 2, "HIGH")
    assert profile[4] == (["VR015"], 1, "MEDIUM")
    assert profile[1] == (["VR014"], 1, "LOW")


def test_percent_rounds_half_up(spark):
    df = spark.createDataFrame([(2, 3), (1, 8), (0, 0), (5, 5)], "p long, n long")
    got = [str(r[0]) if r[0] is not None else None for r in df.select(reports.percent(F.col("p"), F.col("n"))).collect()]
    assert got == ["66.67", "12.50", None, "100.00"]
