import pytest

from dqaudit.operators import rules
from dqaudit.operators.rules import exception_log, rule_features
from dqaudit.plans import jobs
from dqaudit.plans.audit import build_production_table
from dqaudit.sources.tables import read_raw

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def executed_plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["mark_duplicates", "rule_features", "issue_summary", "record_status", "monthly_extract_quality",
     "preview_cleaning", "reconcile_rules", "duplicate_email_clusters"],
)
def test_jobs_stay_on_the_jvm(spark, tiny_dir, name):
    plan = executed_plan(getattr(jobs, name)(spark, tiny_dir))
    assert not any(node in plan for node in PYTHON_NODES)


def test_rules_run_in_one_stage_over_one_scan(spark, tiny_dir, scratch):
    prod = build_production_table(read_raw(spark, tiny_dir), scratch)
    log = exception_log(rule_features(prod), "2025-01-01 00:00:00")
    log.write.format("noop").mode("overwrite").save()
    plan = log._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 3
    assert "SortMergeJoin" not in plan
    assert plan.count("Generate") == 1


def test_scans_read_only_needed_columns(spark, tiny_dir):
    from dqaudit.operators.profile import profile_missing

    plan = profile_missing(read_raw(spark, tiny_dir))._jdf.queryExecution().executedPlan().toString()
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "last_update" not in read_schema and "employee_id" not in read_schema and "loaded_at" not in read_schema


def test_row_rules_count_no_repeats_and_checks_sort_nothing(spark, tiny_dir):
    prod = jobs._prod(spark, tiny_dir, "plan-test")
    plan = rules.rule_log(rules.features_of(prod, "VR016"), "VR016", jobs.RUN_TIME)._jdf.queryExecution().optimizedPlan().toString()
    assert "_repeats" not in plan
    for job in (jobs.check_phone_length, jobs.check_id_length, jobs.verify_cleaning):
        assert "Sort [" not in job(spark, tiny_dir)._jdf.queryExecution().optimizedPlan().toString()
