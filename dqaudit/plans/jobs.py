"""Audit jobs over a folder of delivered tables.

Each job takes a Spark session and ``data_dir``, the folder holding
``employee_profile.parquet`` (and, for remediation, ``correction_response.parquet``
and ``rule_owner.parquet``), runs one audit step over the whole tables and returns
its result as a DataFrame. Jobs that need the production table or the exception log
build and store them in a fresh run folder under the cluster's shared checkpoint
folder (``spark.checkpoint.dir``), so nothing depends on a machine-local path.

Logs written by these jobs are stamped with :data:`RUN_TIME`, so that two runs over
the same data give identical logs; :func:`dqaudit.plans.audit.run_audit` takes the
stamp as a parameter for scheduled runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dqaudit.operators import (
    approx,
    cases,
    checks,
    clean,
    dedup,
    dependencies,
    drift,
    extracts,
    flag_months,
    history,
    profile,
    reconcile,
    remediate,
    repairs,
    reports,
    requests,
    rounds,
    rules,
)
from dqaudit.operators.production import clean_records, production_order
from dqaudit.plans import audit
from dqaudit.schema import PRODUCTION_COLUMNS
from dqaudit.sources.storage import new_run_dir, shared_dir, store
from dqaudit.sources.tables import (
    CORRECTION_DISPATCH,
    CORRECTION_RESPONSE,
    EMPLOYEE_PROFILE,
    RULE_OWNER,
    export_csv,
    read_extracts,
    read_raw,
    read_table,
    table_path,
)
from dqaudit.sources.versions import publish, published

RUN_TIME = "2025-01-01 00:00:00"


# ---------------------------------------------------------------- shared steps


def _production(
    spark: SparkSession, data_dir: str, label: str, store_table: bool = False
) -> tuple[str, DataFrame, DataFrame]:
    """A fresh run folder, the raw rows and production. Jobs that read production
    several times ask for it stored; single-pass jobs read the numbered sorted rows."""
    run_dir = new_run_dir(spark, label)
    raw = read_raw(spark, data_dir)
    return run_dir, raw, audit.build_production_table(raw, run_dir, store_table)


def _prod(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    return _production(spark, data_dir, label)[2]


def _prod_and_log(spark: SparkSession, data_dir: str, label: str) -> tuple[DataFrame, DataFrame]:
    run_dir, _, prod = _production(spark, data_dir, label)
    return prod, audit.build_exception_log(prod, RUN_TIME, run_dir)


def _records(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    """Production records for jobs that never look at record numbers.

    The records are deduplicated, cleaned and stored once without the global range
    sort that gap-free ``prod_id`` needs; each is tagged with a unique (not consecutive)
    id that is stored with it, so every read in the job sees the same tags.
    """
    tagged = clean_records(read_raw(spark, data_dir)).withColumn("prod_id", F.monotonically_increasing_id())
    return store(tagged.select(*PRODUCTION_COLUMNS), f"{new_run_dir(spark, label)}/records")


def _unnumbered(spark: SparkSession, data_dir: str, label: str) -> tuple[DataFrame, DataFrame]:
    """:func:`_records` and their exception log, for jobs that only count records and
    flags (no flag depends on record numbers)."""
    records = _records(spark, data_dir, label)
    return records, rules.exception_log(rules.rule_features(records), RUN_TIME)


def _deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup.remove_duplicates(read_raw(spark, data_dir))


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CORRECTION_RESPONSE)


def _owners(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RULE_OWNER)


# ---------------------------------------------------------------- load and build


def load_raw_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw extract under the declared staging schema, stored as the staging table
    and read back: every value exactly as delivered, copies kept."""
    return store(read_raw(spark, data_dir), f"{new_run_dir(spark, 'staging')}/staging")


def mark_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row numbered within its group of copies, to expose repeated deliveries."""
    return dedup.mark_duplicates(read_raw(spark, data_dir))


def build_production_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate, standardize, type and number the raw records; store the production table."""
    return _production(spark, data_dir, "production", store_table=True)[2]


def build_exception_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sixteen rules over production in one pass; store one log row per record and failed rule."""
    return _prod_and_log(spark, data_dir, "exception-log")[1]


def rule_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every production record with the inputs the rules test: repeat counts, start age, day and pay band."""
    return rules.rule_features(_prod(spark, data_dir, "features"))


def audit_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole audit into a fresh output location; returns the validation summary."""
    return audit.run_audit_at(spark, table_path(data_dir, EMPLOYEE_PROFILE), new_run_dir(spark, "full-run"), RUN_TIME)


# ---------------------------------------------------------------- cleaning


def _value_cleaning(column: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return clean.value_cleaning(read_raw(spark, data_dir), column)

    job.__name__ = f"clean_{column}"
    job.__doc__ = f"Each distinct delivered ``{column}`` value beside its cleaned form."
    return job


clean_branch = _value_cleaning("branch_id")
clean_dob = _value_cleaning("dob")
clean_phone = _value_cleaning("phone_number")
clean_start_date = _value_cleaning("start_date")
clean_gender = _value_cleaning("gender")
clean_salary_group = _value_cleaning("group_sal")
clean_email = _value_cleaning("email")


def preview_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry run of the seven cleaners side by side for every deduplicated record."""
    return clean.preview_cleaning(_deduplicated(spark, data_dir))


def rejected_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned birth and start dates of the deduplicated records that are not a real
    day, with how many records carry each value (they become NULL in production)."""
    return clean.rejected_dates(clean.standardize(_deduplicated(spark, data_dir)))


# ---------------------------------------------------------------- profiling


def profile_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The surplus copies among raw rows identical in all profile columns."""
    return dedup.profile_duplicate_rows(read_raw(spark, data_dir))


def profile_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows and exact distinct identity numbers and employee IDs."""
    return profile.profile_key_counts(read_raw(spark, data_dir))


def profile_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing (NULL or blank) values per profile column of the raw table."""
    return profile.profile_missing(read_raw(spark, data_dir))


def profile_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest and largest raw birth date and start date (as text) and pay."""
    return profile.profile_ranges(read_raw(spark, data_dir))


def profile_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw spellings of the branch, gender and pay-group codes."""
    return profile.profile_distinct_values(read_raw(spark, data_dir))


def profile_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated records per raw gender spelling, most frequent first."""
    return profile.profile_value_counts(_deduplicated(spark, data_dir))


def profile_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identity numbers and employee IDs carried by more than one deduplicated record."""
    return profile.profile_duplicate_keys(_deduplicated(spark, data_dir))


def profile_bad_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names containing anything other than ASCII letters and spaces."""
    return profile.profile_bad_characters(_deduplicated(spark, data_dir))


def profile_blank_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phone numbers that are exactly the empty string before cleaning."""
    return profile.profile_blank_values(_deduplicated(spark, data_dir))


def profile_value_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned phone number with its byte length."""
    return profile.profile_value_lengths(_deduplicated(spark, data_dir))


def profile_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take-home pay outside the 8 to 12 million policy range."""
    return profile.profile_out_of_range(_deduplicated(spark, data_dir))


def profile_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of production records."""
    return profile.profile_row_count(clean_records(read_raw(spark, data_dir)))


def value_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The layouts in which each raw text column is written, rare ones last."""
    return profile.value_formats(read_raw(spark, data_dir))


def column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which production columns determine others, with their exceptions."""
    return dependencies.column_dependencies(_records(spark, data_dir, "dependencies"))


def extract_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each monthly extract's pay and dates moved from those of the months before."""
    shared_dir(spark)
    return drift.extract_drift(read_extracts(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The first ``n`` production records in ``prod_id`` order (a top-n report)."""
    first = clean_records(read_raw(spark, data_dir)).orderBy(*production_order()).limit(n)
    # n rows at most, so one task can number them.
    numbered = first.withColumn("prod_id", F.row_number().over(Window.orderBy(*production_order())).cast("long"))
    return numbered.select(*PRODUCTION_COLUMNS).orderBy("prod_id")


def monthly_extract_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per monthly extract: rows, surplus copies, late arrivals and missing contact fields."""
    return extracts.monthly_extract_quality(read_extracts(spark, data_dir))


def approx_profile_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and sketch estimates of distinct identity numbers, employee IDs and emails."""
    return approx.approx_profile_key_counts(read_raw(spark, data_dir))


def approx_pay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate take-home pay quantiles of production, to review the pay bands."""
    return approx.approx_pay_quantiles(clean_records(read_raw(spark, data_dir)))


def approx_top_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Email addresses held by at least 1% of the records (shared mailboxes), with counts."""
    return approx.approx_top_emails(_records(spark, data_dir, "top-emails"))


# ---------------------------------------------------------------- checks


def _check(fn, numbered: bool = False):
    """A check over production, or over the unnumbered records if it doesn't return ``prod_id``."""

    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        if numbered:
            return fn(_prod(spark, data_dir, fn.__name__.replace("_", "-")))
        return fn(clean_records(read_raw(spark, data_dir)))

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


check_id_length = _check(checks.check_id_length)
check_dob_in_id = _check(checks.check_dob_in_id)
check_employee_id_length = _check(checks.check_employee_id_length)
check_dob_in_employee_id = _check(checks.check_dob_in_employee_id)
check_start_in_employee_id = _check(checks.check_start_in_employee_id)
check_start_age = _check(checks.check_start_age, numbered=True)
check_start_day = _check(checks.check_start_day, numbered=True)
check_salary_band = _check(checks.check_salary_band)
check_phone_length = _check(checks.check_phone_length)


# ---------------------------------------------------------------- single rules


def _rule(rule_id: str, name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        prod = _prod(spark, data_dir, name.replace("_", "-"))
        return rules.rule_log(rules.features_of(prod, rule_id), rule_id, RUN_TIME)

    job.__name__ = name
    job.__doc__ = f"The log rows of rule {rule_id} ({rules.RULES_BY_ID[rule_id].error_type})."
    return job


rule_duplicate_id = _rule("VR001", "rule_duplicate_id")
rule_duplicate_employee_id = _rule("VR002", "rule_duplicate_employee_id")
rule_id_length = _rule("VR003", "rule_id_length")
rule_employee_id_length = _rule("VR004", "rule_employee_id_length")
rule_dob_in_id = _rule("VR005", "rule_dob_in_id")
rule_dob_in_employee_id = _rule("VR006", "rule_dob_in_employee_id")
rule_start_in_employee_id = _rule("VR007", "rule_start_in_employee_id")
rule_start_age = _rule("VR008", "rule_start_age")
rule_start_day = _rule("VR009", "rule_start_day")
rule_salary_group = _rule("VR010", "rule_salary_group")
rule_pay_under = _rule("VR011", "rule_pay_under")
rule_pay_over = _rule("VR012", "rule_pay_over")
rule_duplicate_email = _rule("VR013", "rule_duplicate_email")
rule_missing_email = _rule("VR014", "rule_missing_email")
rule_missing_branch = _rule("VR015", "rule_missing_branch")
rule_missing_phone = _rule("VR016", "rule_missing_phone")


# ---------------------------------------------------------------- reports


def issue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flags per rule and error type, most common first."""
    return reports.issue_summary(_unnumbered(spark, data_dir, "issue-summary")[1])


def balanced_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A review sample of at most 100 flags, balanced across rules."""
    return reports.balanced_sample(_prod_and_log(spark, data_dir, "sample")[1])


def issues_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flags per severity, HIGH first."""
    return reports.issues_by_severity(_unnumbered(spark, data_dir, "severity")[1])


def issues_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flags per issue category, most common first."""
    return reports.issues_by_category(_unnumbered(spark, data_dir, "category")[1])


def passed_vs_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production records split into passed and requiring review."""
    return reports.passed_vs_review(*_unnumbered(spark, data_dir, "passed-vs-review"))


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagged records to review first, most severe flags first."""
    return reports.review_queue(_prod_and_log(spark, data_dir, "review-queue")[1])


def record_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every production record labelled PASSED or REVIEW."""
    return reports.record_status(*_prod_and_log(spark, data_dir, "record-status"))


def audit_proof_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A random sample of flagged and passed records, weighted to estimate the table's error rate."""
    return reports.audit_proof_sample(*_prod_and_log(spark, data_dir, "proof-sample"))


def record_issue_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per flagged record: failed rules, flag count and worst severity."""
    return reports.record_issue_profile(_prod_and_log(spark, data_dir, "issue-profile")[1])


def duplicate_email_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Email addresses shared by several records, with cluster size and extent."""
    return reports.duplicate_email_clusters(_prod(spark, data_dir, "email-clusters"))


def branch_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per branch: records, flagged records and pass rate, worst first."""
    return reports.branch_quality_scorecard(*_unnumbered(spark, data_dir, "branch-scorecard"))


# ---------------------------------------------------------------- reconciliation


def reconcile_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proof that production holds the raw rows minus the removed copies."""
    _, raw, prod = _production(spark, data_dir, "reconcile-counts")
    return reconcile.reconcile_row_counts(raw, prod)


def reconcile_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proof that every repeated identity number, employee ID and email is logged."""
    return reconcile.reconcile_duplicates(*_prod_and_log(spark, data_dir, "reconcile-duplicates"))


def verify_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proof that standardized columns hold only expected values or NULL."""
    return reconcile.verify_cleaning(clean_records(read_raw(spark, data_dir)))


def reconcile_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proof, rule by rule, that the log flags exactly the records each rule selects."""
    return reconcile.reconcile_rules(*_prod_and_log(spark, data_dir, "reconcile-rules"))


def verify_cross_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both sides of every birth-date mismatch in identity numbers, and whether it was logged."""
    return reconcile.verify_cross_field(*_prod_and_log(spark, data_dir, "verify-cross-field"))


def verify_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pay-band disagreement and whether a salary flag covers it."""
    return reconcile.verify_salary(*_prod_and_log(spark, data_dir, "verify-salary"))


def verify_traceability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proof that every log row traces to a production record and a catalogued rule."""
    return reconcile.verify_traceability(*_prod_and_log(spark, data_dir, "verify-traceability"))


def reconcile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proof that a stored issue summary agrees with a fresh count of the log."""
    run_dir, _, prod = _production(spark, data_dir, "reconcile-summary")
    log = audit.build_exception_log(prod, RUN_TIME, run_dir)
    stored = store(reports.issue_summary(log), f"{run_dir}/issue_summary")
    return reconcile.reconcile_summary(log, stored)


# ---------------------------------------------------------------- remediation


def remediation_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flags grouped by error type, field, severity and responsible team."""
    log = _unnumbered(spark, data_dir, "workload")[1]
    return remediate.remediation_workload(log, _owners(spark, data_dir))


def correction_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correction requests, also exported as CSV per responsible team."""
    run_dir, _, prod = _production(spark, data_dir, "correction-request", store_table=True)
    log = audit.build_exception_log(prod, RUN_TIME, run_dir)
    requests = store(
        remediate.correction_request(prod, log, _owners(spark, data_dir)), f"{run_dir}/correction_requests"
    )
    export_csv(requests, f"{run_dir}/correction_requests_by_owner", partition_by=["responsible_owner"])
    return requests


def smallest_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per record with contradictory or invalid fields: the fewest fields that must be wrong."""
    return repairs.smallest_correction(_prod(spark, data_dir, "smallest-correction"))


def _remediation(spark: SparkSession, data_dir: str, label: str):
    run_dir, _, prod = _production(spark, data_dir, label, store_table=True)
    corrected, rejected, second = audit.remediation_run(prod, _responses(spark, data_dir), RUN_TIME, run_dir)
    return prod, corrected, rejected, second


def apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owners' corrections applied without renumbering; rejected answers stored with reasons."""
    run_dir, _, prod = _production(spark, data_dir, "apply-corrections", store_table=True)
    corrected, rejected = remediate.apply_corrections(prod, _responses(spark, data_dir))
    store(rejected, f"{run_dir}/rejected_answers")
    return store(corrected, f"{run_dir}/production_corrected")


def rejected_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owners' answers that cannot be applied, one row per answer and target record,
    with the reason: unknown record, unknown field, bad value or conflict."""
    prod = _prod(spark, data_dir, "rejected-answers")
    return remediate.judge_answers(prod, _responses(spark, data_dir))[1]


def revalidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sixteen rules again over the whole corrected production table."""
    return _remediation(spark, data_dir, "revalidate")[3]


def remediation_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rule: flags resolved, persisting and introduced by the corrections."""
    prod, _, _, second = _remediation(spark, data_dir, "remediation-cycle")
    return remediate.compare_runs(audit.build_exception_log(prod, RUN_TIME), second)


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pass rate after remediation against the 99.00% target."""
    _, corrected, _, second = _remediation(spark, data_dir, "quality-gate")
    return remediate.quality_gate(corrected, second)


def publish_validated_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrected records that fail no rule after revalidation; stored as the reporting dataset."""
    run_dir = new_run_dir(spark, "validated")
    raw = read_raw(spark, data_dir)
    prod = audit.build_production_table(raw, run_dir)
    corrected, _, second = audit.remediation_run(prod, _responses(spark, data_dir), RUN_TIME, run_dir)
    return store(remediate.validated_dataset(corrected, second), f"{run_dir}/validated_dataset")


def owner_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team: flags owned and how its answers stand."""
    log = _unnumbered(spark, data_dir, "owner-backlog")[1]
    return remediate.owner_backlog(log, _responses(spark, data_dir), _owners(spark, data_dir))


def correct_and_revalidate_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality after each month of answers, replaying the correct-and-revalidate loop."""
    return rounds.replay_rounds(_records(spark, data_dir, "rounds"), _responses(spark, data_dir))


def merge_monthly_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every monthly extract in month order into a fresh production store."""
    return extracts.merge_extracts(spark, read_extracts(spark, data_dir), new_run_dir(spark, "merged"))


def merge_extract_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every monthly extract, then deliver all of them a second time; the stored
    production table stays as it was."""
    store_dir, delivered = new_run_dir(spark, "merged-again"), read_extracts(spark, data_dir)
    extracts.merge_extracts(spark, delivered, store_dir)
    return extracts.merge_extracts(spark, delivered, store_dir)


def merge_redelivered_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge extracts in the order they landed: a month delivered again adds its late records
    and changes nothing else."""
    return extracts.merge_landed_months(spark, read_extracts(spark, data_dir), new_run_dir(spark, "redelivered"))


def records_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored history of every production record, corrections included: what it held from
    which month to which."""
    base = new_run_dir(spark, "history")
    extracts.merge_delivery(read_extracts(spark, data_dir), f"{base}/merged")
    merged = extracts.merged_records(spark, f"{base}/merged")
    return store(history.record_history(merged, _responses(spark, data_dir)), f"{base}/history")


def run_monthly_audits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every month on what had been delivered and corrected by then: from which month to
    which each flag stands.

    Publishes ``exception_log``, these flags, and ``validated``, the records without one, each
    with its months, so that storage doesn't grow with months in which nothing changes.
    """
    base, versions = new_run_dir(spark, "monthly-audits"), records_as_of(spark, data_dir)
    flags = store(flag_months.flag_months(versions), f"{base}/flags")
    publish(spark, base, {"exception_log": flags, "validated": flag_months.flawless_months(versions, flags)})
    return published(spark, base, "exception_log")


def duplicate_review_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that share identity numbers or employee IDs, gathered into cases for one reviewer each."""
    return cases.duplicate_review_cases(_production(spark, data_dir, "review-cases", store_table=True)[2])


def owner_response_deadlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team: correction requests answered on time, late or not at all."""
    dispatches = read_table(spark, data_dir, CORRECTION_DISPATCH)
    return requests.owner_response_deadlines(dispatches, _responses(spark, data_dir), _owners(spark, data_dir))


def follow_up_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flags that remain after remediation, with how their last answer stood."""
    prod, _, _, second = _remediation(spark, data_dir, "follow-up")
    first = audit.build_exception_log(prod, RUN_TIME)
    return requests.follow_up_requests(prod, first, second, _responses(spark, data_dir), _owners(spark, data_dir))


def publish_audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the first validation result beside the one after remediation.

    The report and each stage's issue summary get lasting names in the shared folder, where
    a later session finds them with ``published``; a rerun replaces all three together.
    """
    run_dir, _, prod = _production(spark, data_dir, "audit-report", store_table=True)
    log = audit.build_exception_log(prod, RUN_TIME, run_dir)
    corrected, _, second = audit.remediation_run(prod, _responses(spark, data_dir), RUN_TIME, run_dir)
    base = f"{shared_dir(spark)}/dqaudit-published"
    tables = {
        "audit_report": reports.remediation_report(prod, log, corrected, second),
        "initial_issue_summary": reports.issue_summary(log),
        "final_issue_summary": reports.issue_summary(second),
    }
    publish(spark, base, tables)
    return published(spark, base, "audit_report")
