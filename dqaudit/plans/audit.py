"""The audit from raw extract to stored production table and exception log.

    raw -> remove copies -> standardize -> type dates -> number -> 16 rules -> log

Copies are removed *before* standardizing, as delivered values decide what a copy
is. Production and the log are stored once per run, since every report reads them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqaudit.functions.collation import plain_columns
from dqaudit.operators import remediate, reports
from dqaudit.operators.numbering import number_rows
from dqaudit.operators.production import clean_records, leading_order, production_order
from dqaudit.operators.rules import exception_log, rule_features
from dqaudit.schema import EXTRACT_SCHEMA, PROFILE_COLUMNS
from dqaudit.sources.storage import store
from dqaudit.sources.tables import export_csv, load_raw_csv
from dqaudit.sources.versions import commit, committed, new_attempt


def build_production_table(raw: DataFrame, out_dir: str, store_table: bool = True) -> DataFrame:
    """Store the production table under ``out_dir/production`` and return it.

    ``prod_id`` numbers the records 1..N without gaps in :func:`production_order`.
    Once written it never changes: corrections and later extracts keep it.

    With ``store_table=False`` the result is read from the stored sorted records and
    their per-partition offsets (already materialized, so ids are fixed), which saves
    rewriting the table when a job only reads it.
    """
    plain = plain_columns(raw, PROFILE_COLUMNS)
    # Stored first, since sorting reads its input twice: for the range bounds and to deal it out.
    records = store(clean_records(raw, plain), f"{out_dir}/_records")
    numbered = number_rows(records, production_order(), f"{out_dir}/_production_sorted", leading=leading_order(plain))
    if not store_table:
        return numbered
    return store(numbered, f"{out_dir}/production")


def build_exception_log(prod: DataFrame, run_time, out_dir: str | None = None) -> DataFrame:
    """The exception log of ``prod``; stored under ``out_dir/exception_log`` when given."""
    log = exception_log(rule_features(prod), run_time)
    if out_dir is None:
        return log
    return store(log, f"{out_dir}/exception_log")


# Names under which a full run publishes its summaries.
SUMMARIES = ["validation_summary", "issue_summary"]

AUDIT_KEY = "audit"


def run_audit(spark: SparkSession, raw: DataFrame, output_dir: str, run_time) -> DataFrame:
    """The whole audit into the output location ``output_dir``; returns the validation summary.

    The run writes a new attempt folder under ``output_dir`` holding ``production``,
    ``exception_log``, ``validation_summary``, ``issue_summary`` and CSV exports of the
    validation summary, issue summary and a balanced exception sample (with header)
    under ``reports/``, then commits it: a rerun into the same location replaces the
    result whole (:func:`latest_audit` names the committed run) while earlier runs stay
    on disk as audit history. Both summaries are published under lasting names: a later
    session reads them with ``published(spark, output_dir, "issue_summary")``.
    """
    run = new_attempt(output_dir, AUDIT_KEY)
    prod = build_production_table(raw, run)
    log = build_exception_log(prod, run_time, run)
    summary = store(reports.validation_summary(raw, prod, log), f"{run}/validation_summary")
    issues = store(reports.issue_summary(log), f"{run}/issue_summary")
    export_csv(summary, f"{run}/reports/validation_summary", single_file=True)
    export_csv(issues.orderBy(F.desc("total_records"), "rule_id", "error_type"),
               f"{run}/reports/issue_count_by_error_type", single_file=True)
    export_csv(reports.balanced_sample(log), f"{run}/reports/exception_log_sample", single_file=True)
    commit(spark, output_dir, [AUDIT_KEY, *SUMMARIES], run)
    return summary


def latest_audit(spark: SparkSession, output_dir: str) -> str | None:
    """Folder of the last committed audit run in ``output_dir``."""
    return committed(spark, output_dir).get(AUDIT_KEY)


def run_audit_at(
    spark: SparkSession, input_path: str, output_dir: str, run_time=None, input_format: str = "parquet"
) -> DataFrame:
    """The whole audit from an input location (a Parquet table or a CSV extract with a
    header) into ``output_dir``. ``run_time`` defaults to now, in whole seconds."""
    if input_format == "csv":
        raw = load_raw_csv(spark, input_path)
    else:
        raw = spark.read.schema(EXTRACT_SCHEMA).parquet(input_path).select(*PROFILE_COLUMNS)
    if run_time is None:
        run_time = datetime.now().strftime("%Y-%m-%d %H:%M:%S")
    return run_audit(spark, raw, output_dir, run_time)


def remediation_run(
    prod: DataFrame, responses: DataFrame, run_time, output_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply answers and revalidate: stores and returns ``(corrected, rejected, second log)``.

    ``prod_id`` is never renumbered.
    """
    corrected, rejected = remediate.apply_corrections(prod, responses)
    rejected = store(rejected, f"{output_dir}/rejected_answers")
    corrected = store(corrected, f"{output_dir}/production_corrected")
    second = store(remediate.revalidate(corrected, run_time), f"{output_dir}/exception_log_revalidated")
    return corrected, rejected, second
