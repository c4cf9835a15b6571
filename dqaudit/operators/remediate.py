"""Remediation: routing flags to owners, applying their answers and revalidating.

Answers come back one row per corrected cell. They are applied without ever
renumbering records: answers are matched to production on ``(employee_id, id_num)``,
converted to the target column's type, checked for conflicts per record and column,
folded into one row per corrected record and left-joined onto production by
``prod_id``. Every rejected answer is kept with its reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dqaudit.functions import cleaners
from dqaudit.operators.reports import percent
from dqaudit.operators.rules import BROADCAST_KEY_BYTES, exception_log, rule_features
from dqaudit.schema import DATE_COLUMNS, INTEGER_COLUMNS, PRODUCTION_COLUMNS, PROFILE_COLUMNS
from dqaudit.sources.storage import shared_dir

UNASSIGNED_OWNER = "Unassigned"

# Largest owner catalogue broadcast to every task; the catalogue holds one row per rule.
MAX_BROADCAST_OWNERS = 100_000

# Answer statuses, as written by the owners (compared trimmed and ignoring case).
REVIEW_STATUSES = ("Pending", "Confirmed", "Corrected", "Rejected")

# Reasons an answer is rejected, in the order they are tested.
REJECT_UNKNOWN_RECORD = "unknown record"
REJECT_UNKNOWN_FIELD = "unknown field"
REJECT_BAD_VALUE = "bad value"
REJECT_CONFLICT = "conflict"


def _status(c: str = "review_status") -> Column:
    return F.lower(F.trim(F.col(c)))


def owners(rule_owner: DataFrame) -> DataFrame:
    """``rule_id`` -> trimmed ``responsible_owner`` and ``due_days``."""
    return rule_owner.select("rule_id", F.trim("responsible_owner").alias("responsible_owner"), "due_days")


def with_owner(df: DataFrame, rule_owner: DataFrame, rule_column: Column | None = None) -> DataFrame:
    """``df`` plus ``responsible_owner`` of its rule (``Unassigned`` when the rule has none)
    and the ``due_days`` the owner has to answer.

    The owner table has one row per rule (a catalogue, not data-sized); it is
    broadcast once its row count is checked.
    """
    key = rule_column if rule_column is not None else F.col("rule_id")
    o = owners(rule_owner).withColumnRenamed("rule_id", "_owner_rule")
    if rule_owner.count() <= MAX_BROADCAST_OWNERS:
        o = F.broadcast(o)
    joined = df.drop("responsible_owner").withColumn("_rule_key", key).join(o, F.col("_rule_key") == F.col("_owner_rule"), "left")
    return joined.withColumn(
        "responsible_owner", F.coalesce(F.col("responsible_owner"), F.lit(UNASSIGNED_OWNER))
    ).drop("_rule_key", "_owner_rule")


def remediation_workload(log: DataFrame, rule_owner: DataFrame) -> DataFrame:
    """Flags per error type, field, severity and responsible team, largest first."""
    return (
        with_owner(log, rule_owner)
        .groupBy("error_type", "affected_field", "severity", "responsible_owner")
        .agg(F.count(F.lit(1)).alias("total_records"))
        .orderBy(F.desc("total_records"), "error_type", "affected_field", "responsible_owner")
    )


def _as_text(column: str) -> Column:
    c = F.col(column)
    if column in DATE_COLUMNS:
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def correction_request(prod: DataFrame, log: DataFrame, rule_owner: DataFrame) -> DataFrame:
    """One request line per flagged field, with the field's current value and blank
    reviewer columns (status ``Pending``)."""
    values = F.create_map(*[x for c in PROFILE_COLUMNS for x in (F.lit(c), _as_text(c))])
    current = prod.select("prod_id", values.alias("_values"))
    lines = log.select(
        "prod_id",
        "rule_id",
        "issue_category",
        "error_type",
        F.explode(F.split("affected_field", ",")).alias("_field"),
    ).withColumn("affected_field", F.trim("_field"))
    requests = lines.join(current, "prod_id", "left")
    return with_owner(requests, rule_owner).select(
        "prod_id",
        "rule_id",
        "issue_category",
        "error_type",
        "affected_field",
        F.element_at("_values", F.col("affected_field")).alias("current_value"),
        F.lit(None).cast("string").alias("corrected_value"),
        "responsible_owner",
        F.lit("Pending").alias("review_status"),
        F.lit(None).cast("string").alias("notes"),
    )


def _converted(field: Column, value: Column) -> Column:
    """``value`` converted for column ``field``, as canonical text (NULL when it does not convert)."""
    expr = None
    for c in PROFILE_COLUMNS:
        if c in INTEGER_COLUMNS:
            conv = value.try_cast("int").cast("string")
        elif c in DATE_COLUMNS:
            conv = F.date_format(cleaners.to_audit_date(value), "yyyy-MM-dd")
        elif c in cleaners.CLEANERS:
            conv = cleaners.CLEANERS[c](value)
        else:
            conv = value
        expr = F.when(field == c, conv) if expr is None else expr.when(field == c, conv)
    return expr


def _converts(field: Column, value: Column) -> Column:
    """Whether ``value`` converts for ``field``: integers and dates must parse; cleaned
    and free text always convert."""
    typed = [c for c in PROFILE_COLUMNS if c in INTEGER_COLUMNS or c in DATE_COLUMNS]
    fails = F.lit(False)
    for c in typed:
        test = value.try_cast("int").isNull() if c in INTEGER_COLUMNS else cleaners.to_audit_date(value).isNull()
        fails = F.when(field == c, test).otherwise(fails)
    return ~fails


def answer_candidates(prod: DataFrame, responses: DataFrame) -> DataFrame:
    """Applicable answers matched to their target records, converted, with ``reason``
    set for those rejected whatever else is answered (unknown record or field, bad
    value). One row per answer and target record.

    Production is first reduced to the records that are answered at all. Their keys are
    broadcast when measured small, so production itself is scanned but not shuffled."""
    applicable = responses.filter((_status() == "corrected") & F.col("corrected_value").isNotNull())
    record = ["employee_id", "id_num"]
    answered = applicable.select(*record).dropna().distinct()
    size = answered.agg(F.sum(F.octet_length("employee_id") + F.octet_length("id_num") + 48)).first()[0] or 0
    if size <= BROADCAST_KEY_BYTES:
        answered = F.broadcast(answered)
    targets = prod.select("prod_id", *record).join(answered, record, "left_semi").select(
        "prod_id", F.col("employee_id").alias("_t_emp"), F.col("id_num").alias("_t_id")
    )
    matched = applicable.join(
        targets,
        (applicable["employee_id"] == targets["_t_emp"]) & (applicable["id_num"] == targets["_t_id"]),
        "left",
    ).drop("_t_emp", "_t_id")
    field = F.col("affected_field")
    known_field = field.isin(*PROFILE_COLUMNS)
    return matched.withColumn(
        "reason",
        F.when(F.col("prod_id").isNull(), F.lit(REJECT_UNKNOWN_RECORD))
        .when(~known_field, F.lit(REJECT_UNKNOWN_FIELD))
        .when(~_converts(field, F.col("corrected_value")), F.lit(REJECT_BAD_VALUE)),
    ).withColumn("value", _converted(field, F.col("corrected_value")))


def distinct_values(value: Column) -> Column:
    """Number of distinct converted values (NULL counted as a value) in a group."""
    return F.count_distinct(F.coalesce(F.concat(F.lit("v:"), value), F.lit("null")))


def judge_answers(prod: DataFrame, responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split applicable answers into accepted cells and rejected answers.

    Returns ``(accepted, rejected)``: ``accepted`` has one row per ``(prod_id, field)``
    with the converted value as text; ``rejected`` is the answer rows with ``reason``.
    The matched answers are stored once, as both results read them.
    """
    shared_dir(prod.sparkSession)
    judged = answer_candidates(prod, responses).checkpoint()
    candidates = judged.filter(F.col("reason").isNull())
    # A record and column answered with different converted values: every such answer is rejected.
    spread = candidates.groupBy("prod_id", "affected_field").agg(distinct_values(F.col("value")).alias("_values"))
    candidates = candidates.join(spread, ["prod_id", "affected_field"]).withColumn(
        "reason", F.when(F.col("_values") > 1, F.lit(REJECT_CONFLICT))
    )
    accepted = (
        candidates.filter(F.col("reason").isNull())
        .groupBy("prod_id", "affected_field")
        .agg(F.first("value").alias("value"))
    )
    response_columns = responses.columns
    rejected_judged = judged.filter(F.col("reason").isNotNull()).select(*response_columns, "prod_id", "reason")
    rejected_conflict = candidates.filter(F.col("reason").isNotNull()).select(*response_columns, "prod_id", "reason")
    rejected = rejected_judged.unionByName(rejected_conflict)
    return accepted, rejected


def _typed(column: str, text: Column) -> Column:
    if column in INTEGER_COLUMNS:
        return text.cast("int")
    if column in DATE_COLUMNS:
        return F.to_date(text, "yyyy-MM-dd")
    return text


def corrected_cells(accepted: DataFrame, by: list[str]) -> DataFrame:
    """Accepted cells folded to one row per ``by`` key: ``_has_<col>`` and ``_new_<col>``."""
    return accepted.groupBy(*by).agg(
        *[F.max(F.when(F.col("affected_field") == c, F.lit(True))).alias(f"_has_{c}") for c in PROFILE_COLUMNS],
        *[F.max(F.when(F.col("affected_field") == c, F.col("value"))).alias(f"_new_{c}") for c in PROFILE_COLUMNS],
    )


def replaced_columns() -> list[Column]:
    """Each profile column with its corrected cell, when there is one."""
    return [
        F.when(F.col(f"_has_{c}"), _typed(c, F.col(f"_new_{c}"))).otherwise(F.col(c)).alias(c)
        for c in PROFILE_COLUMNS
    ]


def apply_accepted(prod: DataFrame, accepted: DataFrame) -> DataFrame:
    """Production with accepted cells replaced; ``prod_id`` and other cells unchanged."""
    joined = prod.join(corrected_cells(accepted, ["prod_id"]), "prod_id", "left")
    return joined.select("prod_id", *replaced_columns())


def apply_corrections(prod: DataFrame, responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(corrected production, rejected answers)``."""
    accepted, rejected = judge_answers(prod, responses)
    return apply_accepted(prod, accepted), rejected


def revalidate(corrected: DataFrame, run_time) -> DataFrame:
    """All sixteen rules again over the whole corrected table: fixing one member of
    a duplicate pair also clears its partner."""
    return exception_log(rule_features(corrected), run_time)


def compare_runs(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per rule: flags resolved, persisting and introduced between two logs."""
    a = before.select("prod_id", "rule_id").distinct().withColumn("_before", F.lit(True))
    b = after.select("prod_id", "rule_id").distinct().withColumn("_after", F.lit(True))
    both = a.join(b, ["prod_id", "rule_id"], "full")
    return (
        both.groupBy("rule_id")
        .agg(
            F.count_if(F.col("_before") & F.col("_after").isNull()).alias("resolved"),
            F.count_if(F.col("_before") & F.col("_after")).alias("persisting"),
            F.count_if(F.col("_before").isNull() & F.col("_after")).alias("introduced"),
        )
        .orderBy("rule_id")
    )


def pass_rate(records: DataFrame, log: DataFrame) -> DataFrame:
    """One row: ``records``, ``flagged`` and ``pass_rate`` (percent, two decimals)."""
    flagged = log.select("prod_id").distinct().withColumn("_f", F.lit(True))
    return (
        records.select("prod_id")
        .join(flagged, "prod_id", "left")
        .agg(F.count(F.lit(1)).alias("records"), F.count_if(F.col("_f").isNotNull()).alias("flagged"))
        .withColumn("pass_rate", percent(F.col("records") - F.col("flagged"), F.col("records")))
    )


def quality_gate(corrected: DataFrame, log: DataFrame, threshold: str = "99.00") -> DataFrame:
    """The pass rate after remediation against a target; NULL rate fails."""
    t = F.lit(threshold).cast("decimal(5,2)")
    return pass_rate(corrected, log).select(
        "pass_rate",
        t.alias("threshold"),
        F.coalesce(F.col("pass_rate") >= t, F.lit(False)).alias("ok"),
    )


def validated_dataset(corrected: DataFrame, log: DataFrame) -> DataFrame:
    """Corrected records that fail no rule."""
    return corrected.join(log.select("prod_id").distinct(), "prod_id", "left_anti").select(*PRODUCTION_COLUMNS)


def owner_backlog(log: DataFrame, responses: DataFrame, rule_owner: DataFrame) -> DataFrame:
    """Per team: flags it owns and how its answers stand."""
    flags = (
        with_owner(log, rule_owner)
        .groupBy("responsible_owner")
        .agg(F.count(F.lit(1)).alias("flags"))
    )
    status = _status()
    answers = (
        with_owner(responses, rule_owner, F.upper(F.trim(F.col("rule_id"))))
        .groupBy("responsible_owner")
        .agg(
            F.count_if(status == "corrected").alias("corrected"),
            F.count_if(status == "confirmed").alias("confirmed"),
            F.count_if(status == "rejected").alias("rejected"),
            F.count_if(status == "pending").alias("pending"),
            F.count_if(
                status.isNull() | ~status.isin("corrected", "confirmed", "rejected", "pending")
            ).alias("other_status"),
        )
    )
    counts = ["flags", "corrected", "confirmed", "rejected", "pending", "other_status"]
    return (
        flags.join(answers, "responsible_owner", "full")
        .select("responsible_owner", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])
        .orderBy("responsible_owner")
    )
