"""Correction requests after they were sent: deadlines kept, and flags to send again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dqaudit.operators.remediate import with_owner

RECORD_AND_RULE = ["employee_id", "id_num", "rule_id"]
#: Statuses that settle a request.
SETTLED = ("corrected", "confirmed", "rejected")


def _rule() -> Column:
    return F.upper(F.trim("rule_id")).alias("rule_id")


def _status() -> Column:
    return F.lower(F.trim("review_status"))


def settling_answers(responses: DataFrame) -> DataFrame:
    """The times (``at``) at which each record and rule got an answer that settles a request."""
    answers = responses.filter(_status().isin(*SETTLED))
    return answers.select("employee_id", "id_num", _rule(), F.col("responded_at").alias("at")).dropna().distinct()


def first_answers(requests: DataFrame, answers: DataFrame) -> DataFrame:
    """Requests, counted as ``n`` for each record, rule and time (``at``), with their first ``answer``.

    A request is answered by the first settling answer for its record and rule at or after
    the time it was sent. Distinct times of requests and answers meet in one window per
    record and rule, so they are never paired with each other. A request without a time it
    was sent has no answer.
    """
    times = requests.withColumn("answered", F.lit(None).cast("timestamp")).unionByName(
        answers.withColumns({"n": F.lit(0).cast("long"), "answered": F.col("at")})
    )
    onwards = Window.partitionBy(*RECORD_AND_RULE).orderBy("at").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    answer = F.when(F.col("at").isNotNull(), F.min("answered").over(onwards))
    return times.withColumn("answer", answer).filter("n > 0").drop("answered")


def requests_with_deadline(dispatches: DataFrame, rule_owner: DataFrame) -> DataFrame:
    """Every request with its owner and its ``deadline``, NULL if nobody owns its rule."""
    owned = with_owner(dispatches.withColumn("rule_id", _rule()), rule_owner)
    return owned.withColumn("deadline", F.col("sent_at") + F.make_dt_interval(F.col("due_days"))).drop("due_days")


def owner_response_deadlines(dispatches: DataFrame, responses: DataFrame, rule_owner: DataFrame) -> DataFrame:
    """Per team: requests answered on time, late, without a deadline or not at all."""
    requests = dispatches.select("employee_id", "id_num", _rule(), F.col("sent_at").alias("at")).groupBy(*RECORD_AND_RULE, "at").agg(F.count("*").alias("n"))
    sent = first_answers(requests, settling_answers(responses))
    due = F.col("at") + F.make_dt_interval(F.col("due_days"))
    outcome = (
        F.when(F.col("answer").isNull(), "unanswered")
        .when(F.col("due_days").isNull(), "no_deadline")
        .when(F.col("answer") <= due, "on_time")
        .otherwise("late")
    )
    judged = with_owner(sent, rule_owner).select("responsible_owner", "n", outcome.alias("outcome"))
    counts = [
        F.coalesce(F.sum(F.when(F.col("outcome") == o, F.col("n"))), F.lit(0)).alias(o)
        for o in ("on_time", "late", "no_deadline", "unanswered")
    ]
    return judged.groupBy("responsible_owner").agg(F.sum("n").alias("requests"), *counts).orderBy("responsible_owner")


def follow_up_requests(prod: DataFrame, before: DataFrame, after: DataFrame, responses: DataFrame, rule_owner: DataFrame) -> DataFrame:
    """The flags that remain after remediation and go back to their owners.

    ``prod`` holds the records before corrections, since answers name them as they were;
    ``before`` and ``after`` are the logs of the first validation and of the one after
    corrections. A flag whose last answer confirms the value is settled. Answers are
    counted per record and rule before they meet production.
    """
    last = F.max(F.struct("responded_at", "response_id", _status().alias("status")))
    answers = (
        responses.withColumn("rule_id", _rule())
        .dropna(subset=RECORD_AND_RULE)
        .groupBy(*RECORD_AND_RULE)
        .agg(F.count("*").alias("answers"), last.alias("last"))
    )
    answered = (
        prod.select("prod_id", "employee_id", "id_num")
        .join(answers, ["employee_id", "id_num"])
        .select("prod_id", "rule_id", "answers", F.col("last.status").alias("last_status"))
    )
    known = before.select("prod_id", "rule_id").distinct().withColumn("_known", F.lit(True))
    flags = (
        after.select("prod_id", "rule_id")
        .distinct()
        .join(answered, ["prod_id", "rule_id"], "left")
        .filter(~F.col("last_status").eqNullSafe("confirmed"))
        .join(known, ["prod_id", "rule_id"], "left")
    )
    return with_owner(flags, rule_owner).select(
        "prod_id",
        "rule_id",
        "responsible_owner",
        F.coalesce("answers", F.lit(0)).cast("long").alias("answers"),
        "last_status",
        F.col("_known").isNull().alias("introduced"),
    )
