"""Correction requests whose deadline passes without an answer, while both keep landing.

Requests land in one folder and answers in another, each in the order of their times; one may
run ahead of the other. Time is what the rows say: it has come as far as the latest request
or answer seen. A request is overdue once that is past its deadline, and the answer it gets
later is added to it. If an answer given in time lands after that, the request is no longer
overdue.

Each micro-batch starts from what the last one left and stores what the next one needs:

* the requests without an answer so far, and those that were answered late just now;
* the answers that a request still to come can have, which are those since the last request;
* how far time has come.

So the history of settled requests isn't read again. A batch is committed under its id and
changes nothing when it is replayed after a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqaudit.operators.requests import RECORD_AND_RULE, first_answers, requests_with_deadline, settling_answers
from dqaudit.schema import CORRECTION_DISPATCH_SCHEMA, CORRECTION_RESPONSE_SCHEMA
from dqaudit.sources.storage import store
from dqaudit.sources.versions import commit, committed, new_attempt
from dqaudit.streaming.extracts import read_landing

_RESULT = ["request_id", "responsible_owner", "deadline", "answered_at"]


def _waiting(spark: SparkSession, run: str) -> DataFrame:
    """The requests that ``run`` left without an answer."""
    return spark.read.parquet(f"{run}/requests").filter("answered_at IS NULL")


def _add_batch(batch: DataFrame, batch_id: int, rule_owner: DataFrame, work_dir: str) -> None:
    spark = batch.sparkSession
    key = f"batch={batch_id:012d}"
    done = committed(spark, work_dir, latest=False)
    if key in done:
        return
    run, last = new_attempt(work_dir, key), done[max(done)] if done else None
    requests = requests_with_deadline(batch.filter("sent_at IS NOT NULL").drop("responded_at", "review_status"), rule_owner)
    requests = requests.filter("deadline IS NOT NULL").withColumn("answered_at", F.lit(None).cast("timestamp"))
    answers = settling_answers(batch.filter("responded_at IS NOT NULL"))
    clock = batch.select(F.unix_micros("sent_at").alias("sent"), F.unix_micros(F.greatest("sent_at", "responded_at")).alias("now"))
    if last:
        requests = requests.unionByName(_waiting(spark, last))
        answers = answers.unionByName(spark.read.parquet(f"{last}/answers"))
        clock = clock.unionByName(spark.read.parquet(f"{last}/clock"))
    sent = store(clock.agg(F.max("sent").alias("sent"), F.max("now").alias("now")).coalesce(1), f"{run}/clock").first()["sent"]
    still_useful = F.lit(sent).isNull() | (F.unix_micros("at") >= F.lit(sent))
    store(answers.filter(still_useful), f"{run}/answers")

    # A request that names no record or rule never has an answer.
    asked = requests.dropna(subset=RECORD_AND_RULE).groupBy(*RECORD_AND_RULE, F.col("sent_at").alias("at")).agg(F.count("*").alias("n"))
    found = first_answers(asked, answers).filter("answer IS NOT NULL").withColumnRenamed("at", "sent_at").drop("n")
    judged = requests.join(found, [*RECORD_AND_RULE, "sent_at"], "left").withColumn("answered_at", F.col("answer")).drop("answer")
    judged = store(judged.filter("answered_at IS NULL OR answered_at > deadline"), f"{run}/requests")
    # On their own, since these are read again from every batch.
    store(judged.filter("answered_at IS NOT NULL"), f"{run}/late")
    commit(spark, work_dir, key, run)


def follow_requests(
    spark: SparkSession, requests_dir: str, answers_dir: str, rule_owner: DataFrame, work_dir: str, checkpoint_dir: str, files_per_batch: int | None = None
) -> None:
    """Take in the requests and answers that have landed since the last call."""
    sent = read_landing(spark, requests_dir, files_per_batch, CORRECTION_DISPATCH_SCHEMA)
    answered = read_landing(spark, answers_dir, files_per_batch, CORRECTION_RESPONSE_SCHEMA)
    answered = answered.select("employee_id", "id_num", "rule_id", "responded_at", "review_status")
    stream = sent.unionByName(answered, allowMissingColumns=True).writeStream.option("checkpointLocation", checkpoint_dir)
    stream = stream.foreachBatch(lambda batch, batch_id: _add_batch(batch, batch_id, rule_owner, work_dir))
    stream.trigger(availableNow=True).start().awaitTermination()


def overdue_requests(spark: SparkSession, work_dir: str) -> DataFrame:
    """The requests that had no answer by their deadline, as of everything taken in so far.

    ``answered_at`` is NULL while there is no answer. A request whose rule nobody owns has no
    deadline; one that was registered twice with the same content appears once.
    """
    done = committed(spark, work_dir, latest=False)
    if not done:
        return spark.createDataFrame([], "request_id long, responsible_owner string, deadline timestamp, answered_at timestamp")
    last = done[max(done)]
    now = spark.read.parquet(f"{last}/clock").first()["now"]
    waiting = _waiting(spark, last).filter(F.unix_micros("deadline") < F.lit(now))
    return spark.read.parquet(*[f"{run}/late" for run in done.values()]).unionByName(waiting).distinct().select(*_RESULT)
