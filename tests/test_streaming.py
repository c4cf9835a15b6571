import datetime as dt
import random

from pyspark.sql import functions as F

from dqaudit.functions.collation import ci
from dqaudit.operators import reports
from dqaudit.operators.production import clean_records
from dqaudit.operators.rules import exception_log, rule_features
from dqaudit.schema import CORRECTION_DISPATCH_SCHEMA, CORRECTION_RESPONSE_SCHEMA, EXTRACT_SCHEMA
from dqaudit.streaming import deadlines, summary
from dqaudit.streaming.extracts import load_extracts
from dqaudit.streaming.log import maintain_exception_log
from tests.helpers import VALID

RUN = "2025-01-01 00:00:00"


def extract_rows(spark, rows):
    cols = [f.name for f in EXTRACT_SCHEMA.fields]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], EXTRACT_SCHEMA)


def rows_for(month, n, late=False, start=0):
    landed = dt.datetime(int(month[:4]), int(month[5:]), 2) + (dt.timedelta(days=40) if late else dt.timedelta())
    return [
        dict(VALID, name=f"P{start + i}", id_num=f"32011990042{start + i:05d}", email=f"p{start + i}@example.org",
             extract_month=month, loaded_at=landed)
        for i in range(n)
    ]


def test_restart_resumes_without_loss_or_repeat(spark, scratch):
    landing, staging, ckpt = f"{scratch}/landing", f"{scratch}/staging", f"{scratch}/ckpt"
    first = rows_for("2024-01", 5) + rows_for("2024-01", 2)[:1]  # a repeated row in the first wave
    extract_rows(spark, first).write.mode("append").parquet(landing)
    assert load_extracts(spark, landing, staging, ckpt).count() == 6
    # A stop and restart: more files land, including a late row of the first month.
    second = rows_for("2024-02", 4, start=100) + rows_for("2024-01", 1, late=True, start=200)
    extract_rows(spark, second).write.mode("append").parquet(landing)
    out = load_extracts(spark, landing, staging, ckpt)
    assert out.count() == 11
    # Running again with nothing new changes nothing.
    assert load_extracts(spark, landing, staging, ckpt).count() == 11
    assert out.filter(F.col("name") == "P0").count() == 2


def summary_of(spark, rows):
    """The issue summary of rows taken in as one batch."""
    records = clean_records(extract_rows(spark, rows)).withColumn("prod_id", F.monotonically_increasing_id())
    return sorted(map(tuple, reports.issue_summary(exception_log(rule_features(records), RUN)).collect()))


def landed(rows, month):
    return [dict(r, extract_month=month, loaded_at=dt.datetime(int(month[:4]), int(month[5:]), 3)) for r in rows]


def deliveries():
    """Three months (made up): copies, another spelling of a record, and keys repeated later."""
    first = rows_for("2024-01", 3) + [dict(rows_for("2024-01", 1, start=50)[0], id_num="32011990042Ü0050", email=None)]
    second = landed(first[:2], "2024-02") + landed([dict(first[3], id_num="32011990042U0050")], "2024-02")
    second += landed([dict(VALID, name="Other", email="P0@EXAMPLE.ORG", employee_id="x")], "2024-02")
    third = landed([dict(VALID, name="Third", email="p0@example.org", employee_id="y", thp=None)], "2024-03")
    return [first, second, third]


def test_summary_after_each_month_equals_a_full_count(spark, scratch):
    waves = deliveries()
    # The first wave holds one month, the second two; the stream is stopped in between.
    for wave in (waves[0], waves[1] + waves[2]):
        extract_rows(spark, wave).write.mode("append").parquet(f"{scratch}/landing")
        summary.follow_extracts(spark, f"{scratch}/landing", f"{scratch}/work", f"{scratch}/ckpt")
    summary.follow_extracts(spark, f"{scratch}/landing", f"{scratch}/work", f"{scratch}/ckpt")
    found = {}
    for row in summary.summary_by_month(spark, f"{scratch}/work").collect():
        found.setdefault(row[0], []).append(tuple(row)[1:])
    want, so_far = {}, []
    for month, wave in zip(("2024-01", "2024-02", "2024-03"), waves):
        so_far += wave
        want[month] = summary_of(spark, so_far)
    assert {m: sorted(rows) for m, rows in found.items()} == want
    assert sorted(map(tuple, summary.current_summary(spark, f"{scratch}/work").collect())) == want["2024-03"]


def test_letter_case_is_all_that_plain_text_ignores(spark):
    """Look-ups by hash rest on this for every pair of printable ASCII characters."""
    letters = spark.range(32, 127).select(F.char("id").alias("a"))
    pairs = letters.join(letters.withColumnRenamed("a", "b"), F.lit(True))
    assert pairs.filter((ci("a") == ci("b")) != (F.lower("a") == F.lower("b"))).count() == 0


DUE_DAYS = {"VR001": 2, "VR002": 5}


def overdue(asked, replies):
    """Every request compared with every answer."""
    now = max([r[4] for r in asked if r[4]] + [r[3] for r in replies])
    for n, who, number, rule, at in set(asked):
        days = DUE_DAYS.get((rule or "").strip().upper())
        if days is None or at is None:
            continue
        due = at + dt.timedelta(days=days)
        same = [a for w, i, r, a, status in replies if (w, i, r.strip().upper()) == (who, number, rule.strip().upper()) and None not in (w, i) and a >= at and status == "Corrected"]
        if due < now and not any(a <= due for a in same):
            yield n, f"Desk {days}", due, min(same, default=None)


def test_overdue_requests_after_each_wave(spark, scratch):
    """Requests and answers made up for the test; in the second wave answers lag behind, in the third requests do."""
    rng, start = random.Random(5), dt.datetime(2025, 3, 1)
    hour = lambda: start + dt.timedelta(hours=rng.randrange(40 * 24))
    who = lambda: rng.choice(["a", "b", "", None])
    asked = sorted(((n, who(), "i", rng.choice(["VR001", " vr002", "VR009"]), hour()) for n in range(150)), key=lambda r: r[4])
    replies = sorted(((who(), "i", rng.choice(["VR001 ", "vr002"]), hour(), rng.choice(["Corrected", "Corrected", "Pending"])) for _ in range(40)), key=lambda r: r[3])
    asked = [asked[0], *asked, (999, "a", "i", "VR001", None)]
    owners = spark.createDataFrame([(rule, f"Desk {days} ", days) for rule, days in DUE_DAYS.items()], "rule_id string, responsible_owner string, due_days int")
    folders = [f"{scratch}/{name}" for name in ("requests", "answers")]
    take_in = lambda: deadlines.follow_requests(spark, *folders, owners, f"{scratch}/work", f"{scratch}/ckpt")
    found = lambda: sorted(map(tuple, deadlines.overdue_requests(spark, f"{scratch}/work").collect()), key=repr)
    assert found() == []
    last = (0, 0)
    for cut in ((60, 15), (110, 16), (111, 38), (len(asked), len(replies))):
        new = [asked[last[0] : cut[0]], replies[last[1] : cut[1]]]
        rows = [dict(zip(("request_id", "employee_id", "id_num", "rule_id", "sent_at"), r)) for r in new[0]]
        answers = [dict(zip(("employee_id", "id_num", "rule_id", "responded_at", "review_status"), r)) for r in new[1]]
        for schema, table, folder in ((CORRECTION_DISPATCH_SCHEMA, rows, folders[0]), (CORRECTION_RESPONSE_SCHEMA, answers, folders[1])):
            spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in table], schema).write.mode("append").parquet(folder)
        take_in()
        want = sorted(overdue(asked[: cut[0]], replies[: cut[1]]), key=repr)
        assert found() == want and want
        last = cut
    take_in()
    assert found() == want and {r[3] is None for r in want} == {True, False}


def test_plain_keys_are_counted_without_collation(spark):
    """Keys made up for the test: only a kind that holds other text than ASCII is compared by collation."""
    rows = [("2025-01", "email", "a@x.org", 1), ("2025-02", "email", "A@x.org", 1), ("2025-01", "id_num", "1", 1), ("2025-02", "id_num", "2", 3), ("2025-01", "employee_id", "3", 1)]
    schema = "landed_month string, kind string, value string, n long"
    counted = lambda extra: summary._duplicate_changes(spark.createDataFrame([*rows, *extra], schema), None)
    totals = lambda df: sorted((r.landed_month, r.rule_id, r.change) for r in df.collect() if r.change)
    plain, mixed = counted([]), counted([("2025-03", "email", "á@x.org", 1), ("2025-03", "employee_id", "é", 1)])
    assert totals(plain) == [("2025-02", "VR001", 3), ("2025-02", "VR013", 2)]
    assert totals(mixed) == [*totals(plain), ("2025-03", "VR013", 1)]
    planned = lambda df: df._jdf.queryExecution().optimizedPlan().toString().lower()
    assert "collate" not in planned(plain) and "collate" in planned(mixed)
