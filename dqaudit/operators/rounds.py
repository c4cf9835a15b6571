"""Replaying the monthly correct-and-revalidate loop for every month at once.

Each round applies every answer given up to the end of its month to the original production
table and validates the whole table again. Instead of doing that once a month, the replay
derives the record history that the answers make: a record gets a new version only in a month
that changes it, each version is validated once, and every round's totals are those of the
flags that stand in its month.
"""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dqaudit.operators.extracts import utc_month
from dqaudit.operators.flag_months import flags_by_month
from dqaudit.operators.history import record_history

#: Comes before every month: all records are there when the first answers arrive.
_START = "0000-00"


def answer_months(responses: DataFrame) -> list[str]:
    """Calendar months (UTC) with at least one answer, in order."""
    tz = responses.sparkSession.conf.get("spark.sql.session.timeZone")
    months = responses.select(utc_month(F.col("responded_at"), tz).alias("m")).distinct()
    return sorted(r[0] for r in months.collect() if r[0] is not None)


def _percent(part: int, whole: int) -> Decimal | None:
    if whole == 0:
        return None
    return (Decimal(part) * 100 / Decimal(whole)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def replay_rounds(prod: DataFrame, responses: DataFrame) -> DataFrame:
    """Per answer month: records with issues, issue flags and pass rate after applying
    every answer up to the end of that month."""
    spark = prod.sparkSession
    months = answer_months(responses)
    schema = "round_month string, records_with_issues bigint, total_issue_flags bigint, pass_rate decimal(5,2)"
    if not months:
        return spark.createDataFrame([], schema)
    versions = record_history(prod.withColumn("extract_month", F.lit(_START)), responses)
    found = {r["month"]: (r["records"], r["flags"]) for r in flags_by_month(versions, months).collect()}
    totals = [found.get(m, (0, 0)) for m in months]
    records = prod.count()
    return spark.createDataFrame([(m, flagged, n, _percent(records - flagged, records)) for m, (flagged, n) in zip(months, totals)], schema)
