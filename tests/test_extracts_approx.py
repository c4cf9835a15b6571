from pyspark.sql import functions as F

from dqaudit.functions.collation import ci
from dqaudit.operators import approx
from dqaudit.plans.audit import build_production_table
from dqaudit.schema import PRODUCTION_COLUMNS
from dqaudit.sources.tables import read_raw
from tests.helpers import production_rows, raw_rows, record


def rows(df):
    return sorted(map(tuple, df.select(*PRODUCTION_COLUMNS).collect()), key=repr)


def test_estimates_within_tolerance(spark, tiny_dir, scratch):
    raw = read_raw(spark, tiny_dir)
    est = approx.approx_profile_key_counts(raw).first()
    for c, name in (("id_num", "est_unique_id"), ("employee_id", "est_unique_emp_id"), ("email", "est_unique_email")):
        exact = raw.agg(F.count_distinct(ci(c))).first()[0]
        assert abs(est[name] - exact) <= 0.05 * exact
    prod = build_production_table(raw, scratch)
    values = sorted(r[0] for r in prod.filter(F.col("thp").isNotNull()).select("thp").collect())
    n = len(values)
    for row in approx.approx_pay_quantiles(prod).collect():
        ranks = [i for i, v in enumerate(values, start=1) if v == row["thp"]]
        assert ranks and min(abs(r - row["quantile"] * n) for r in ranks) <= max(0.001 * n, 1)
    top = {r["email"]: r["est_records"] for r in approx.approx_top_emails(prod).collect()}
    classes = prod.filter(F.col("email").isNotNull()).groupBy(ci("email")).agg(F.min("email").alias("e"), F.count("*").alias("n"))
    total = prod.count()
    for r in classes.collect():
        if r["n"] >= 0.01 * total:
            assert abs(top[r["e"]] - r["n"]) <= 0.005 * total
        if r["n"] < 0.005 * total:
            assert r["e"] not in top


def delivery(spark, month, people):
    landed = F.lit(f"{month}-02 00:00:00").cast("timestamp")
    return raw_rows(spark, [record(**p) for p in people]).withColumns({"extract_month": F.lit(month), "loaded_at": landed})


def test_pay_quantiles_without_any_pay(spark):
    found = approx.approx_pay_quantiles(production_rows(spark, []))
    assert [r.thp for r in found.collect()] == [None] * len(approx.PAY_QUANTILES)
