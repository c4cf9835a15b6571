"""Layouts, drift, dependencies, repairs, probable persons, samples and histories against plain
versions, on rows made up for the tests."""

import datetime as dt
import random
import unicodedata
from itertools import combinations, product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dqaudit.operators import drift, persons, profile, repairs, reports
from dqaudit.operators.rules import exception_log, rule_features
from tests.helpers import VALID, production_rows, raw_rows

TYPED = dict(VALID, dob=dt.date(1990, 4, 25), start_date=dt.date(2015, 3, 1))


def production(spark, changes):
    return production_rows(spark, [dict(TYPED, prod_id=i, **c) for i, c in enumerate(changes, 1)])


def test_layouts_of_values(spark):
    texts = ["5/4/1990", "Apr 05, 2018", "BR-07", "", None, "Änne  Ü", "1234567", "12 34", "éa9"]
    found = profile.value_formats(raw_rows(spark, [dict(name=t) for t in texts] + [dict(name="Cd 01, 2020")])).filter("column_name = 'name'")
    assert [tuple(r)[1:] for r in found.collect()] == [
        ("a 9, 999", 2, 11, 12, "Apr 05, 2018"), ("", 1, 0, 0, ""), ("9 9", 1, 5, 5, "12 34"), ("9/9/999", 1, 8, 8, "5/4/1990"),
        ("999", 1, 7, 7, "1234567"), ("a a", 1, 7, 7, "Änne  Ü"), ("a-9", 1, 5, 5, "BR-07"), ("a9", 1, 4, 4, "éa9"),
    ]


def test_drift_is_the_largest_difference_of_shares(spark):
    rng = random.Random(4)
    rows = [(f"2025-0{m}", rng.choice([None, rng.randrange(-9_000, 30_000)])) for m in (1, 2, 4) for _ in range(60)] + [("2025-05", 90_000), ("2025-06", None)]
    table = raw_rows(spark, [dict(thp=x) for _, x in rows]).withColumn("i", F.monotonically_increasing_id())
    months = spark.createDataFrame([(r[0], r[1]) for r in rows], "extract_month string, thp int")
    extracts = table.limit(0).drop("i").withColumn("extract_month", F.lit("")).unionByName(months, allowMissingColumns=True)
    found = {r.extract_month: r for r in drift.extract_drift(extracts).filter("column_name = 'thp'").collect()}
    for month in sorted({m for m, _ in rows}):
        own, before = [x for m, x in rows if m == month and x is not None], [x for m, x in rows if m < month and x is not None]
        share = lambda values, x: sum(v <= x for v in values) / len(values)
        want = max(abs(share(own, x) - share(before, x)) for x in own + before) if own and before else None
        assert (found[month].month_values, found[month].earlier_values) == (len(own), len(before))
        assert found[month].drift == (want if want is None else pytest.approx(want))
    assert found["2025-05"].drift == 1


def passes(r):
    """The rules on formats, dates and pay, written plainly."""
    i, e, dob, start, band, pay = (r[c] for c in repairs.FIELDS)
    day = lambda d: d.strftime("%Y%m%d")
    own = None if pay is None else next((b for b, top in (("under", 7_999_999), ("1", 9e6), ("2", 10e6), ("3", 11e6), ("4", 12e6)) if pay <= top), "over")
    years = None if dob is None or start is None else int(int(day(start)) - int(day(dob))) / 10_000
    return not (
        (i is not None and len(i) != 16) or (e is not None and len(e) != 18)
        or (i is not None and dob and i[4:12] != day(dob)) or (e is not None and dob and e[:8] != day(dob))
        or (e is not None and start and e[8:14] != day(start)[:6]) or (years is not None and not 18 <= years < 46)
        or (start and start.day > 1) or own in ("under", "over") or (own and band is not None and band != own)
    )


def test_smallest_corrections_equal_trying_every_set(spark):
    days = [None, dt.date(1990, 4, 25), dt.date(1991, 1, 2), dt.date(2010, 1, 1)]
    starts = [None, dt.date(2015, 3, 1), dt.date(2015, 3, 9), dt.date(2044, 5, 1)]
    ids = [None, "3201199004250001", "3201199101020001", "320119900231000A", "32"]
    staff = [None, "199004252015030001", "199101022015030001", "199004252015130001", "19900425"]
    rng, rows = random.Random(2), []
    for _ in range(150):
        rows.append(dict(zip(repairs.FIELDS, (rng.choice(ids), rng.choice(staff), rng.choice(days), rng.choice(starts), rng.choice([None, "1", "2", "X"]), rng.choice([None, 7_000_000, 8_500_000, 9_500_000])))))
    found = {}
    for r in repairs.smallest_correction(production(spark, rows)).collect():
        found.setdefault(r.prod_id, set()).add(r.fields)
        assert r.cells == len(r.fields.split(","))
    # Values that could repair a record: dates that ids hold or that fit the other date, and ids made for each pair of dates.
    day = lambda text: [dt.datetime.strptime(text, "%Y%m%d").date()] if text.isdigit() and "0101" <= text[4:] <= "1231" and text[6:] not in ("00", "31") else []
    for n, r in enumerate(rows, 1):
        i, e = r["id_num"] or "", r["employee_id"] or ""
        born = [*day(i[4:12]), *day(e[:8]), dt.date(1990, 4, 25), *([r["start_date"].replace(year=r["start_date"].year - 30)] if r["start_date"] else [])]
        begun = [dt.date(2015, 3, 1), dt.date(2033, 3, 1)] + ([dt.date(int(e[8:12]), int(e[12:14]), 1)] if len(e) > 13 and e[12:14] < "13" else [])
        every = {"dob": born, "start_date": begun, "group_sal": ["1", "2"], "thp": [8_500_000, 9_500_000]}
        want = set()
        for size in range(1, 7):
            for free in combinations(repairs.FIELDS, size):
                for values in product(*[every.get(c, [None]) for c in free]):
                    new = dict(r, **dict(zip(free, values)))
                    dob, start = new["dob"] or dt.date(1990, 4, 25), new["start_date"] or dt.date(2015, 3, 1)
                    new |= {c: v for c, v in (("id_num", f"3201{dob:%Y%m%d}0001"), ("employee_id", f"{dob:%Y%m%d}{start:%Y%m}0001")) if c in free}
                    if passes(new):
                        want.add(",".join(free))
                        break
            if want:
                break
        assert found.get(n, set()) == (set() if passes(r) else want), r


def test_probable_persons_equal_all_pairs(spark):
    rng, people = random.Random(9), []
    for i in range(260):
        name = "".join(rng.choice("abÄ ") for _ in range(rng.randrange(9)))
        people.append(dict(prod_id=i, name=rng.choice([name, name.upper(), f" {name}", None]), dob=rng.choice([None, dt.date(1990, 1, 1), dt.date(1990, 1, 2)]), id_num=rng.choice([None, str(i), "same"]), employee_id=str(i)))
    people[0] |= dict(name="Maximiliane Schmidt", dob=dt.date(1990, 1, 1), id_num=None)
    people[1] |= dict(name="Maximilane  Schmitt", dob=dt.date(1990, 1, 1))

    def plain(name):
        letters = "".join(c for c in unicodedata.normalize("NFD", (name or "").lower()) if unicodedata.category(c) != "Mn")
        return " ".join(x for x in letters.split(" ") if x)

    def edits(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        return row[-1]

    want = set()
    for a, b in combinations(people, 2):
        x, y = plain(a["name"]), plain(b["name"])
        if x and y and a["dob"] and a["dob"] == b["dob"] and (a["id_num"] is None or a["id_num"] != b["id_num"]) and edits(x, y) <= 2:
            want.add((a["prod_id"], b["prod_id"], edits(x, y)))
    found = [tuple(r) for r in persons.probable_same_person(production_rows(spark, people)).collect()]
    assert (0, 1, 2) in want and len(found) == len(set(found)) and set(found) == want


def test_proof_samples_estimate_the_error_rate(spark):
    prod = production(spark, [{}] * 600)
    log = prod.filter("prod_id % 3 = 0").select("prod_id", F.when(F.col("prod_id") % 2 == 0, "HIGH").otherwise("LOW").alias("severity"))
    log = log.unionByName(log.filter("severity = 'HIGH'").withColumn("severity", F.lit("MEDIUM")))
    draws = {seed: reports.audit_proof_sample(prod, log, 80, seed).collect() for seed in range(8)}
    assert {(r["class"], r.class_records, r.class_drawn) for r in draws[0]} == {("HIGH", 100, 20), ("LOW", 100, 20), ("PASSED", 400, 20)}
    assert all(sum(r.weight for r in rows) == pytest.approx(600) for rows in draws.values())
    assert sorted(map(tuple, reports.audit_proof_sample(prod.repartition(7), log, 80, 3).collect())) == sorted(map(tuple, draws[3]))
    # A tenth of the records is wrong; the average over all draws comes close.
    rates = [sum(r.weight for r in rows if r.prod_id % 10 == 7) / 600 for rows in draws.values()]
    assert len(set(rates)) > 1 and sum(rates) / 8 == pytest.approx(0.1, abs=0.04)


def test_a_name_is_looked_up_at_twelve_places():
    looked_up = [(fewer, part, move) for fewer in range(persons.MAX_EDITS + 1) for part in range(3) for move in persons._moves(part, fewer)]
    assert len(looked_up) == 12


def test_layouts_are_summed_up_before_rows_are_sorted():
    values, layouts = ["BR-7", None, "BR-07", "ä-1"], ["a-9", None, "a-9", "a-9"]
    batch = pa.record_batch([pa.array(values), pa.array(layouts)], names=["branch_id", "branch_id_layout"])
    found = [row for b in profile._count_layouts(iter([batch])) for row in b.to_pylist()]
    assert found == [{"place": 0, "layout": "a-9", "total_rows": 3, "shortest": 3, "longest": 5, "example": "BR-07"}]
