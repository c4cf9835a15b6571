import re

import pytest
from pyspark.sql import functions as F

from dqaudit.functions import cleaners
from dqaudit.operators.clean import finalize_types, standardize
from tests.helpers import raw_rows


def clean_values(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(fn("x")).collect()]


CASES = {
    "branch": (
        cleaners.clean_branch,
        [("BR-07", "07"), ("7", "07"), (" 12 ", "12"), ("", None), ("BR-7", "-7"), ("BR 7", "7"),
         (" 7", "7"), ("123", "123"), ("  ", ""), (None, None)],
    ),
    "phone": (
        cleaners.clean_phone,
        [("8123456789", "08123456789"), ("0812-345 6789", "08123456789"), ("", None),
         ("812-3456", "0812-3456"), (" 8123", "8123"), ("62812", "062812"), ("+62 812", "+62812"),
         (" ", ""), (None, None)],
    ),
    "gender": (
        cleaners.clean_gender,
        [("FEMALE", "F"), (" f", "F"), ("Woman", "F"), ("Male", "M"), ("m", "M"), ("man", "M"),
         ("", None), (" ", None), (" x ", "x"), ("Fémale", "F"), (None, None)],
    ),
    "group": (
        cleaners.clean_salary_group,
        [("Group 2", "2"), ("G2", "2"), ("02", "2"), (" 2", "2"), ("010", "0"), ("G2 ", " "),
         (" 02", "02"), ("", ""), (None, None)],
    ),
    "email": (
        cleaners.clean_email,
        [(" a@example.org ", "a@example.org"), ("", None), (" ", ""), ("A@EXAMPLE.ORG", "A@EXAMPLE.ORG"),
         (None, None)],
    ),
    "dob": (
        cleaners.clean_dob,
        [("04-25-1990", "1990-04-25"), ("25-04-1990", "1990-04-25"), ("25/04/1990", "1990-04-25"),
         ("25/4/1990", "1990-04-25"), ("1990/4/25", "1990-04-25"), (" 1990-04-25", "1990-04-25"),
         ("04-12-1990", "1990-12-04"), ("04-13-1990", "1990-04-13"), ("Apr 05, 2018", "Apr 05, 2018"),
         ("31-02-1990", "31-02-1990"), ("05/04/90", "05/04/90"), ("5/4/1990", "5/4/1990"),
         ("2018", "2018"), (None, None)],
    ),
    "start": (
        cleaners.clean_start_date,
        [("Apr 05, 2018", "2018-04-05"), ("Apr 5, 2018", "Apr 5, 2018"), ("31-02-1990", "31-02-1990"),
         ("01-03-2015", "2015-03-01"), ("2015/3/1", "2015-03-01"), ("dec 01, 2010", "2010-12-01")],
    ),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_cleaner_cases(spark, name):
    fn, cases = CASES[name]
    got = clean_values(spark, fn, [c[0] for c in cases])
    assert got == [c[1] for c in cases]


def test_audit_dates(spark):
    values = ["1990-04-25", "1990-4-5", "31-02-1990", "04/25/1990", "2018", "", "1990-02-31", None]
    got = clean_values(spark, cleaners.to_audit_date, values)
    assert [str(g) if g else None for g in got] == ["1990-04-25", "1990-04-05", None, None, None, None, None, None]


def test_cleaners_stay_in_codegen(spark):
    df = spark.createDataFrame([("x",)], "x string")
    plan = df.select(*[fn("x") for fn in cleaners.CLEANERS.values()])._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert F is not None


def test_rejected_dates_counts_unconvertible_values_per_record(spark):
    from dqaudit.operators import clean, dedup
    from tests.helpers import raw_rows, record

    rows = [
        record(name="A", dob="05/04/90"),                         # two-digit year: no layout matches
        record(name="a", dob="05/04/90"),                         # copy of A ignoring case: counted once
        record(name="B", dob="05/04/90", start_date="31-02-2015"),  # no such day
        record(name="C", dob="1990/4/25", start_date="Apr 5, 2018"),  # one-digit day with a month name
        record(name="D", dob=None, start_date=""),                # NULL is not rejected; blank is
        record(name="E"),                                         # valid dates
    ]
    got = clean.rejected_dates(clean.standardize(dedup.remove_duplicates(raw_rows(spark, rows))))
    assert sorted(map(tuple, got.collect())) == [
        ("dob", "05/04/90", 2),
        ("start_date", "", 1),
        ("start_date", "31-02-2015", 1),
        ("start_date", "Apr 5, 2018", 1),
    ]


def test_a_line_break_is_part_of_the_value(spark):
    assert clean_values(spark, cleaners.clean_branch, ["7\n"]) == ["7\n"]
    for clean in (cleaners.clean_dob, cleaners.clean_start_date):
        assert clean_values(spark, clean, ["12-05-1990\n", "12/05/1990\n", "1990/5/12\n"]) == ["12-05-1990\n", "12/05/1990\n", "1990/5/12\n"]


def test_all_cleaners_fit_in_a_method_that_java_compiles(spark, capsys):
    """Java runs methods of more than 8,000 bytes of code only by interpreting them."""
    rows = raw_rows(spark, [{}]).repartition(1)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        finalize_types(standardize(rows)).explain("codegen")
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
