"""The fewest fields that must be wrong in a record whose fields contradict each other.

A set of fields repairs a record if some values for them make it pass every rule on formats,
dates and pay. The pay fields share no rule with the others, so both parts are repaired on
their own: all sets of fields are tried as conditions on the record, 16 for the ids and dates
and 4 for pay, without looking for the values themselves.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dqaudit.functions.cleaners import to_audit_date
from dqaudit.functions.measures import PAY_BAND_UPPER_BOUNDS, byte_length, embedded, ymd
from dqaudit.operators.rules import EMPLOYEE_ID_LENGTH, ID_NUM_LENGTH, RULES_BY_ID, START_AGE_MAX, START_AGE_MIN, with_row_features
from dqaudit.sources.storage import shared_dir

FIELDS = ("id_num", "employee_id", "dob", "start_date", "group_sal", "thp")
#: The rules on formats, dates and pay.
RULES = tuple(f"VR{n:03}" for n in range(3, 13))
_IDENTITY, _PAY = FIELDS[:4], FIELDS[4:]
#: The first day and the first of the last month that a date can hold, as yyyyMMdd.
_FIRST_DAY, _LAST_START = 10101, 99991201


def _subsets(fields: tuple[str, ...]) -> list[tuple[str, ...]]:
    return [s for size in range(len(fields) + 1) for s in combinations(fields, size)]


def _embedded_day(digits: Column) -> Column:
    """Eight digits as the integer yyyyMMdd if they are a real day, else NULL."""
    text = F.concat_ws("-", F.substring(digits, 1, 4), F.substring(digits, 5, 2), F.substring(digits, 7, 2))
    return F.when(digits.rlike(r"^[0-9]{8}\z") & (digits >= "00010101"), ymd(to_audit_date(text)))


def _all(conditions: list[Column]) -> Column:
    return reduce(Column.__and__, conditions, F.lit(True))


def _unless_null(*values: Column, passes: Column) -> Column:
    """Rules don't fail on missing values."""
    return F.when(_all([v.isNotNull() for v in values]), passes).otherwise(True)


def _identity_repaired(free: tuple[str, ...]) -> Column:
    """Whether ids and dates can pass their rules when the ``free`` ones may take any value.

    A free id can follow any dates. A free date has to be the one that the fixed ids hold; if
    none holds any, only the age at the start limits it.
    """
    ids = [(c, size) for c, size in (("id_num", ID_NUM_LENGTH), ("employee_id", EMPLOYEE_ID_LENGTH)) if c not in free]
    tests = [_unless_null(F.col(c), passes=byte_length(c) == size) for c, size in ids]
    none = F.lit(None).cast("int")
    if "dob" in free:
        tests += [_unless_null(F.col(c), passes=F.col(f"_{c}_day").isNotNull()) for c, _ in ids]
        if len(ids) == 2:
            tests.append(_unless_null(F.col("_id_num_day"), F.col("_employee_id_day"), passes=F.col("_id_num_day") == F.col("_employee_id_day")))
        born = F.coalesce(none, *[F.col(f"_{c}_day") for c, _ in ids])
    else:
        tests += [_unless_null(F.col(c), F.col("dob"), passes=F.col(f"_{c}_dob") == F.date_format("dob", "yyyyMMdd")) for c, _ in ids]
        born = F.col("_born")
    has_id = any(c == "employee_id" for c, _ in ids)
    if "start_date" in free:
        tests += [_unless_null(F.col("employee_id"), passes=F.col("_month").isNotNull())] if has_id else []
        started = F.col("_month") if has_id else none
    else:
        tests.append(_unless_null(F.col("start_date"), passes=F.dayofmonth("start_date") == 1))
        tests += [_unless_null(F.col("employee_id"), F.col("start_date"), passes=F.col("_id_start") == F.date_format("start_date", "yyyyMM"))] if has_id else []
        started = F.col("_started")
    years = started - born
    tests.append(_unless_null(years, passes=(years >= START_AGE_MIN * 10_000) & (years < (START_AGE_MAX + 1) * 10_000)))
    if "dob" in free:
        tests.append(F.when(born.isNull() & started.isNotNull(), started - START_AGE_MIN * 10_000 >= _FIRST_DAY).otherwise(True))
    if "start_date" in free:
        tests.append(F.when(started.isNull() & born.isNotNull(), born + START_AGE_MIN * 10_000 <= _LAST_START).otherwise(True))
    return _all(tests)


def _pay_repaired(free: tuple[str, ...]) -> Column:
    bands = [band for band, _ in PAY_BAND_UPPER_BOUNDS]
    if "thp" in free:
        return F.lit(True) if "group_sal" in free else _unless_null(F.col("group_sal"), passes=F.col("group_sal").isin(bands))
    in_range = F.col("_band").isin(bands)
    agrees = F.lit(True) if "group_sal" in free else _unless_null(F.col("group_sal"), passes=F.col("group_sal") == F.col("_band"))
    return _unless_null(F.col("thp"), passes=in_range & agrees)


def _smallest(fields: tuple[str, ...], repaired) -> Column:
    """The repairing sets of the smallest size, each a list of names."""
    sets = F.array_compact(F.array(*[F.when(repaired(s), F.array(*map(F.lit, s)).cast("array<string>")) for s in _subsets(fields)]))
    # Sets are tried by size, so the first one has the smallest.
    return F.transform(F.array(sets), lambda found: F.filter(found, lambda s: F.size(s) == F.size(found[0])))[0]


def smallest_correction(prod: DataFrame) -> DataFrame:
    """The smallest sets of fields whose change can make a record pass the rules on formats,
    dates and pay (VR003 to VR012), all other fields unchanged.

    One row per failing record and set: ``prod_id``, ``fields`` (names joined by commas) and
    ``cells``, their number. Equally small sets all appear.
    """
    shared_dir(prod.sparkSession)
    fails = reduce(Column.__or__, [F.coalesce(RULES_BY_ID[r].fails(), F.lit(False)) for r in RULES])
    failing = with_row_features(prod).filter(fails).select(
        "prod_id", *FIELDS,
        embedded("id_num", 5, 8).alias("_id_num_dob"),
        embedded("employee_id", 1, 8).alias("_employee_id_dob"),
        embedded("employee_id", 9, 6).alias("_id_start"),
        ymd("dob").alias("_born"),
        ymd("start_date").alias("_started"),
        F.col("supposed_thp").alias("_band"),
    )
    failing = failing.withColumns({
        "_id_num_day": _embedded_day(F.col("_id_num_dob")),
        "_employee_id_day": _embedded_day(F.col("_employee_id_dob")),
        "_month": _embedded_day(F.concat("_id_start", F.lit("01"))),
    }).checkpoint()  # else every condition would read the dates from the text again
    both = failing.select("prod_id", _smallest(_IDENTITY, _identity_repaired).alias("identity"), _smallest(_PAY, _pay_repaired).alias("pay"))
    sets = both.select("prod_id", F.explode("identity").alias("identity"), "pay").select("prod_id", "identity", F.explode("pay").alias("pay"))
    fields = F.concat("identity", "pay")
    return sets.select("prod_id", F.array_join(fields, ",").alias("fields"), F.size(fields).alias("cells"))
