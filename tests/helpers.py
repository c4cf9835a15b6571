"""Small rows built by the tests, in the delivered layout."""

from dqaudit.schema import PRODUCTION_SCHEMA, STAGING_SCHEMA

# A valid record (made up for the tests): every rule passes.
VALID = {
    "id_num": "3201199004250001",
    "employee_id": "199004252015030001",
    "name": "Ana Putri",
    "branch_id": "07",
    "dob": "1990-04-25",
    "phone_number": "08123456789",
    "age": 35,
    "start_date": "2015-03-01",
    "gender": "F",
    "group_sal": "2",
    "thp": 9500000,
    "email": "ana@example.org",
    "last_update": "2025-06-30",
}


def raw_rows(spark, rows):
    cols = [f.name for f in STAGING_SCHEMA.fields]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], STAGING_SCHEMA)


def record(**changes):
    r = dict(VALID)
    r.update(changes)
    return r


def production_rows(spark, rows):
    """Typed production rows: ``rows`` are dicts with dates as ``datetime.date``."""
    cols = [f.name for f in PRODUCTION_SCHEMA.fields]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], PRODUCTION_SCHEMA)
