"""Running the reference SQL with DuckDB and comparing it with a Spark job."""

import datetime as dt
import decimal
import os

import duckdb

from dqaudit.plans import jobs
from dqaudit.plans.sql import STORED_TABLES, reference_sql

TABLES = ("employee_profile", "correction_response", "rule_owner")


def store_audit(spark, data_dir, folder):
    """The tables an audit stores, as Parquet folders named for them."""
    tables = {
        "prod": jobs.build_production_table,
        "log": jobs.build_exception_log,
        "features": jobs.rule_features,
        "corrected": jobs.apply_corrections,
        "log2": jobs.revalidate,
    }
    for name, job in tables.items():
        job(spark, data_dir).write.parquet(f"{folder}/{name}")
    return folder


def duckdb_rows(data_dir, name, stored=None):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    for t in STORED_TABLES if stored else ():
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{stored}/{t}/*.parquet')")
    cur = con.execute(reference_sql(name))
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normal(v):
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01"))) if v.as_tuple().exponent < 0 else str(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, float) and v.is_integer():
        return int(v)
    if isinstance(v, list):
        return tuple(v)
    return v


def as_multiset(rows):
    return sorted((tuple(normal(v) for v in r) for r in rows), key=repr)


def compare(spark_df, data_dir, name, stored=None):
    cols, expected = duckdb_rows(data_dir, name, stored)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = as_multiset(spark_df.collect())
    want = as_multiset(expected)
    return got, want
