"""Command line: ``python -m dqaudit --input PATH --output PATH [--format csv] [--run-time TS]``.

Runs the whole audit from an input location into an output location and prints the
validation summary. Spark settings (master, ``spark.checkpoint.dir``) come from the
usual ``spark-submit``/``spark-defaults.conf`` configuration.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from dqaudit.plans.audit import run_audit_at


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="dqaudit", description="Run the data-quality audit.")
    parser.add_argument("--input", required=True, help="employee extract: a Parquet table or a CSV file/folder")
    parser.add_argument("--output", required=True, help="output location; each run writes a fresh attempt folder there and marks it current, earlier results stay intact")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--run-time", default=None, help="log stamp, yyyy-MM-dd HH:mm:ss (default: now)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("dqaudit").getOrCreate()
    summary = run_audit_at(spark, args.input, args.output, args.run_time, args.format)
    for row in summary.collect():
        print(f"{row['metric']}\t{row['value']}")


if __name__ == "__main__":
    main()
