"""Review cases: records that share an identity number or employee ID, also in chains."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dqaudit.functions.collation import ci
from dqaudit.operators.components import components

LINKING_COLUMNS = ("id_num", "employee_id")


def duplicate_review_cases(prod: DataFrame) -> DataFrame:
    """The records one reviewer settles together, one row per record in a case.

    Records with the same ``id_num`` or ``employee_id`` (ignoring case and accents) are
    linked; a case is everything connected by links, named after its smallest
    ``prod_id``. NULL and blank values link nothing. ``id_nums`` and ``employee_ids`` count
    the different values in the case that are not blank.

    Every holder of a value is linked to its first holder only, so a value shared by very
    many records gives as many links as records. The first holders are found among the
    distinct spellings, after a map-side partial aggregate.
    """
    keys = F.array(*[F.struct(F.lit(c).alias("kind"), F.col(c).alias("value")) for c in LINKING_COLUMNS])
    held = prod.select("prod_id", F.inline(keys)).filter(F.trim("value") != "")
    same = Window.partitionBy("kind", ci("value"))
    spellings = (
        held.groupBy("kind", "value")
        .agg(F.min("prod_id").alias("_first"), F.count("*").alias("_n"))
        .select("kind", "value", F.min("_first").over(same).alias("b"), F.sum("_n").over(same).alias("_n"))
        .filter("_n > 1")
    )
    links = held.join(spellings, ["kind", "value"]).select(F.col("prod_id").alias("a"), "b")
    cases = components(links).select(F.col("id").alias("prod_id"), F.col("component").alias("case_id"))
    values = held.join(cases, "prod_id").groupBy("case_id", "kind", ci("value").alias("_value")).agg(F.lit(1).alias("_one"))
    sizes = cases.groupBy("case_id").agg(F.count("*").alias("records"))
    counts = values.groupBy("case_id").agg(*[F.count_if(F.col("kind") == c).alias(f"{c}s") for c in LINKING_COLUMNS])
    return cases.join(sizes.join(counts, "case_id"), "case_id").select(
        "prod_id", "case_id", "records", *[f"{c}s" for c in LINKING_COLUMNS]
    )
