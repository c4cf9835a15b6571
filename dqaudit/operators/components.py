"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dqaudit.sources.storage import new_run_dir, store


def components(links: DataFrame) -> DataFrame:
    """For each id in the link table (``a``, ``b``), the smallest id it is connected to.

    Every round hangs an id's smaller neighbours, and the id itself, below the smallest of
    them, so links never multiply and soon form trees; the trees are then flattened by
    following links two steps at a time. Each round is a stored table: a lost executor
    repeats one round at most. Returns ``id`` and ``component``.
    """
    folder = new_run_dir(links.sparkSession, "components")
    links = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = store(links, f"{folder}/links-0")
    step = 0
    while links.count() > links.select("a").distinct().count():
        step += 1
        met = links.join(links.groupBy("a").agg(F.min("b").alias("low")), "a")
        below = F.explode(F.when(F.col("b") == F.col("low"), F.array("a")).otherwise(F.array("a", "b"))).alias("a")
        links = store(met.select(below, F.col("low").alias("b")).distinct(), f"{folder}/links-{step}")
    while True:
        step += 1
        above = links.select(F.col("a").alias("b"), F.col("b").alias("top"))
        flat = links.join(above, "b", "left").select("a", F.coalesce("top", "b").alias("b"), F.col("top").isNotNull().alias("moved"))
        flat = store(flat, f"{folder}/trees-{step}")
        if flat.filter("moved").isEmpty():
            roots = links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
        links = flat.select("a", "b")
