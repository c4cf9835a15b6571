"""Repeated deliveries: marking, removing and counting copies.

Rows are copies when they are equal in every compared column, text compared ignoring
case and accents (not spaces) and NULL equal to NULL. The surviving row of a group
is its binary-smallest member.

A group of copies may hold a large share of all rows (a bulk re-delivery), so no
step here sends a whole group to one task:

* removal first counts the hashes of the rows, a number each, and compares only rows whose
  hash is not their own; most rows are never sorted or moved;
* removal and counting aggregate with a map-side partial aggregate, so a hot group
  leaves each input partition as a single row;
* numbering every copy works on counts of identical rows and expands them in blocks.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dqaudit.functions.collation import compare_keys, is_plain, plain_columns
from dqaudit.schema import INTEGER_COLUMNS, PROFILE_COLUMNS
from dqaudit.sources.storage import shared_dir

#: Largest table of hashes that is sent to every executor.
MAX_BROADCAST_HASHES = 2_000_000


def shared_hashes(hashes: DataFrame) -> DataFrame | None:
    """The values of the only column, ``_hash``, that two or more rows hold, ready for a
    broadcast join; None if they are too many for one."""
    shared_dir(hashes.sparkSession)
    shared = hashes.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("_hash").checkpoint()
    return F.broadcast(shared) if shared.count() <= MAX_BROADCAST_HASHES else None


def possible_repeats(rows: DataFrame, value: Column) -> DataFrame:
    """The rows that can be equal to another one: those whose hash ``value`` another row has."""
    hashed = rows.withColumn("_hash", value)
    shared = shared_hashes(hashed.select("_hash"))
    return rows if shared is None else hashed.join(shared, "_hash", "left_semi").select(*rows.columns)


def first_copies(rows: DataFrame, columns: list[str], plain: Collection[str], order: list[str] | None = None) -> DataFrame:
    """The smallest row of each group of copies by the columns ``order``, which are returned.

    Rows are copies if they are equal in ``columns``. ``plain`` names those among them that
    hold only printable ASCII."""
    order = order or columns
    keys = compare_keys(columns, plain=plain)
    smallest = lambda some: some.groupBy(*keys).agg(F.min(F.struct(*order)).alias("_row")).select(*[F.col(f"_row.{c}").alias(c) for c in order])
    if not plain:
        return smallest(rows)
    # The first key is a hash that all copies of a row share.
    hashed = rows.withColumn("_hash", keys[0])
    shared = shared_hashes(hashed.select("_hash"))
    if shared is None:
        return smallest(rows)
    alone = hashed.join(shared, "_hash", "left_anti").select(*order)
    return alone.unionByName(smallest(hashed.join(shared, "_hash", "left_semi")))


def remove_duplicates(raw: DataFrame, columns: list[str] = PROFILE_COLUMNS, plain: Collection[str] | None = None) -> DataFrame:
    """One row per group of copies: the group's binary-smallest row.

    ``plain`` names the columns known to be printable ASCII; without it they are looked for."""
    plain = plain_columns(raw, columns) if plain is None else plain
    return first_copies(raw, columns, plain)


#: Largest table of integer pairs that is sent to every executor.
MAX_BROADCAST_PAIRS = 2_000_000


def possible_copies(earlier: DataFrame, rows: DataFrame) -> DataFrame:
    """The ``earlier`` rows that can be copies of one of ``rows``: those that agree in the
    integer columns. Integers can be hashed, unlike text compared ignoring case, so the
    earlier rows are scanned once and only the few that remain need comparing in full."""
    numbers = sorted(INTEGER_COLUMNS)
    wanted = rows.select(*[F.col(c).alias(f"_{c}") for c in numbers]).distinct()
    if wanted.count() <= MAX_BROADCAST_PAIRS:
        wanted = F.broadcast(wanted)
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in numbers]
    return earlier.join(wanted, same, "left_semi")


#: Largest set of key values that is sent to every executor.
MAX_BROADCAST_BYTES = 64 << 20


def _plain(value: str) -> Column:
    """A value in small letters if it is printable ASCII, where letter case is all that
    comparison ignores; otherwise NULL."""
    return F.when(is_plain(value), F.lower(value))


def possible_equals(earlier: DataFrame, touched: DataFrame) -> DataFrame:
    """The ``earlier`` rows whose ``value`` can equal a touched one of the same ``kind``.

    Plain ASCII values are looked up by hash. Others can equal any spelling, so earlier ones
    always stay, and one among the touched values keeps all rows."""
    wanted = touched.select("kind", _plain("value").alias("_plain")).distinct()
    if not wanted.filter("_plain IS NULL").isEmpty():
        return earlier
    size = wanted.agg(F.sum(F.octet_length("_plain") + 24)).first()[0] or 0
    wanted = F.broadcast(wanted) if size <= MAX_BROADCAST_BYTES else wanted
    columns, known = earlier.columns, earlier.withColumn("_plain", _plain("value"))
    same = known.join(wanted, ["kind", "_plain"], "left_semi")
    return same.select(*columns).unionByName(known.filter("_plain IS NULL").select(*columns))


def surplus_rows(raw: DataFrame, columns: list[str], by: list[str] | None = None) -> DataFrame:
    """Rows beyond the first in each group of copies (sum of group size minus one).

    With ``by``, groups never span values of those columns and one count is returned
    per value; otherwise a single row with ``surplus_rows``.
    """
    by = by or []
    groups = raw.groupBy(*[F.col(b) for b in by], *compare_keys(columns, plain=plain_columns(raw, columns))).agg(F.count(F.lit(1)).alias("_n"))
    if by:
        return groups.groupBy(*by).agg(F.sum(F.col("_n") - 1).cast("long").alias("surplus_rows"))
    return groups.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("surplus_rows"))


def group_count(raw: DataFrame, columns: list[str] = PROFILE_COLUMNS) -> DataFrame:
    """One row: ``groups``, the number of groups of copies."""
    return raw.groupBy(*compare_keys(columns, plain=plain_columns(raw, columns))).agg(F.lit(1).alias("_one")).agg(F.count(F.lit(1)).alias("groups"))


#: Copies of one exact row that are written out by one task at a time.
COPIES_PER_BLOCK = 10_000


def mark_duplicates(raw: DataFrame, columns: list[str] = PROFILE_COLUMNS) -> DataFrame:
    """Every row with ``row_num``, its position 1..n within its group of copies.

    Positions follow the binary order of the row values; identical rows take
    consecutive positions.

    Identical rows are counted once, with a map-side partial count. A window over a
    group's distinct spellings, which are few, gives each its first position, and the
    counts are then expanded into numbered rows. A row with very many copies is expanded
    in blocks that are dealt out over the tasks.
    """
    earlier = (
        Window.partitionBy(*compare_keys(columns, plain=plain_columns(raw, columns)))
        .orderBy(*[F.col(c).asc_nulls_first() for c in columns])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spellings = (
        raw.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)) + 1)
        .withColumn("_last", F.col("_first") + F.col("_n") - 1)
    )
    few = spellings.filter(F.col("_n") <= COPIES_PER_BLOCK)
    starts = F.explode(F.sequence("_first", "_last", F.lit(COPIES_PER_BLOCK).cast("long"))).alias("_first")
    many = spellings.filter(F.col("_n") > COPIES_PER_BLOCK).select(*columns, "_last", starts)
    many = many.withColumn("_last", F.least("_last", F.col("_first") + COPIES_PER_BLOCK - 1)).repartition("_first")
    blocks = few.select(*columns, "_first", "_last").union(many.select(*columns, "_first", "_last"))
    return blocks.select(*columns, F.explode(F.sequence(F.col("_first").cast("int"), F.col("_last").cast("int"))).alias("row_num"))


def profile_duplicate_rows(raw: DataFrame, columns: list[str] = PROFILE_COLUMNS) -> DataFrame:
    """The surplus copies: every group member but its binary-smallest, with ``dup_row`` 2..n."""
    return (
        mark_duplicates(raw, columns)
        .filter(F.col("row_num") > 1)
        .withColumnRenamed("row_num", "dup_row")
    )
