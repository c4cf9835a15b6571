"""Records that probably describe one person entered twice under different ids.

Two names within two edits of each other share a part: cut the shorter name into three, and
at least one third stands unchanged in the longer one. For some such third, no more edits lie
before it than there are thirds before it, and the rest lie behind it, which leaves few places
to look at. So names meet on birth date and a third of a name instead of each name meeting all
others of its birth date.
Distinct names are compared first; records join only where their names match.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

MAX_EDITS = 2
_PARTS = MAX_EDITS + 1


@F.arrow_udf(StringType())
def _plain_letters(names: pa.Array) -> pa.Array:
    """Names in small letters without accents."""
    plain = lambda name: "".join(c for c in unicodedata.normalize("NFD", name.lower()) if not unicodedata.category(c).startswith("M"))
    return pa.array([None if n is None else plain(n) for n in names.to_pylist()], pa.string())


def compared_name(name: Column) -> Column:
    """A name without case, accents and surrounding spaces; runs of spaces count as one."""
    is_plain = name.rlike(r"^[\x00-\x7F]*\z")
    letters = F.when(is_plain, F.lower(name)).otherwise(_plain_letters(F.when(~is_plain, name)))
    return F.trim(F.regexp_replace(letters, " +", " "))


def _thirds(length: Column) -> list[tuple[Column, Column]]:
    """Start (from 0) and length of each part of a name; the first parts are the shorter ones."""
    size = lambda i: F.floor((length + i) / _PARTS).cast("int")
    starts = [F.lit(0)]
    for i in range(_PARTS - 1):
        starts.append(starts[-1] + size(i))
    return [(start, size(i)) for i, start in enumerate(starts)]


def _moves(part: int, fewer: int) -> range:
    """How far a part of a name ``fewer`` characters shorter can have moved, with ``part`` edits at
    most before it and the others behind it."""
    behind = MAX_EDITS - part
    return range(max(-part, fewer - behind), min(part, fewer + behind) + 1)


def similar_names(names: DataFrame) -> DataFrame:
    """Pairs of different names with the same ``dob`` and at most two edits between them.

    Takes distinct (``dob``, ``name``); returns ``dob``, ``a``, ``b`` and ``edits``."""
    length = F.length("name")
    # A hash is enough to meet by: the birth date and the edits are compared afterwards.
    entry = lambda length, i, start, size: F.xxhash64("dob", length, F.lit(i), F.substring("name", start + 1, size))
    own = [entry(length, i, start, size) for i, (start, size) in enumerate(_thirds(length))]
    kept = names.select(F.col("dob").alias("_dob"), F.col("name").alias("a"), F.explode(F.array(*own)).alias("_third"))
    # What a shorter name (or one as long) could share: every third of its length, moved a little.
    sought = []
    for fewer in range(MAX_EDITS + 1):
        for i, (start, size) in enumerate(_thirds(length - fewer)):
            for move in _moves(i, fewer):
                fits = (length > fewer) & (start + move >= 0) & (start + move + size <= length)
                sought.append(F.when(fits, entry(length - fewer, i, start + move, size)))
    probes = names.select("dob", F.col("name").alias("b"), F.explode(F.array_distinct(F.array_compact(F.array(*sought)))).alias("_third"))
    met = kept.join(probes, "_third").filter((F.col("dob") == F.col("_dob")) & ((F.length("a") < F.length("b")) | ((F.length("a") == F.length("b")) & (F.col("a") < F.col("b")))))
    edits = met.select("dob", "a", "b", F.levenshtein("a", "b", MAX_EDITS).alias("edits"))
    return edits.filter("edits >= 0").distinct()


def probable_same_person(records: DataFrame) -> DataFrame:
    """Pairs of records with the same birth date, nearly the same name and different ids.

    Takes ``prod_id``, ``id_num``, ``employee_id``, ``name`` and ``dob``. Names are compared by
    :func:`compared_name`. Records that share an id, compared exactly, are no such pair; a NULL
    id is shared with none. A NULL birth date and a NULL or blank name match nothing. Returns
    ``prod_id`` (the smaller), ``other_prod_id`` and ``edits``.
    """
    people = records.select("prod_id", "id_num", "employee_id", "dob", compared_name(F.col("name")).alias("name"))
    people = people.filter(F.col("dob").isNotNull() & (F.col("name") != "")).checkpoint()
    names = people.groupBy("dob", "name").agg(F.count("*").alias("n")).checkpoint()
    same = names.filter("n > 1").select("dob", F.col("name").alias("a"), F.col("name").alias("b"), F.lit(0).alias("edits"))
    pairs = same.unionByName(similar_names(names.select("dob", "name")))
    side = lambda name, prefix: people.select("dob", F.col("name").alias(name), *(F.col(c).alias(prefix + c) for c in ("prod_id", "id_num", "employee_id")))
    met = pairs.join(side("a", "a_"), ["dob", "a"]).join(side("b", "b_"), ["dob", "b"])
    shared = lambda c: F.coalesce(F.col(f"a_{c}") == F.col(f"b_{c}"), F.lit(False))
    met = met.filter(((F.col("a") != F.col("b")) | (F.col("a_prod_id") < F.col("b_prod_id"))) & ~shared("id_num") & ~shared("employee_id"))
    return met.select(F.least("a_prod_id", "b_prod_id").alias("prod_id"), F.greatest("a_prod_id", "b_prod_id").alias("other_prod_id"), "edits")
