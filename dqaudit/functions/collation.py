"""Text comparison that ignores case and accents but not spaces.

Keys are stored as plain strings and collated only where they are compared, grouped
or sorted, so ``like``/``rlike`` keep working on the stored values. Spark hashes and
sorts collated strings by their collation key, so grouping and joining on these
expressions distributes like any other key.

Comparing by collation is slow, though, and Spark neither hashes such groups nor sorts them by
a prefix. Among printable ASCII, letter case is all that this comparison ignores, so columns
that hold nothing else (:func:`plain_columns`) are compared by their small letters instead.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dqaudit.schema import INTEGER_COLUMNS

CASE_ACCENT_INSENSITIVE = "UNICODE_CI_AI"


def ci(column: str | Column) -> Column:
    """``column`` compared ignoring case and accents (spaces still count)."""
    c = F.col(column) if isinstance(column, str) else column
    return F.collate(c, CASE_ACCENT_INSENSITIVE)


#: The punctuation of printable ASCII in the order of the collation, before digits and letters.
_PUNCTUATION = " _-,;:!?.'\"()[]{}@*/\\&#%`^+<=>|~$"


def is_plain(value: str | Column) -> Column:
    """Whether a value is printable ASCII."""
    return (F.col(value) if isinstance(value, str) else value).rlike(r"^[\x20-\x7E]*\z")


def plain_columns(df: DataFrame, columns: Collection[str]) -> set[str]:
    """The text columns among ``columns`` that hold nothing but printable ASCII and NULL, found in one scan."""
    texts = [c for c in columns if c not in INTEGER_COLUMNS]
    found = df.agg(*[F.coalesce(F.bool_and(is_plain(c)), F.lit(True)).alias(c) for c in texts]).first()
    return {c for c in texts if found[c]}


def plain_kinds(values: DataFrame) -> list[str]:
    """The kinds of stacked values (``kind``, ``value``) that hold nothing but printable ASCII and NULL."""
    found = values.groupBy("kind").agg(F.coalesce(F.bool_and(is_plain("value")), F.lit(True)).alias("plain"))
    return sorted(r["kind"] for r in found.filter("plain").collect())


def plain_rank(column: str) -> Column:
    """Text that sorts byte by byte as the values of a plain column sort ignoring case."""
    return F.translate(F.lower(column), _PUNCTUATION, "".join(map(chr, range(1, len(_PUNCTUATION) + 1))))


def compare_key(column: str, plain: Collection[str] = ()) -> Column:
    """The value deduplication compares: collated text, integers as they are."""
    if column in INTEGER_COLUMNS:
        return F.col(column)
    return F.lower(column) if column in plain else ci(column)


def compare_keys(columns: list[str], prefix: str = "_k", plain: Collection[str] = ()) -> list[Column]:
    """The compared values of ``columns``. With ``plain`` columns, a hash of them comes first, which
    settles nearly all comparisons of a sort, and collated text last."""
    keys = [compare_key(c, plain).alias(f"{prefix}{i}") for i, c in enumerate(columns)]
    if not plain:
        return keys
    exact = [c in plain or c in INTEGER_COLUMNS for c in columns]
    first = F.xxhash64(*[compare_key(c, plain) for c, e in zip(columns, exact) if e]).alias(f"{prefix}_hash")
    return [first, *[k for k, e in zip(keys, exact) if e], *[k for k, e in zip(keys, exact) if not e]]


def same_value(kinds: Collection[str], plain: Collection[str], kind: str = "kind", value: str = "value") -> list[Column]:
    """Keys ``_same0``, ``_same1`` ... that are equal for equal values of one kind, for the stacked values
    of several columns. ``plain`` names the kinds that hold only printable ASCII."""
    known = F.col(kind).isin(*plain)
    letters = F.when(known, F.lower(value)).otherwise("")
    keys = [F.xxhash64(kind, letters), F.col(kind), letters]
    if set(kinds) - set(plain):
        keys.append(ci(F.when(known, "").otherwise(F.col(value))))
    return [key.alias(f"_same{i}") for i, key in enumerate(keys)]
