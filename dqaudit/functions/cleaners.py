"""Standardization of the delivered text columns, as Column expressions.

Every cleaner is a single ``CASE`` over the value as delivered (``x``) and its
space-trimmed form (``t``); the first matching branch wins and NULL stays NULL.
A cleaner is applied once: several of them are not idempotent (``BR 7`` becomes
``7`` and a second pass would make it ``07``), so callers never re-run them.

All expressions are built from Spark built-ins, so they compile into the same
whole-stage-codegen projection as the rest of a plan. They are kept short, since Java never
compiles a very long method to machine code and the whole projection is one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dqaudit.functions.collation import ci


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Gender spellings mapped to the two codes, compared ignoring case and accents.
FEMALE_SPELLINGS = ("female", "f", "woman")
MALE_SPELLINGS = ("male", "m", "man")

# English three-letter month abbreviations, January to December.
MONTH_ABBREVIATIONS = "jan feb mar apr may jun jul aug sep oct nov dec"


def clean_branch(c: str | Column) -> Column:
    """Branch label to a two-character code.

    Contains a letter -> its last two characters, trimmed (``BR-07`` -> ``07``,
    ``BR-7`` -> ``-7``); empty -> NULL; a single digit -> zero-padded; else trimmed.
    """
    x = _col(c)
    return (
        F.when(x.rlike("[a-zA-Z]"), F.trim(F.right(x, F.lit(2))))
        .when(x == "", F.lit(None).cast("string"))
        .when(x.rlike(r"^[0-9]\z"), F.concat(F.lit("0"), x))
        .otherwise(F.trim(x))
    )


def clean_phone(c: str | Column) -> Column:
    """Phone number with its leading zero restored or separators removed.

    Starts with 1-9 -> ``0`` + trimmed value (separators kept); contains a dash or
    space -> every dash and space removed; empty -> NULL; else trimmed.
    """
    x = _col(c)
    return (
        F.when(x.rlike("^[1-9]"), F.concat(F.lit("0"), F.trim(x)))
        .when(x.rlike("[- ]"), F.regexp_replace(x, "[- ]", ""))
        .when(x == "", F.lit(None).cast("string"))
        .otherwise(F.trim(x))
    )


def clean_gender(c: str | Column) -> Column:
    """Gender synonyms to ``F``/``M``; blank -> NULL; anything else trimmed."""
    t = F.trim(_col(c))
    return (
        F.when(ci(t).isin(*FEMALE_SPELLINGS), F.lit("F"))
        .when(ci(t).isin(*MALE_SPELLINGS), F.lit("M"))
        .when(t == "", F.lit(None).cast("string"))
        .otherwise(t)
    )


def clean_salary_group(c: str | Column) -> Column:
    """Pay-group label to one character.

    Starts with a letter or ``0`` -> its last character (``Group 2``, ``G2``, ``02``
    -> ``2``); else trimmed. Blank stays blank.
    """
    x = _col(c)
    return F.when(x.rlike("^[a-zA-Z]") | x.startswith("0"), F.right(x, F.lit(1))).otherwise(F.trim(x))


def clean_email(c: str | Column) -> Column:
    """Empty address -> NULL, otherwise trimmed; case is kept."""
    x = _col(c)
    return F.when(x == "", F.lit(None).cast("string")).otherwise(F.trim(x))


def _iso(text: Column) -> Column:
    """``yyyy-MM-dd`` text for a real calendar day written ``yyyy-M-d``, else NULL."""
    return text.try_cast("date").cast("string")


def _parts(t: Column, pattern: str, year: int, month: int, day: int) -> Column:
    # Text of another layout stays as it is, which is no date either.
    return F.regexp_replace(t, pattern, f"${year}-${month}-${day}")


# Layout guards, tested in this order on the trimmed value. A guard decides the
# reading; the value converts only when it really is that layout with a four-digit
# year and an existing day, otherwise the trimmed text is kept.
_MONTH_FIRST_GUARD = "^[0-1][0-9]-(1[3-9]|2[0-9]|3[0-1])-[0-9]{4}"
_MONTH_FIRST = r"^(\d{2})-(\d{2})-(\d{4})\z"
_DAY_FIRST_DASH_GUARD = r"(?s)^.{2}-.{2}-.{4}\z"
_DAY_FIRST_DASH = r"^(\d{2})-(\d{2})-(\d{4})\z"
_DAY_FIRST_SLASH_GUARD = "(?s)^.{2}/.*/"
_DAY_FIRST_SLASH = r"^(\d{2})/(\d{1,2})/(\d{4})\z"
_YEAR_FIRST_SLASH_GUARD = "(?s)^.{4}/.*/"
_YEAR_FIRST_SLASH = r"^(\d{4})/(\d{1,2})/(\d{1,2})\z"
_MONTH_NAME_GUARD = "^[a-zA-Z]{3} [0-9]{2}, [0-9]{4}"


def _month_number(abbreviation: Column) -> Column:
    """1 to 12, or 0 for three letters that name no month."""
    return F.floor((F.instr(F.lit(MONTH_ABBREVIATIONS), F.lower(abbreviation)) + 3) / 4).cast("string")


def _clean_date(c: str | Column, with_month_name: bool) -> Column:
    t = F.trim(_col(c))
    read = (
        F.when(t.rlike(_MONTH_FIRST_GUARD), _parts(t, _MONTH_FIRST, 3, 1, 2))
        .when(t.rlike(_DAY_FIRST_DASH_GUARD), _parts(t, _DAY_FIRST_DASH, 3, 2, 1))
        .when(t.rlike(_DAY_FIRST_SLASH_GUARD), _parts(t, _DAY_FIRST_SLASH, 3, 2, 1))
        .when(t.rlike(_YEAR_FIRST_SLASH_GUARD), _parts(t, _YEAR_FIRST_SLASH, 1, 2, 3))
    )
    if with_month_name:
        whole = t.rlike(_MONTH_NAME_GUARD) & (F.length(t) == len("Jan 01, 2000"))
        read = read.when(whole, F.concat_ws("-", F.substring(t, 9, 4), _month_number(F.substring(t, 1, 3)), F.substring(t, 5, 2)))
    return F.coalesce(_iso(read), t)


def clean_dob(c: str | Column) -> Column:
    """Birth date in four known layouts rewritten as ISO text; other text trimmed."""
    return _clean_date(c, with_month_name=False)


def clean_start_date(c: str | Column) -> Column:
    """Start date as :func:`clean_dob`, plus the ``MMM dd, yyyy`` layout."""
    return _clean_date(c, with_month_name=True)


def to_audit_date(c: str | Column) -> Column:
    """Cleaned date text to a date: ``yyyy-M-d`` with a four-digit year and a real day, else NULL."""
    x = _col(c)
    return F.when(x.rlike(r"^\d{4}-\d{1,2}-\d{1,2}\z"), x.try_cast("date"))


# Cleaner per standardized column, in table order.
CLEANERS = {
    "branch_id": clean_branch,
    "dob": clean_dob,
    "phone_number": clean_phone,
    "start_date": clean_start_date,
    "gender": clean_gender,
    "group_sal": clean_salary_group,
    "email": clean_email,
}
