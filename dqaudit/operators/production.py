"""The employee preset's production record: deduplicated, standardized, typed, ordered."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dqaudit.functions.collation import ci, plain_rank
from dqaudit.operators.clean import finalize_types, standardize
from dqaudit.operators.dedup import remove_duplicates
from dqaudit.schema import PROFILE_COLUMNS

# Record order that prod_id follows: these keys first (text ignoring case and
# accents), then the remaining columns in table order, then the exact spellings.
PRODUCTION_SORT_KEYS = ["employee_id", "id_num", "name", "dob", "start_date", "email", "last_update"]

_TYPED = {"age", "thp", "dob", "start_date"}


def production_order() -> list[Column]:
    """A total order over deduplicated records, ascending with NULLs first."""
    rest = [c for c in PROFILE_COLUMNS if c not in PRODUCTION_SORT_KEYS]
    primary = [
        (F.col(c) if c in _TYPED else ci(c)).asc_nulls_first() for c in PRODUCTION_SORT_KEYS + rest
    ]
    exact = [F.col(c).asc_nulls_first() for c in PRODUCTION_SORT_KEYS + rest if c not in _TYPED]
    return primary + exact


def leading_order(plain: Collection[str]) -> list[Column]:
    """The first value of :func:`production_order` in a form that compares byte by byte, if its
    column is ``plain``. Cleaning leaves that column as delivered."""
    return [plain_rank(c) for c in PRODUCTION_SORT_KEYS[:1] if c in plain]


def typed_records(stg: DataFrame) -> DataFrame:
    """Deduplicated rows standardized and typed."""
    return finalize_types(standardize(stg))


def clean_records(raw: DataFrame, plain: Collection[str] | None = None) -> DataFrame:
    """Deduplicated, standardized and typed records, not yet numbered."""
    return typed_records(remove_duplicates(raw.select(*PROFILE_COLUMNS), plain=plain))
