"""Column layouts of the audit's tables.

The raw employee extract is delivered as text (plus two integers) so that nothing is
lost before profiling: blanks, spaces, leading zeros and odd date layouts all survive.
Production types the two dates and adds ``prod_id``; the exception log holds one row
per record and failed rule.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The thirteen profile columns, in table order.
PROFILE_COLUMNS = [
    "id_num",
    "employee_id",
    "name",
    "branch_id",
    "dob",
    "phone_number",
    "age",
    "start_date",
    "gender",
    "group_sal",
    "thp",
    "email",
    "last_update",
]

INTEGER_COLUMNS = frozenset({"age", "thp"})

# Delivery metadata carried by each monthly extract next to the profile columns.
EXTRACT_METADATA_COLUMNS = ["extract_month", "loaded_at"]

STAGING_SCHEMA = T.StructType(
    [
        T.StructField(c, T.IntegerType() if c in INTEGER_COLUMNS else T.StringType(), True)
        for c in PROFILE_COLUMNS
    ]
)

EXTRACT_SCHEMA = T.StructType(
    list(STAGING_SCHEMA.fields)
    + [
        T.StructField("extract_month", T.StringType(), True),
        T.StructField("loaded_at", T.TimestampType(), True),
    ]
)

DATE_COLUMNS = frozenset({"dob", "start_date"})

PRODUCTION_COLUMNS = ["prod_id"] + PROFILE_COLUMNS

PRODUCTION_SCHEMA = T.StructType(
    [T.StructField("prod_id", T.LongType(), False)]
    + [
        T.StructField(
            c,
            T.IntegerType()
            if c in INTEGER_COLUMNS
            else T.DateType()
            if c in DATE_COLUMNS
            else T.StringType(),
            True,
        )
        for c in PROFILE_COLUMNS
    ]
)

LOG_COLUMNS = [
    "prod_id",
    "rule_id",
    "issue_category",
    "error_type",
    "affected_field",
    "severity",
    "recommended_action",
    "logged_at",
]

CORRECTION_RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType(), True),
        T.StructField("employee_id", T.StringType(), True),
        T.StructField("id_num", T.StringType(), True),
        T.StructField("rule_id", T.StringType(), True),
        T.StructField("affected_field", T.StringType(), True),
        T.StructField("current_value", T.StringType(), True),
        T.StructField("corrected_value", T.StringType(), True),
        T.StructField("responsible_owner", T.StringType(), True),
        T.StructField("review_status", T.StringType(), True),
        T.StructField("notes", T.StringType(), True),
        T.StructField("responded_at", T.TimestampType(), True),
    ]
)

CORRECTION_DISPATCH_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("employee_id", T.StringType(), True),
        T.StructField("id_num", T.StringType(), True),
        T.StructField("rule_id", T.StringType(), True),
        T.StructField("sent_at", T.TimestampType(), True),
    ]
)

RULE_OWNER_SCHEMA = T.StructType(
    [
        T.StructField("rule_id", T.StringType(), True),
        T.StructField("responsible_owner", T.StringType(), True),
        T.StructField("due_days", T.IntegerType(), True),
    ]
)


def is_text(column: str) -> bool:
    return column not in INTEGER_COLUMNS
