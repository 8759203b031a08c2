"""Declared column types of the seven membership tables and of the nested history events.

Every id and foreign key is a 64-bit integer, the two flags are integers (never booleans, so a
stored 2 is not silently read as true), and every date column is text: the operational database
stores all-zero dates such as ``0000-00-00`` that no date type can hold, and the results must tell
those apart from missing and malformed dates.
"""

from __future__ import annotations

from pyspark.sql import types as T

MEMBERS = T.StructType([T.StructField("id", T.LongType())])

FN_SUBSCRIPTION = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("name", T.StringType())]
)

FN_M_SUBSCRIPTION = T.StructType(
    [T.StructField("member_id", T.LongType()), T.StructField("fn_subscription_id", T.LongType())]
)

MS_STATUS = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("name", T.StringType())]
)

MS_M_STATUS = T.StructType(
    [
        T.StructField("member_id", T.LongType()),
        T.StructField("ms_status_id", T.LongType()),
        T.StructField("active", T.IntegerType()),
        T.StructField("current", T.IntegerType()),
        T.StructField("comment", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("updated_at", T.StringType()),
    ]
)

MS_TITLE = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("name", T.StringType())]
)

MS_M_TITLE = T.StructType(
    [
        T.StructField("member_id", T.LongType()),
        T.StructField("ms_title_id", T.LongType()),
        T.StructField("granted_on", T.StringType()),
        T.StructField("current", T.IntegerType()),
    ]
)

# The log of changes to the rows of ms_m_status: a higher change_id is a later change of row_id.
STATUS_CHANGES = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("row_id", T.LongType()),
        T.StructField("deleted", T.IntegerType()),
        *MS_M_STATUS.fields,
    ]
)

# Table name -> declared schema, in the order the tables are listed everywhere else.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "members": MEMBERS,
    "fn_subscription": FN_SUBSCRIPTION,
    "fn_m_subscription": FN_M_SUBSCRIPTION,
    "ms_status": MS_STATUS,
    "ms_m_status": MS_M_STATUS,
    "ms_title": MS_TITLE,
    "ms_m_title": MS_M_TITLE,
}

TABLE_NAMES: tuple[str, ...] = tuple(TABLE_SCHEMAS)

# One dated, named entry of a member's status or title history.
EVENT = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
    ]
)

EVENT_ARRAY = T.ArrayType(EVENT)
