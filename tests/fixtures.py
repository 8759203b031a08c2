"""A small membership database written out by hand, with the results worked out by reading.

All rows are made up for the tests. The report year is 2020.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from membership_analytics.schemas import TABLE_SCHEMAS
from membership_analytics.sources.tables import MembershipTables, conform_tables

AS_OF_YEAR = 2020

GOLDEN_ROWS = {
    "members": [(1,), (2,), (3,), (4,), (5,), (6,), (7,)],  # 7 has no history at all
    "fn_subscription": [(1, "Full"), (2, "Student"), (3, "Full"), (4, "Unused")],
    "fn_m_subscription": [
        (1, 1),
        (1, 1),  # the same subscription twice counts twice
        (2, 1),
        (3, 2),
        (4, 3),
        (99, 2),  # not a member, still counted
    ],
    "ms_status": [(1, "Active"), (10004, "Lapsed")],
    "ms_m_status": [
        (1, 1, 1, 1, "ok", "2018-03-01 09:00:00", "2018-03-01 09:00:00"),
        (1, 1, 1, 1, "ok", "2019-03-01 09:00:00", "2019-03-01 09:00:00"),
        (2, 1, 1, 0, "ok", "2018-05-05 17:00:00", "2018-05-05 17:00:00"),
        (2, 10004, 1, 0, "unpaid", "2018-05-05 08:00:00", "2018-05-05 08:00:00"),
        (2, 10004, 0, 1, "unpaid", "2019-12-31 10:00:00", "2020-01-02 10:00:00"),
        (3, 10004, 1, 1, "Initial data import", "0000-00-00 00:00:00", "2018-01-01 00:00:00"),
        (4, 1, 0, 1, "ok", "2018-07-01 00:00:00", "2018-07-01 00:00:00"),
        (4, 10004, 1, 1, None, "2019-07-01 00:00:00", "2019-07-01 00:00:00"),
        (5, 10004, 1, 1, "unpaid", "2019-08-01 00:00:00", "2019-08-01 00:00:00"),
        (6, 10004, 1, 1, "unpaid", "2019-09-01 00:00:00", "0000-00-00 00:00:00"),
        (98, 10004, 1, 1, "unpaid", "2019-10-01 00:00:00", "2019-10-01 00:00:00"),
        (99, 1, 1, 1, "ok", "2018-01-01 00:00:00", "2018-01-01 00:00:00"),
    ],
    "ms_title": [
        (1, "Applicant"),
        (2, "Associate"),
        (3, "Fellow"),
        (4, "Fellow & Life"),
        (5, "Admin Member"),
        (6, "Fellow"),  # same name, another id
    ],
    "ms_m_title": [
        (1, 1, "2018-01-10", 0),
        (1, 1, "2018-09-10", 0),
        (1, 4, "2020-02-29", 1),
        (2, 3, "2018-06-01", 1),
        (2, 6, "2020-06-01", 1),  # a second current title
        (3, 2, "0000-00-00", 1),
        (4, 3, "2021-01-01", 1),  # after the report year
        (5, 5, "2017-04-01", 1),  # unlisted title sets the first year
        (6, 2, "0000-00-00", 1),
        (99, 3, "2010-01-01", 1),  # not a member: sets no year
    ],
}


def build_tables(spark: SparkSession, rows: dict[str, list[tuple]] | None = None, **changes) -> MembershipTables:
    """The golden tables, with any table replaced or extended through ``changes``."""
    data = {name: list(values) for name, values in (rows or GOLDEN_ROWS).items()}
    for name, values in changes.items():
        data[name] = values
    frames = {
        name: spark.createDataFrame(data.get(name, []), TABLE_SCHEMAS[name]) for name in TABLE_SCHEMAS
    }
    return conform_tables(frames)
