"""Column expressions for the text dates of the membership database.

Dates arrive as the database's text. A history date is *usable* only when it is exactly a valid
calendar date written ``yyyy-MM-dd``; the all-zero ``0000-00-00`` is the database's way of saying
"no date" and is dropped without complaint, while anything else that fails to parse (zero month or
day, a trailing time, a NULL) is a data problem that the integrity audit lists.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ZERO_DATE = "0000-00-00"
DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def usable_date(text: Column) -> Column:
    """The parsed date of ``text`` when it is exactly a valid ``yyyy-MM-dd`` date, else NULL.

    The length and pattern pin the shape (four, two and two digits, nothing before or after, not
    even a line break, which a cast would trim away); the cast then rejects impossible
    calendar dates such as ``2019-02-30`` or ``2019-00-00``. Casting a text of that fixed shape
    gives the same result as parsing it with a ``yyyy-MM-dd`` formatter, at a fraction of the
    cost per row.
    """
    exact_shape = (F.length(text) == 10) & text.rlike(DATE_TEXT_PATTERN)
    return F.when(exact_shape, text.try_cast("date"))


def day_text(timestamp_text: Column) -> Column:
    """The day part of a stored timestamp: its first ten characters."""
    return F.substring(timestamp_text, 1, 10)


def is_malformed_date(text: Column) -> Column:
    """True for a non-NULL date text that is neither the zero date nor a usable date."""
    return text.isNotNull() & (text != F.lit(ZERO_DATE)) & usable_date(text).isNull()


def year_text(timestamp_text: Column) -> Column:
    """The year of a stored timestamp as text: its first four characters (``0000`` for zero)."""
    return F.substring(timestamp_text, 1, 4)


def year_number(timestamp_text: Column) -> Column:
    """The year of a stored timestamp as an integer: 0 for a zero date, NULL when unreadable."""
    return year_text(timestamp_text).try_cast("int")


def as_of_year_column(as_of_year: int | None) -> Column:
    """The reporting year: the given one, or the current calendar year of the session."""
    if as_of_year is None:
        return F.year(F.current_date())
    return F.lit(int(as_of_year)).cast("int")
