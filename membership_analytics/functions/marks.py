"""Sifting large tables by a bitmap of hashed values, so that only few rows travel to an exact join or count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits in which values are marked by their hash. Every task gets all of them.
MARKED_BITS = 1 << 25


def _place(value: Column) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(MARKED_BITS))


def _bit(place: Column) -> Column:
    return (place % 64).cast("int")


def marks_of(values: DataFrame) -> DataFrame:
    """The bitmap of the single column of ``values``, in words of 64 bits: of bounded size, however many values there are."""
    placed = values.select(_place(F.col(values.columns[0])).alias("place"))
    one = F.call_function("shiftleft", F.lit(1).cast("long"), _bit(F.col("place")))
    return placed.groupBy(F.shiftright("place", 6).alias("mark_word")).agg(F.bit_or(one).alias("marks"))


def with_mark(rows: DataFrame, value: Column, marks: DataFrame, name: str) -> DataFrame:
    """``rows`` with the column ``name``: false if ``value`` is surely not among the marked ones.

    ``value`` must have the type that the marked values had.
    """
    place = _place(value)
    found = rows.withColumn("mark_word", F.shiftright(place, 6)).join(F.broadcast(marks), "mark_word", "left")
    return found.select(*rows.columns, F.coalesce(F.getbit("marks", _bit(place)) == 1, F.lit(False)).alias(name))
