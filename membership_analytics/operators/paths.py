"""The paths through statuses that many members take."""

from __future__ import annotations

from itertools import accumulate

import pyarrow as pa
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from membership_analytics.operators.history import status_events, status_history
from membership_analytics.sources.tables import MembershipTables

#: Paths of any length count; this is the greatest length that can be asked for.
ANY_LENGTH = 2**31 - 1


def _changes_only(names: Column) -> Column:
    """A list of names without those that repeat the one just before."""
    return F.filter(names, lambda name, i: (i == 0) | (name != F.get(names, i - 1)))


def _needed_names(names: list[str], longest: int) -> list[str]:
    """``names`` without those that no path of up to ``longest`` names needs; the first and last always stay.

    A name is needed only if the shortest path that can't be found before it and the shortest that can't be found
    after it have ``longest`` names together at most, itself counted once. Every path of up to that length occurs
    in the result if and only if it occurs in ``names``.
    """
    first = dict.fromkeys(names, 1)
    ahead = []
    for name in names:
        n = first[name]
        ahead.append(n)
        first[name] = n + 1
        first = {k: min(v, n + 1) for k, v in first.items()}
    last, kept = dict.fromkeys(names, 1), []
    for i in range(len(names) - 1, -1, -1):
        name = names[i]
        n = last[name]
        if ahead[i] + n <= longest + 1 or i in (0, len(names) - 1):
            kept.append(name)
            last[name] = n + 1
            last = {k: min(v, n + 1) for k, v in last.items()}
    return kept[::-1]


def _shortened(names: Column, longest: int) -> Column:
    """Lists longer than ``longest`` without the names that no path of that length needs."""

    @F.arrow_udf("array<string>")
    def needed(lists: pa.Array) -> pa.Array:
        return pa.array([x and _needed_names(x, longest) for x in lists.to_pylist()], pa.list_(pa.string()))

    return F.coalesce(needed(F.when(F.size(names) > longest, names)), names)


def _members_by_events(tables: MembershipTables) -> dict[int, int]:
    """How many known members have so many named status events: a number per length."""
    events = status_events(tables).filter(F.col("name").isNotNull()).groupBy("member_id").agg(F.count("*").alias("n"))
    known = events.join(tables.members.select(F.col("id").alias("member_id")), "member_id", "left_semi")
    return {n: members for n, members in known.groupBy("n").count().collect()}


def named_status_sequences(tables: MembershipTables, longest: int = ANY_LENGTH) -> DataFrame:
    """Each known member's named statuses in time order, directly successive equal ones taken as one.

    Repeated rows are dropped first. Each month of a member is put in order by itself, so that a member with a
    large share of all rows keeps many tasks busy; what is left of the months is then strung together. Names that
    no path of up to ``longest`` names needs are left out of longer lists. Columns: member_id, names.
    """
    events = status_history(tables, ordered=False).filter(F.col("name").isNotNull()).select("member_id", "created_at", "id", "name").distinct()
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("created_at", "id", "name"))), lambda e: e["name"])
    months = events.groupBy("member_id", F.substring("created_at", 1, 7).alias("month")).agg(in_order.alias("names"))
    months = months.withColumn("names", _changes_only(F.col("names"))).withColumn("names", _shortened(F.col("names"), longest))
    parts = months.groupBy("member_id").agg(F.array_sort(F.collect_list(F.struct("month", "names"))).alias("parts"))

    def going_on(part: Column, i: Column) -> Column:
        """A month's names, less the first if the month before ended with it."""
        before = F.get(F.col("parts"), i - 1)["names"]
        goes_on = (i > 0) & (F.element_at(before, -1) == F.get(part["names"], F.lit(0)))
        return F.when(goes_on, F.slice(part["names"], F.lit(2), F.size(part["names"]))).otherwise(part["names"])

    strung = parts.select("member_id", F.flatten(F.transform("parts", going_on)).alias("names"))
    return strung.withColumn("names", _shortened(F.col("names"), longest))


def status_paths(tables: MembershipTables, *, min_percent: float = 1, min_members: int = 20) -> DataFrame:
    """Lists of two or more status names that many members have in their history in this order.

    Other statuses may lie in between. A path needs ``min_percent`` % of all members with a named status
    and at least ``min_members``. Paths are found by growing frequent beginnings (PrefixSpan). As no path is longer
    than the histories of that many members, very long histories are shortened to what such paths need.
    Columns: path, members.
    """
    tables.prefetch("members", "ms_m_status", "ms_status")
    lengths = _members_by_events(tables)
    total = max(sum(lengths.values()), 1)
    least = max(min_percent * total / 100, min_members)
    most = sorted(lengths, reverse=True)
    longest = next((n for n, members in zip(most, accumulate(lengths[n] for n in most)) if members >= least), 1)
    sequences = named_status_sequences(tables, longest).select(F.transform("names", lambda name: F.array(name)).alias("sequence")).checkpoint()
    # Half a member less, so that rounding loses no path; the exact limit follows.
    miner = PrefixSpan(minSupport=max(0.0, min((least - 0.5) / total, 1.0)), maxPatternLength=ANY_LENGTH)
    found = miner.findFrequentSequentialPatterns(sequences)
    return found.filter((F.size("sequence") > 1) & (F.col("freq") >= least)).select(F.flatten("sequence").alias("path"), F.col("freq").alias("members"))
