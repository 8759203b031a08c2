"""Choice of documents so that a training mixture meets target weights per domain, language and source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from membership_analytics.llm.batches import settled

#: A leaf's documents are ordered by a number of 63 bits; so many of them name a bucket.
BUCKET_BITS = 12
#: Up to so many leaves their table is sent to every task; beyond, it is joined by a shuffle.
BROADCAST_LEAVES = 100_000


def mix_sources(
    docs: DataFrame,
    levels: Sequence[str],
    weights: dict[str, dict[str, float]] | None = None,
    share: float = 0.8,
    max_epochs: int = 4,
    seed: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
    whole: str | None = None,
) -> DataFrame:
    """``docs`` with ``copies``: how often the mixture has each document (0: not at all).

    ``levels`` are columns that form a tree, such as domain, language and source. The mixture gets
    ``share`` of the table's words. From the root down, a node's budget is divided among its children
    in proportion to their weight (``weights[level][value]``, else 1), but no child gets more than
    ``max_epochs`` times the words below it; what it cannot use goes to its siblings, and to the
    siblings of its parent only when all of them are full. A leaf whose budget is above its supply has
    every document for each whole epoch, and of the epoch begun the first documents, in an order that
    ``seed`` and the epoch's number shuffle, whose words fit the budget.

    With ``whole``, one of the levels, ``share`` is not used: the mixture gets the fewest words with
    which that level's largest value has a budget of all its words. Levels below still divide that budget
    by weight, so a large source may give way to repeated smaller ones.

    Null names count as empty names, null texts have no words; documents without words follow the
    same order. Rows repeated under one number stand together. A column ``copies`` is replaced.
    """
    names = [f"level_{i}" for i in range(len(levels))]
    tree = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in zip(levels, names)]
    words = F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    narrow = settled(docs.select(F.col(doc_id).alias("doc_id"), *tree, words.alias("words")))
    leaves = narrow.groupBy(names).agg(F.sum("words").alias("supply"))
    given = _least_whole(leaves, names, levels, weights or {}, whole, max_epochs) if whole else leaves.agg((F.sum("supply") * share).alias("given"))
    leaves = _budgets(leaves, names, levels, weights or {}, given, max_epochs)
    epochs = F.when(F.col("supply") > 0, F.floor(F.col("budget") / F.col("supply"))).otherwise(0)
    leaves = settled(leaves.withColumn("epochs", epochs).withColumn("rest", F.col("budget") - F.col("epochs") * F.col("supply")))
    small = leaves.count() <= BROADCAST_LEAVES
    chosen = _last_places(narrow, leaves, names, seed, small)
    docs = docs.drop("copies")
    keyed = docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("doc_id"), *tree)
    joined = keyed.join(F.broadcast(chosen) if small else chosen, names)
    copies = F.col("epochs") + F.when(_place(seed) <= F.col("last"), 1).otherwise(0)
    return joined.select("row", copies.cast("int").alias("copies")).select("row.*", "copies")


def _budgets(leaves: DataFrame, names: list[str], levels: Sequence[str], weights: dict, budgets: DataFrame, max_epochs: int) -> DataFrame:
    """Leaves with ``budget``: the root's budget, a row ``given``, filled into the tree like water into vessels."""
    room = (F.col("supply") * max_epochs).alias("room")
    for depth, (name, level) in enumerate(zip(names, levels)):
        parent = names[:depth]
        nodes = leaves.select(*names, room).groupBy(names[: depth + 1]).agg(F.sum("room").cast("double").alias("room"))
        nodes = nodes.join(budgets, parent) if parent else nodes.crossJoin(F.broadcast(budgets))  # one row
        nodes = nodes.withColumn("weight", _weight(name, weights.get(level, {})))
        siblings = Window.partitionBy(*parent or [F.lit(0)])
        order = siblings.orderBy(F.try_divide("room", "weight").asc_nulls_last(), name)
        # Vessels in the order in which they are full; the water level is that of the first not full.
        full = F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        open_ = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumn("water", F.try_divide(F.col("given") - full, open_))
        water = F.coalesce(F.max("water").over(siblings), F.lit(0.0))
        nodes = nodes.withColumn("given", F.least("room", F.col("weight") * water))
        budgets = nodes.select(*names[: depth + 1], "given")
    return leaves.join(budgets, names).withColumn("budget", F.floor(F.col("given") + 1e-6)).drop("given")


def _least_whole(leaves: DataFrame, names: list[str], levels: Sequence[str], weights: dict, whole: str, max_epochs: int) -> DataFrame:
    """The least root's budget that gives the largest value of a level as many words as it has."""
    top = levels.index(whole) + 1
    name = names[top - 1]
    largest = leaves.groupBy(name).agg(F.sum("supply").alias("supply")).orderBy(F.desc("supply"), name).first()
    needed = F.when(F.col(name) == (largest[0] if largest else None), F.col("supply")).otherwise(0)
    nodes = leaves.select(*names, (F.col("supply") * max_epochs).cast("double").alias("room"), needed.cast("double").alias("given"))
    nodes = nodes.groupBy(names[:top]).agg(F.sum("room").alias("room"), F.sum("given").alias("given"))
    for depth in reversed(range(top)):
        parent, weight = names[:depth], _weight(names[depth], weights.get(levels[depth], {}))
        water = F.max(F.try_divide("given", weight)).over(Window.partitionBy(*parent or [F.lit(0)]))
        nodes = nodes.withColumn("water", water).withColumn("given", F.least("room", weight * F.col("water")))
        nodes = nodes.groupBy(parent).agg(F.sum("room").alias("room"), F.sum("given").alias("given"))
    return nodes.select((F.col("given") * (1 + 1e-12)).alias("given"))  # rounding must not cost a word


def _weight(name: str, weights: dict[str, float]) -> Column:
    if not weights:
        return F.lit(1.0)
    known = F.create_map(*[F.lit(x) for pair in weights.items() for x in (pair[0], float(pair[1]))])
    return F.coalesce(F.try_element_at(known, F.col(name)), F.lit(1.0))


def _place(seed: int) -> Column:
    """A document's place in the epoch begun, from 0 to 2**63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("epochs"), F.col("doc_id")), 1)


def _last_places(narrow: DataFrame, leaves: DataFrame, names: list[str], seed: int, small: bool) -> DataFrame:
    """For each leaf its whole ``epochs`` and the ``last`` place taken in the one begun.

    Places are counted by bucket first; only documents of the bucket in which the budget ends are put in
    order, so that no leaf's documents meet in one task, however many it has.
    """
    sent = F.broadcast(leaves) if small else leaves
    placed = narrow.join(sent, names).withColumn("place", _place(seed))
    placed = placed.withColumn("bucket", F.shiftrightunsigned("place", 63 - BUCKET_BITS).cast("int"))
    running = Window.partitionBy(names).orderBy("bucket")
    buckets = placed.groupBy(*names, "bucket").agg(F.sum("words").alias("words"), F.first("rest").alias("rest"))
    buckets = buckets.withColumn("upto", F.sum("words").over(running))
    ends = buckets.where("upto > rest").groupBy(names).agg(F.min("bucket").alias("bucket"), F.min_by(F.col("rest") - F.col("upto") + F.col("words"), "bucket").alias("left"))
    inside = placed.join(ends, [*names, "bucket"]).withColumn("upto", F.sum("words").over(Window.partitionBy(names).orderBy("place")))
    inside = inside.where("upto <= left").groupBy(names).agg(F.max("place").alias("place"))
    start = F.shiftleft(F.col("bucket").cast("long"), 63 - BUCKET_BITS) - 1
    last = F.when(F.col("bucket").isNull(), F.lit((1 << 63) - 1)).otherwise(F.coalesce("place", start))
    last = F.when(F.col("rest") > 0, last).otherwise(-1)
    return leaves.join(ends, names, "left").join(inside, names, "left").select(*names, "epochs", last.alias("last"))
