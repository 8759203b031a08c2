"""Order MinHash fingerprints: alike for texts that few edits turn into each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A number of 64 bits holds 33 bits of a gram's hash above its place in the text.
_PLACE = (1 << 31) - 1
#: Texts with more letters than this per word, such as Chinese ones, are taken letter by letter.
MOST_LETTERS = 20
#: Rows per range when rows are put next to each other, and the most ranges.
RANGE_ROWS, MOST_RANGES = 2000, 4096


def order_minhash(df: DataFrame, text: str, name: str, gram_words: int = 2, picked: int = 2, length: int = 64) -> DataFrame:
    """``df`` with a column ``name``: the fingerprint of ``text``, an array of ``length`` numbers below 65536.

    The text's runs of ``gram_words`` words (parted by white space; the last runs are shorter) are
    numbered by occurrence, so that a repetition counts as a gram of its own, and hashed. The hash values
    form a ring with ``length`` starting points. From each one on, the next ``picked`` grams are taken,
    put back into the order of the text and hashed as a tuple. Equal texts have equal fingerprints;
    moving a passage changes them, unlike with plain MinHash. A null text counts as empty. ``length`` is
    a power of two. ``likeness`` compares two fingerprints.

    Every step is a column of its own, used more than once by the next: array functions would
    otherwise evaluate it again for each element.
    """
    words, grams, begins, ring, heads = (f"{name}_{x}" for x in ("words", "grams", "begins", "ring", "heads"))
    shift = 64 - (length.bit_length() - 1)
    start = -(length // 2)

    def placed(hashed: Column, place: Column) -> Column:
        return hashed.bitwiseAND(F.lit(~_PLACE)).bitwiseOR(place)

    def at(column: str, i: Column) -> Column:
        return F.get(F.col(column), i)

    def differs(column: str, i: Column, bits: int) -> Column:
        """Whether an element's upper bits are not those of the element before."""
        return (i == 0) | (F.shiftright(at(column, i), bits) != F.shiftright(at(column, i - 1), bits))

    def indexes(column: str) -> Column:
        return F.sequence(F.lit(0), F.size(column) - 1)

    df = df.withColumn(words, F.split(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+"))
    df = df.withColumn(words, F.when(F.length(text) > MOST_LETTERS * F.size(words), F.split(text, "")).otherwise(F.col(words)))
    df = df.withColumn(grams, F.sort_array(F.transform(words, lambda w, i: placed(F.xxhash64(w, *[at(words, i + n) for n in range(1, gram_words)]), i.cast("long")))))
    df = df.withColumn(begins, F.filter(indexes(grams), lambda i: differs(grams, i, 31)))

    def occurrences(begin: Column, n: Column) -> Column:
        size = F.coalesce(at(begins, n + 1), F.size(grams)) - begin
        return F.transform(F.slice(F.col(grams), begin + 1, size), lambda g, times: placed(F.xxhash64(F.shiftright(g, 31), times), g.bitwiseAND(F.lit(_PLACE))))

    df = df.withColumn(ring, F.sort_array(F.flatten(F.transform(begins, occurrences))))
    df = df.withColumn(heads, F.filter(indexes(ring), lambda i: differs(ring, i, shift)))

    def picked_from(first: Column) -> Column:
        """The tuple that begins at a place of the ring, in the order of the text, as a number."""
        low = F.lit((1 << 33) - 1)
        taken = F.transform(F.sequence(F.lit(0), F.lit(picked - 1)), lambda n: at(ring, (first + n) % F.size(ring)))
        by_place = F.array_sort(F.transform(taken, lambda g: F.shiftleft(g.bitwiseAND(F.lit(_PLACE)), 33).bitwiseOR(F.shiftrightunsigned(g, 31))))
        return F.xxhash64(F.transform(by_place, lambda g: g.bitwiseAND(low))).bitwiseAND(F.lit(0xFFFF)).cast("int")

    def sector(i: Column) -> Column:
        return F.shiftright(at(ring, i), shift).cast("int")

    def repeated(first: Column, n: Column) -> Column:
        """A tuple for its own starting point and those before it that have no gram of their own."""
        before = F.when(n == 0, start - 1).otherwise(sector(at(heads, n - 1)))
        return F.array_repeat(picked_from(first), sector(first) - before)

    rest = start + length - 1 - sector(F.element_at(heads, -1))
    df = df.withColumn(name, F.concat(F.flatten(F.transform(heads, repeated)), F.array_repeat(picked_from(F.lit(0)), rest)))
    return df.drop(words, grams, begins, ring, heads)


def likeness(a: str, b: str) -> Column:
    """The share of equal numbers in two fingerprint columns, from 0 to 1."""
    return F.size(F.filter(F.arrays_zip(F.col(a).alias("a"), F.col(b).alias("b")), lambda x: x["a"] == x["b"])) / F.size(a)


def as_text(fingerprint: str) -> Column:
    """A fingerprint column as hexadecimal digits, four per number."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lower(F.lpad(F.hex(x), 4, "0"))), "")


def ranged(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Rows in ranges of descending ``doc_id``, each followed by the first row of the next range.

    Adds ``range`` and ``extra`` (true for that repeated row; the last range is followed by the very
    first row), so that a window per range, in the order of ``next_order``, sees every row's successor
    and no task holds more than a range. The bounds are quantiles, at most ``MOST_RANGES``.
    """
    key = F.coalesce(F.col(doc_id).cast("long"), F.lit(-(1 << 63)))
    count = docs.count()
    ranges = max(1, min(MOST_RANGES, count // RANGE_ROWS))
    bounds = docs.agg(F.percentile_approx(key, [i / ranges for i in range(1, ranges)], 20 * ranges)).first()[0] if ranges > 1 else []
    number = F.size(F.filter(F.array(*[F.lit(b).cast("long") for b in sorted(set(bounds or []))]).cast("array<bigint>"), lambda b: b < key))
    docs = docs.withColumn("range", number)
    firsts = sorted(docs.groupBy("range").agg(F.max(key)).collect(), reverse=True)  # a row per range
    if not firsts:
        return docs.withColumn("extra", F.lit(False))
    follows = [(firsts[i][1], firsts[i - 1][0]) for i in range(len(firsts))]
    target = F.create_map(*[F.lit(x) for pair in follows for x in pair])
    extra = docs.where(key.isin([f for f, _ in follows])).withColumn("range", F.try_element_at(target, key))
    return docs.withColumn("extra", F.lit(False)).unionByName(extra.withColumn("extra", F.lit(True)))


def next_order(doc_id: str, text: str) -> Window:
    return Window.partitionBy("range").orderBy("extra", F.col(doc_id).desc(), text)


def fingerprint_edits(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of all texts and of edited ones, to judge how they follow edits.

    A text's edit puts the beginning of the next document, by descending number, in place of its second
    half. Returns ``doc_id``, ``text``, ``edited``, ``fingerprint``, ``edited_fingerprint`` and
    ``next_fingerprint``, a row per input row. Null texts count as empty; of rows that share a number the
    one with the lesser text comes first; other columns are ignored.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    order = next_order("doc_id", "text")
    rows = ranged(rows, "doc_id", "text").withColumn("following", F.lead("text").over(order))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("following", F.lit(1), half))
    rows = rows.withColumn("edited", F.coalesce(edited, F.lit(""))).drop("following")
    rows = order_minhash(order_minhash(rows, "text", "fingerprint"), "edited", "edited_fingerprint")
    rows = rows.withColumn("next_fingerprint", F.lead("fingerprint").over(order)).where("not extra")
    return rows.select("doc_id", "text", "edited", "fingerprint", "edited_fingerprint", "next_fingerprint")
