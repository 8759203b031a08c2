"""Phrases whose words stand together far more often than their parts would by chance."""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from membership_analytics.llm.batches import Powers, mixed, prefix_sums, row_slices, settled, span_hashes, table, text_buffer

#: What ends a piece of text. Phrases stay within a piece; spaces and tabs part its words.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
#: The language of documents that name none.
NO_LANGUAGE = "und"
#: Bits of the map of frequent words and pairs that every task gets: 16 MB.
MAP_BITS = 1 << 27
#: Words and pairs that a task holds before it counts them and passes them on.
_AT_ONCE = 1 << 22

_ENDS = np.zeros(256, bool)
_ENDS[list(PIECE_ENDS)] = True
_IS_WORD = ~_ENDS
_IS_WORD[list(b" \t")] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_NEXT = np.uint64(0x8CB92BA72F3D8DD7)
_GRAMS = pa.schema([("gram", pa.int64()), ("n", pa.int64())])


def phrase_collocations(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = 5, least_count: int = 100, absorbed_percent: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` collocations of each language: phrases of 2 to ``longest`` words, best first.

    A-Z count as a-z. Every phrase that occurs ``least_count`` times or more is a candidate. Its score is
    ``floor(1000 * a * n / (l * r))``: ``a`` its own count, ``n`` all words of the language, ``l`` and ``r``
    the counts of its two parts where it is cut at the place that gives the lowest score (of equal ones the
    first). A candidate goes when a longer one contains it and reaches ``absorbed_percent`` of its count.
    Ties in score go to the higher count, then to the phrase that sorts first by its bytes. Columns: lang,
    rank, phrase, a, l, r, n, score.

    A row per word with the words that follow it in its piece, padded at the piece's end, is counted once,
    and a rollup sums these counts for every shorter beginning. Before that, words and pairs are counted by
    hash, then runs of three words whose pairs are frequent. A window ends where the next word would complete
    a run too rare for any candidate. The map of frequent runs has a fixed size; when it fills up, windows get
    longer and the result stays the same.

    Null and empty texts have no words; a null language is ``und``. Repeated rows count as often as they
    stand there. Other columns are ignored. An empty table has no collocations.
    """
    rows = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text"), F.coalesce(F.col(lang), F.lit(NO_LANGUAGE)).alias("lang"))
    frequent = _frequent(rows, least_count)
    frequent |= _frequent(rows, least_count, frequent)
    leads = [f"w{i}" for i in range(1, longest + 1)]
    windows = rows.mapInArrow(partial(_windows, frequent, longest), ", ".join(["lang string", *(f"{w} string" for w in leads), "n long"]))
    rolled = windows.rollup("lang", *leads).agg(F.sum("n").alias("n"), F.grouping_id().alias("left_out"))
    words = F.array_compact(F.array(*leads))
    # Of the columns that a level keeps, none may be padding.
    level = longest - F.bit_count("left_out")
    counts = settled(
        rolled.select("lang", "n", words.alias("words"), level.alias("level"))
        .where((F.size("words") == F.col("level")) & ((F.col("level") == 0) | (F.col("n") >= least_count)))
        .select("lang", F.array_join("words", " ").alias("phrase"), "words", "n")
    )
    scored = _with_lowest_cut(counts)
    contained = scored.select("lang", "a", F.explode(_inner_phrases(F.col("words"))).alias("phrase"))
    absorbing = contained.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(absorbing, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < absorbed_percent * F.col("a"))
    )
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def _with_lowest_cut(counts: DataFrame) -> DataFrame:
    """Phrases of two words or more with their lowest score and the counts of the parts that give it."""
    total = counts.where("phrase = ''").select("lang", F.col("n").alias("n"))
    part = lambda side: counts.where("phrase != ''").select("lang", F.col("phrase").alias(f"{side}_part"), F.col("n").alias(side))
    joined = lambda start, size: F.array_join(F.slice("words", start, size), " ")
    cuts = counts.where(F.size("words") > 1).select("lang", "phrase", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("*", joined(F.lit(1), F.col("k")).alias("l_part"), joined(F.col("k") + 1, F.size("words")).alias("r_part"))
    cuts = cuts.join(part("l"), ["lang", "l_part"]).join(part("r"), ["lang", "r_part"]).join(total, "lang")
    # Counts below 10**16 leave their products exact in 38 digits.
    score = F.expr("(1000 * CAST(a AS DECIMAL(16, 0)) * CAST(n AS DECIMAL(16, 0))) DIV (CAST(l AS DECIMAL(16, 0)) * CAST(r AS DECIMAL(16, 0)))")
    lowest = cuts.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "k", "l", "r", "n", "a", "words")).alias("cut"))
    return lowest.select("lang", "phrase", "cut.*").drop("k")


def _inner_phrases(words: Column) -> Column:
    """All shorter phrases of two words or more within ``words``, each once."""
    sizes = F.filter(F.sequence(F.lit(1), F.size(words)), lambda n: (n > 1) & (n < F.size(words)))
    runs = F.transform(sizes, lambda n: F.transform(F.sequence(F.lit(1), F.size(words) - n + 1), lambda i: F.array_join(F.slice(words, i, n), " ")))
    return F.array_distinct(F.flatten(runs))


def _frequent(rows: DataFrame, least_count: int, pairs: np.ndarray | None = None) -> np.ndarray:
    """A bit per hash, set for every word and pair of neighbours that occurs ``least_count`` times or more;
    given those ``pairs``, for every run of three words."""
    grams = rows.mapInArrow(partial(_count_grams, pairs), "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    cell = F.pmod(F.col("gram"), F.lit(MAP_BITS)) + 1
    parts = grams.where(F.col("n") >= least_count).groupBy(F.bitmap_bucket_number(cell).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(cell)).alias("bits"))
    bits = np.zeros(MAP_BITS // 8, np.uint8)
    for part, some in parts.toLocalIterator():
        begin = (part - 1) * len(some)
        bits[begin : begin + len(some)] = np.frombuffer(some, np.uint8)
    return bits


def _words(batch: pa.RecordBatch, powers: Powers):
    """The lower-cased text; of each word its start, end, row and hash, which differs by language; and
    whether the next word follows in the same piece."""
    data, offsets = text_buffer(batch.column("text"))
    data = _LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _IS_WORD[data]
    begins, stops = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    first, last = offsets[:-1][np.diff(offsets) > 0], offsets[1:][np.diff(offsets) > 0] - 1
    begins[first], stops[last] = inside[1:-1][first], inside[1:-1][last]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    row = np.searchsorted(offsets, starts, side="right") - 1
    piece = np.cumsum(_ENDS[data])[starts]
    follows = np.zeros(len(starts), bool)
    follows[:-1] = (row[1:] == row[:-1]) & (piece[1:] == piece[:-1])
    langs = batch.column("lang").dictionary_encode()
    own = np.array([int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest()) for x in langs.dictionary.to_pylist()] or [0], np.uint64)
    hashes = span_hashes(prefix_sums(data, powers), starts, ends, powers)
    return data, starts, ends, row, mixed(hashes + own[langs.indices.to_numpy()[row]]), follows


def _runs(hashes: np.ndarray, follows: np.ndarray, frequent: np.ndarray):
    """Hashes of each word with its successor, and with its next two; and whether there may be a frequent pair
    and a run of three from two frequent pairs."""
    two = mixed(hashes * _NEXT + np.roll(hashes, -1))
    pair = follows & _often(frequent, two)
    return two, mixed(two * _NEXT + np.roll(hashes, -2)), pair, pair & _later(pair, 1)


def _often(frequent: np.ndarray, gram: np.ndarray) -> np.ndarray:
    cell = (gram & np.uint64(8 * len(frequent) - 1)).astype(np.int64)
    return (frequent[cell >> 3] >> (cell & 7).astype(np.uint8) & 1).astype(bool)


def _later(flags: np.ndarray, k: int) -> np.ndarray:
    """The flag of the word ``k`` places further on."""
    return np.r_[flags[k:], np.zeros(k, bool)][: len(flags)]


def _count_grams(pairs: np.ndarray | None, batches):
    powers, held, waiting = Powers(), [], 0

    def counted():
        gram, n = np.unique(np.concatenate(held), return_counts=True)
        return table(_GRAMS, gram=gram.view(np.int64), n=n)

    for batch in row_slices(batches, "text", 1 << 20):
        *_, hashes, follows = _words(batch, powers)
        if pairs is None:
            grams = np.r_[hashes, mixed(hashes * _NEXT + np.roll(hashes, -1))[follows]]
        else:
            _, three, _, likely = _runs(hashes, follows, pairs)
            grams = three[likely]
        held.append(grams)
        waiting += len(grams)
        if waiting >= _AT_ONCE:
            yield counted()
            held, waiting = [], 0
    if waiting:
        yield counted()


def _windows(frequent: np.ndarray, longest: int, batches):
    """Every word with those that follow it, as far as they may belong to a candidate, and how often."""
    powers = Powers()
    schema = pa.schema([("lang", pa.string()), *((f"w{i}", pa.string()) for i in range(1, longest + 1)), ("n", pa.int64())])

    for batch in row_slices(batches, "text", 1 << 20):
        data, starts, ends, row, hashes, follows = _words(batch, powers)
        if not len(hashes):
            continue
        _, three, pair, likely = _runs(hashes, follows, frequent)
        likely &= _often(frequent, three)
        runs = _often(frequent, hashes)
        size = runs.astype(np.int64)
        window = np.where(runs, hashes, _language_number(batch, row))
        for k in range(1, longest):
            runs = runs & (pair if k == 1 else _later(likely, k - 2))
            window = np.where(runs, mixed(window * _NEXT + np.roll(hashes, -k)), window)
            size += runs
        _, first, n = np.unique(window, return_index=True, return_counts=True)
        at = first[:, None] + np.arange(longest)
        padding = np.arange(longest) >= size[first][:, None]
        used, place = np.unique(hashes[at[~padding]], return_inverse=True)
        where = np.empty(len(used), np.int64)
        where[place] = at[~padding]
        whole = data.tobytes()
        words = pa.array([whole[i:j] for i, j in zip(starts[where].tolist(), ends[where].tolist())], pa.binary()).cast(pa.string())
        index = np.zeros(at.shape, np.int64)
        index[~padding] = place
        columns = [words.take(pa.array(index[:, k], mask=padding[:, k])) for k in range(longest)]
        yield pa.RecordBatch.from_arrays([batch.column("lang").take(pa.array(row[first])).cast(pa.string()), *columns, pa.array(n, pa.int64())], schema=schema)


def _language_number(batch: pa.RecordBatch, row: np.ndarray) -> np.ndarray:
    """One number per language, under which its rare words are counted together."""
    return batch.column("lang").dictionary_encode().indices.to_numpy().astype(np.uint64)[row]
