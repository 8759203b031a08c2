"""Likelihood of texts under a language model that mixes predictions of single bits."""

from __future__ import annotations

from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from membership_analytics.llm.batches import Powers, mixed, prefix_sums, row_slices, written, span_hashes, table, text_buffer, word_spans

#: Counters per table of hashed contexts.
SLOTS = 1 << 20
#: Contexts of one to so many bytes before the one predicted, within its word.
ORDERS = 3
#: How many sightings a shorter context's prediction is worth to the next longer one.
PRIORS = (0.03, 0.3)
#: Sets of mixing weights.
GATES = 128
#: Training words whose bits are held at once while the mixing weights are learned.
LEARNED_AT_ONCE = 8000
#: Places of the mix, from surely zero to surely one, at which its refinement is counted.
MARKS = 25
#: Words with more than one in so many of all tokens are scored where the documents are read.
FREQUENT = 1 << 22
#: After a word seen n times, the next word's own probability is worth STRENGTH * n ** GROWTH sightings.
STRENGTH, GROWTH = 4.0, 0.8
#: Tokens, and documents, whose pairs of neighbours a task gathers before it passes them on.
BLOCK_TOKENS, BLOCK_TEXTS = 1 << 20, 1 << 16
#: Tokens whose pairs are counted at once.
COUNTED_AT_ONCE = 1 << 21
#: What stands for the end of a text among the words, and behind each word. No word has these bytes.
END_OF_TEXT, END_OF_WORD = b"\t", 10

#: Inputs of the mix: a prediction per context, one per prior, a constant.
WIDTH = ORDERS + 2 + len(PRIORS)
_FIRST_WEIGHTS = np.eye(WIDTH)[-2]
_FIRST_CURVE = np.eye(WIDTH) * 5
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_STEP = np.uint64(0xD1B54A32D192ED03)  # not the base of the span hashes, whose multiples it would meet
_WORDS = pa.schema([("word_hash", pa.int64()), ("word", pa.binary()), ("n", pa.int64()), ("total", pa.int64())])
_SLOTS = pa.schema([("slot", pa.int32()), ("zeros", pa.float32()), ("ones", pa.float32())])
_SUMS = pa.schema([("cell", pa.int32()), ("value", pa.float64())])
_SCORED = pa.schema([("word_hash", pa.int64()), ("n", pa.int64()), ("total", pa.int64()), ("log10p", pa.float64())])
_ASKED = pa.schema([("part", pa.int32()), ("block", pa.int64()), ("pairs", pa.binary()), ("times", pa.binary()), ("learned", pa.binary()), ("texts", pa.binary()), ("ids", pa.list_(pa.int64())), ("tags", pa.list_(pa.int32()))])
_ADDED = pa.schema([("block", pa.int64()), ("texts", pa.binary()), ("sums", pa.binary()), ("ids", pa.list_(pa.int64())), ("tags", pa.list_(pa.int32()))])
_TEXTS = pa.schema([("doc_id", pa.int64()), ("tag", pa.int32()), ("score", pa.float64())])
_PARTS = pa.schema([("word_hash", pa.int64()), ("pair", pa.int64()), ("learned", pa.int64()), ("strength", pa.float64()), ("doc_id", pa.int64()), ("tag", pa.int32()), ("times", pa.int64()), ("rows", pa.int64()), ("tokens", pa.int64()), ("bytes", pa.int64()), ("known", pa.int64()), ("base", pa.float64()), ("score", pa.float64())])


def text_likelihood(docs: DataFrame, trains: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The log10 probability of every text, learned from the rows for which ``trains`` holds.

    Texts are words, A-Z lower-cased, and one end of text. Returns ``doc_id``, ``n_tokens``, ``n_known``
    (tokens that occur in training), ``train_tokens``, ``base_score`` (each token by its own frequency,
    one added to every count), ``score`` (the model) and ``bits_per_byte`` (the same per byte of text). The model
    spells out words that training lacks, so the probabilities of all texts add up to one; the base score takes
    all such words as one outcome. A null text is just its end.
    Rows may repeat and are scored alike; a null in ``trains`` means no; other columns are ignored.

    The model spells each word bit by bit. Predictors count zeros and ones seen after a hashed context:
    the one to three bytes before, and the whole word so far. Their predictions are mixed in the
    logistic domain by weights that a gate chooses by how much the contexts have seen. Every
    task learns weights online from all its training words, each being predicted from the other words;
    the tasks' weights are averaged by how much each has seen, and the mix is refined by how often it was
    right. This gives a word's probability for itself, found once per word.

    Documents are then read in order, each word being predicted from the word before it: by how often
    training has the two as neighbours, and by the word's own probability, which counts as so many sightings
    more. All pairs of neighbours count. Every task gets the frequent words. Pairs that end in one of them are
    counted by pair, and what they add is sent back to the texts; the other words meet their own probability
    and their pairs in a join.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"), F.coalesce(trains, F.lit(False)).alias("trains"))
    words = rows.select("text", "trains").mapInArrow(_count_words, "word_hash long, word binary, n long, total long")
    words = written(words.groupBy("word_hash", "word").agg(F.sum("n").alias("n"), F.sum("total").alias("total")))
    tokens, kinds, total = (x or 0 for x in words.agg(F.sum("n"), F.count_if(F.col("n") > 0), F.sum("total")).first())
    tables = docs.sparkSession.sparkContext.broadcast(_tables(words))  # one copy for all that use it
    begun = F.hash(F.substring("word", 1, 3))
    together = lambda part: part.withColumn("part", begun).repartition("part").sortWithinPartitions("part")
    model = _fitted(together(words.where("n > 0")), tables, tokens / max(kinds, 1))
    scored = written(together(words).mapInArrow(partial(_score_words, tables, model), "word_hash long, n long, total long, log10p double"))
    tables.destroy()
    often = F.col("total") > total // FREQUENT
    usual = scored.where(~often).agg(F.sum(F.col("n") * F.col("n")) / F.sum("n")).first()[0]
    rare = float(_strength(usual or 1))  # for all words that tasks do not know
    frequent = scored.where(often).toArrow().sort_by("word_hash")
    frequent = frequent.append_column("strength", pa.array(_strength(frequent["n"].to_numpy()), pa.float64()))
    floor = float(np.log10(tokens + kinds + 1))
    texts = rows.select("doc_id", "text", "trains", F.hash("text").alias("tag"))
    asked = texts.mapInArrow(partial(_ask_pairs, frequent["word_hash"].to_numpy(), total // COUNTED_AT_ONCE | 1), "part int, block long, pairs binary, times binary, learned binary, texts binary, ids array<long>, tags array<int>")
    added = asked.repartition("part").sortWithinPartitions("part").mapInArrow(partial(_count_pairs, frequent, rare), "block long, texts binary, sums binary, ids array<long>, tags array<int>")
    added = added.repartition("block").sortWithinPartitions("block").mapInArrow(_add_up, "doc_id long, tag int, score double")
    parts = texts.mapInArrow(
        partial(_score_frequent, frequent, rare, floor),
        "word_hash long, pair long, learned long, strength double, doc_id long, tag int, times long, rows long, tokens long, bytes long, known long, base double, score double",
    )
    parts = parts.repartition("word_hash").withColumn("met", F.sum("learned").over(Window.partitionBy("word_hash", "pair")))
    joined = parts.join(scored.select("word_hash", "n", "log10p"), "word_hash", "left")
    more = F.log10("met") - F.col("strength") - F.col("log10p")
    more = F.when(F.col("met") > 0, F.greatest(more, F.lit(0)) + F.log10(1 + F.pow(F.lit(10.0), -F.abs(more)))).otherwise(0)
    times, seen = F.col("times"), F.coalesce("n", F.lit(0))
    own = F.when(times > 0, times * (F.log10(seen + 1) - floor)).otherwise(F.col("base"))
    known = F.when(times > 0, F.when(seen > 0, times).otherwise(0)).otherwise(F.col("known"))
    left = rare - F.log10(seen + 10**rare)
    score = F.when(times > 0, times * (F.col("log10p") + left + more)).otherwise(F.col("score"))
    found = joined.select("doc_id", "tag", "rows", "tokens", "bytes", known.alias("known"), own.alias("base"), score.alias("score"))
    found = found.unionByName(added, allowMissingColumns=True)
    sums = found.groupBy("doc_id", "tag").agg(*(F.sum(c).alias(c) for c in found.columns[2:]))
    each = sums.withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows"))))  # rows repeated under one number
    share = lambda c: (F.col(c) / F.col("rows"))
    return each.select(
        "doc_id",
        share("tokens").cast("long").alias("n_tokens"),
        share("known").cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        share("base").alias("base_score"),
        share("score").alias("score"),
        (-F.col("score") / F.col("bytes") * float(np.log2(10))).alias("bits_per_byte"),
    )


def _words_of(batch: pa.RecordBatch, powers: Powers):
    data, offsets = text_buffer(batch.column("text"))
    data = _LOWER[data]
    starts, ends, row = word_spans(data, offsets)
    return data, starts, ends, row, span_hashes(prefix_sums(data, powers), starts, ends, powers).view(np.int64)


def _end_hash(powers: Powers) -> int:
    sums = prefix_sums(np.frombuffer(END_OF_TEXT, np.uint8), powers)
    return int(span_hashes(sums, np.array([0]), np.array([1]), powers).view(np.int64)[0])


def _count_words(batches):
    powers = Powers()
    for batch in row_slices(batches, "text"):
        data, starts, ends, row, hashes = _words_of(batch, powers)
        trains = batch.column("trains").to_numpy(zero_copy_only=False).astype(bool)
        own, first, inverse, total = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
        n = np.bincount(inverse, weights=trains[row], minlength=len(own)).astype(np.int64)
        whole = data.tobytes()
        words = [whole[i:j] for i, j in zip(starts[first].tolist(), ends[first].tolist())]
        yield table(
            _WORDS,
            word_hash=np.append(own, _end_hash(powers)),
            word=[*words, END_OF_TEXT],
            n=np.append(n, trains.sum()),
            total=np.append(total, batch.num_rows),
        )


class _Spelled:
    """The bytes of many words, each with the hashes of the contexts in which it is predicted."""

    def __init__(self, words: pa.Array, powers: Powers):
        data, offsets = text_buffer(words)
        self.size = np.diff(offsets) + 1
        self.word = np.repeat(np.arange(len(words)), self.size)
        begin = np.r_[0, np.cumsum(self.size)[:-1]].astype(np.int64)
        self.bytes = np.full(int(self.size.sum()), END_OF_WORD, np.uint8)
        self.bytes[np.arange(len(data)) + np.repeat(np.arange(len(words)), self.size - 1)] = data
        at, start = np.arange(len(self.bytes)), np.repeat(begin, self.size)
        self.depth = at - start
        #: All places by depth. As the words are sorted, those that share their beginning stand together.
        self.by_depth = np.argsort(self.depth.astype(np.min_scalar_type(int(self.size.max(initial=1)))), kind="stable")
        sums, down = prefix_sums(self.bytes, powers), powers.upto(len(self.bytes) + 1)[1]
        hashed = lambda since: (sums[at] - sums[since]) * down[since]
        self.whole = hashed(start) + self.depth.astype(np.uint64)
        self.contexts = [hashed(np.maximum(start, at - k)) * np.uint64(2 * k + 1) + np.where(self.depth < k, np.uint64(99), np.uint64(k)) for k in range(1, ORDERS + 1)]

    def bit(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """The part of each byte already known before its bit ``i``, and that bit."""
        known = (self.bytes.astype(np.uint64) | np.uint64(256)) >> np.uint64(8 - i)
        return known * _STEP, (self.bytes >> (7 - i)) & 1


def _slot(context: np.ndarray, known: np.ndarray, order: int) -> np.ndarray:
    return (mixed(context + known) % np.uint64(SLOTS)).astype(np.int64) + order * SLOTS


def _tables(words: DataFrame) -> np.ndarray:
    """Zeros and ones after each hashed context, a kind of word counting once.

    The first table counts tokens instead, after the whole beginnings of up to two bytes of words. A task
    adds up its own counters first, and there are as many tasks as cores, as each may fill all slots.
    """
    some = words.where("n > 0").select("word", "n").coalesce(max(1, words.sparkSession.sparkContext.defaultParallelism))
    counts = some.mapInArrow(_count_bits, "slot int, zeros float, ones float").groupBy("slot").agg(F.sum("zeros").cast("float"), F.sum("ones").cast("float")).toArrow()
    tables = np.zeros((2, (ORDERS + 1) * SLOTS), np.float32)
    slot = counts.column(0).to_numpy()
    tables[0, slot], tables[1, slot] = counts.column(1).to_numpy(), counts.column(2).to_numpy()
    return tables


def _count_bits(batches):
    powers, tables = Powers(), np.zeros((2, (ORDERS + 1) * SLOTS), np.float32)
    for batch in batches:
        spelled, n = _Spelled(batch.column("word").cast(pa.large_binary()), powers), batch.column("n").to_numpy().astype(np.float32)
        early = np.flatnonzero(spelled.depth < 3)
        for i in range(8):
            known, bit = spelled.bit(i)
            slots = [_slot(c, known, k + 1) for k, c in enumerate(spelled.contexts)]
            for value in (0, 1):
                chosen = bit == value
                for s in slots:
                    np.add.at(tables[value], s[chosen], np.float32(1))
                first = early[chosen[early]]
                np.add.at(tables[value], _slot(spelled.whole[first], known[first], 0), n[spelled.word[first]])
    slot = np.flatnonzero(tables.any(0))
    for part in np.array_split(slot, max(1, len(slot) // 100_000)):
        yield table(_SLOTS, slot=part, zeros=tables[0, part], ones=tables[1, part])


def _whole_parts(batches, least: int = 25_000):
    """Tables of at least ``least`` words, none of which shares its first bytes with a later table.

    Each is sorted by its words' bytes and the byte behind them."""

    def by_word(rows: pa.Table) -> pa.Table:
        ended = pc.binary_join_element_wise(rows["word"], bytes([END_OF_WORD]), b"")
        return rows.take(pc.array_sort_indices(ended)).combine_chunks()

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= least:
            rows = pa.Table.from_batches(held).combine_chunks()
            part = rows["part"].to_numpy()
            end = int(np.searchsorted(part, part[-1]))
            if end:
                yield by_word(rows.slice(0, end))
            held = rows.slice(end).to_batches()
    if held and sum(b.num_rows for b in held):
        yield by_word(pa.Table.from_batches(held))


def _stretch(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return np.log((ones + 0.02) / (zeros + 0.02)).astype(np.float32)


def _gate(zeros: np.ndarray, ones: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Which weights apply: by how often the word so far and the longest fixed context were seen, and
    whether the same bit always followed the word so far."""
    seen = np.minimum(15, 2 * np.log2(1 + zeros + ones)).astype(np.int64)
    return (seen * 4 + np.minimum(3, np.log2(1 + long) / 2).astype(np.int64)) * 2 + (np.minimum(zeros, ones) == 0)


def _predicted(tables: np.ndarray, spelled: _Spelled, n: np.ndarray, i: int, nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, less: tuple | None = None):
    """Gate and inputs for bit ``i`` at ``nodes`` (places in the spelled bytes).

    ``zeros`` and ``ones`` followed the whole word so far. ``less`` takes one occurrence of the predicted
    word out of all counts: its bits, and which words then vanish.
    """
    known, _ = spelled.bit(i)
    known = known[nodes]
    early = spelled.depth[nodes] < 3
    slot = _slot(spelled.whole[nodes], known, 0)
    zeros, ones = np.where(early, tables[0, slot], zeros), np.where(early, tables[1, slot], ones)
    counts = [(zeros, ones)] + [(tables[0, s], tables[1, s]) for s in (_slot(c[nodes], known, k + 1) for k, c in enumerate(spelled.contexts))]
    if less:
        bit, gone = less
        taken = [np.ones(len(nodes), np.float32)] + [gone] * ORDERS
        counts = [(np.maximum(z - t * (bit == 0), 0), np.maximum(o - t * (bit == 1), 0)) for (z, o), t in zip(counts, taken)]
    inputs = [_stretch(z, o) for z, o in counts]
    for trust in PRIORS:  # each context leans on the next shorter one as far as it has seen little
        one = np.full(len(nodes), 0.5)
        for z, o in [*counts[1:], counts[0]]:
            one = (o + trust * one) / (z.astype(np.float64) + o + trust)
        one = np.clip(one, 1e-6, 1 - 1e-6)
        inputs.append(np.log(one / (1 - one)).astype(np.float32))
    inputs = np.stack([*inputs, np.full(len(nodes), 0.3, np.float32)], axis=1)
    return _gate(*counts[0], counts[-1][0] + counts[-1][1]), inputs


def _beginnings(spelled: _Spelled, n: np.ndarray, i: int):
    """The distinct beginnings of sorted words before bit ``i``: where one stands, its number per byte, its counts."""
    known, bit = spelled.bit(i)
    begun = (spelled.whole + known)[spelled.by_depth]
    fresh = np.r_[True, begun[1:] != begun[:-1]]
    first, inverse = spelled.by_depth[fresh], np.empty(len(begun), np.int64)
    inverse[spelled.by_depth] = np.cumsum(fresh) - 1
    weight = n[spelled.word]
    ones = np.bincount(inverse, weights=weight * bit, minlength=len(first))
    return first, inverse, np.bincount(inverse, weights=weight, minlength=len(first)) - ones, ones, bit


def _distinct_bits(spelled: _Spelled, n: np.ndarray, i: int):
    """Bit ``i`` of all bytes, those alike taken together: the same word beginning, the same bit, and the same
    answer to whether the word occurs only once. Of each: where one stands, the counts of its beginning, the
    bit, that answer, and how many tokens have it."""
    first, inverse, zeros, ones, bit = _beginnings(spelled, n, i)
    kind = inverse * 4 + bit * 2 + (n == 1)[spelled.word]
    tokens = np.bincount(kind, weights=n[spelled.word])
    kind = np.flatnonzero(tokens)
    own = kind >> 2
    return first[own], zeros[own].astype(np.float32), ones[own].astype(np.float32), kind >> 1 & 1, (kind & 1).astype(np.float32), tokens[kind]


def _training_bits(tables: np.ndarray, mean: float, batches):
    """All bits of all training words in mixed order, with what predicts them. Bits predicted alike are one row.

    A word weighs as much as it is frequent, relative to the ``mean``.
    """
    powers, dice = Powers(), np.random.default_rng(0)
    for rows in _whole_parts(batches):
        spelled, n = _Spelled(rows["word"].chunk(0).cast(pa.large_binary()), powers), rows["n"].to_numpy()
        distinct = [_distinct_bits(spelled, n, i) for i in range(8)]
        turns = -(-len(n) // LEARNED_AT_ONCE)
        for turn in zip(*(np.array_split(dice.permutation(len(places)), turns) for places, *_ in distinct)):
            chosen = [[column[own] for column in columns] for columns, own in zip(distinct, turn)]
            found = [_predicted(tables, spelled, n, i, places, zeros, ones, (bit, once)) for i, (places, zeros, ones, bit, once, _) in enumerate(chosen)]
            order = dice.permutation(sum(len(own) for own in turn))
            joined = lambda columns: np.concatenate(columns)[order]
            yield joined([g for g, _ in found]), joined([c[3] for c in chosen]), joined([c[5] for c in chosen]) / mean, joined([x for _, x in found])


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _fitted(words: DataFrame, tables: Broadcast, mean: float) -> tuple[np.ndarray, np.ndarray]:
    """Mixing weights per gate, and how often ones came when the mix said so, from all training words."""

    found = words.mapInArrow(partial(_learned, tables, mean), "cell int, value double").groupBy("cell").agg(F.sum("value")).toArrow()
    learned = GATES * WIDTH * (WIDTH + 1)
    sums = np.zeros(learned + GATES * MARKS * 2)
    sums[found.column(0).to_numpy()] = found.column(1).to_numpy()
    return _averaged(sums[:learned]), _refinement(sums[learned:])


def _learned(tables: Broadcast, mean: float, batches, at_once: int = 4096):
    """A task's mixing weights, learned online, as sums that ``_averaged`` takes; behind them how much weight
    of ones, and of all bits, came at each mark of the mix, which ``_refinement`` takes.

    Every gate steps by its error so far unexplained, scaled by the curvature of what it has seen: early
    steps are large, later ones refine.
    """
    weights, curve = np.tile(_FIRST_WEIGHTS, (GATES, 1)), np.tile(_FIRST_CURVE, (GATES, 1, 1))
    came = np.zeros(GATES * MARKS * 2)
    for gate, bit, weight, inputs in _training_bits(tables.value, mean, batches):
        for at in range(0, len(gate), at_once):
            part = at + np.argsort(gate[at : at + at_once].astype(np.int16), kind="stable")
            own, begin = np.unique(gate[part], return_index=True)
            x, w = inputs[part].astype(np.float64), weight[part]
            said = (x * weights[gate[part]]).sum(1)
            one = _squash(said)
            cell = (gate[part] * MARKS + np.clip(np.rint(said + 12), 0, MARKS - 1).astype(np.int64)) * 2
            came += np.bincount(np.r_[cell, cell + 1], weights=np.r_[bit[part] * w, w], minlength=len(came))
            wrong = np.add.reduceat((w * (bit[part] - one))[:, None] * x, begin)
            bent = (w * np.maximum(one * (1 - one), 0.005))[:, None] * x
            for g, i, j in zip(own.tolist(), begin.tolist(), [*begin[1:].tolist(), len(part)]):
                curve[g] += bent[i:j].T @ x[i:j]
            weights[own] += np.clip(np.linalg.solve(curve[own], wrong[:, :, None])[:, :, 0], -0.1, 0.1)
    curve -= _FIRST_CURVE
    sums = np.r_[np.concatenate([curve, curve @ weights[:, :, None]], axis=2).ravel(), came]
    yield table(_SUMS, cell=np.arange(len(sums)), value=sums)


def _averaged(sums: np.ndarray) -> np.ndarray:
    """The tasks' weights averaged by the curvature of what each has seen."""
    sums = sums.reshape(GATES, WIDTH, WIDTH + 1)
    return np.linalg.solve(sums[:, :, :-1] + _FIRST_CURVE, sums[:, :, -1:] + (_FIRST_CURVE @ _FIRST_WEIGHTS)[:, None])[:, :, 0]


def _refinement(sums: np.ndarray) -> np.ndarray:
    prior = np.stack([_squash(np.linspace(-12, 12, MARKS)) * 20, np.full(MARKS, 20.0)], axis=1)
    came = sums.reshape(GATES, MARKS, 2) + prior
    came = came[:, :, 0] / came[:, :, 1]
    return np.log(came / (1 - came))


def _mix(model: tuple[np.ndarray, np.ndarray], gate: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """The probability of a one."""
    weights, refined = model
    said = (inputs * weights[gate]).sum(1)
    place = np.clip(said + 12, 0, 23.999)
    low = place.astype(np.int64)
    seen = refined[gate, low] * (1 - place + low) + refined[gate, low + 1] * (place - low)
    return np.clip(_squash(0.5 * said + 0.5 * np.where(np.abs(said) < 12, seen, said)), 1e-9, 1 - 1e-9)


def _score_words(tables: Broadcast, model: tuple, batches):
    powers = Powers()
    for rows in _whole_parts(batches):
        spelled, n = _Spelled(rows["word"].chunk(0).cast(pa.large_binary()), powers), rows["n"].to_numpy()
        total = np.zeros(len(n))
        for i in range(8):
            first, inverse, zeros, ones, bit = _beginnings(spelled, n, i)
            one = _mix(model, *_predicted(tables.value, spelled, n, i, first, zeros, ones))
            total += np.bincount(spelled.word, weights=np.log10(np.where(bit == 1, one[inverse], 1 - one[inverse])), minlength=len(n))
        yield table(_SCORED, word_hash=rows["word_hash"].to_numpy(), n=n, total=rows["total"].to_numpy(), log10p=total)


def _places(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Where each hash stands in the sorted ``known``; -1 if it does not."""
    if not len(known):
        return np.full(len(hashes), -1)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[at] == hashes, at, -1)


def _before(at: np.ndarray, row: np.ndarray, size: int, end: int) -> np.ndarray:
    """What stands before each word and, after all words, before each text's end. Texts begin after an end.

    ``at`` has the words of all texts in order, ``row`` their texts.
    """
    before = np.r_[end, at[:-1]][: len(at)]
    before[np.r_[True, row[1:] != row[:-1]][: len(at)]] = end
    upto = np.searchsorted(row, np.arange(size), side="right")
    some = np.diff(np.r_[0, upto]) > 0
    last = np.full(size, end)
    last[some] = at[upto[some] - 1]
    return np.r_[before, last]


def _strength(n: np.ndarray | float) -> np.ndarray | float:
    """The log10 of how many sightings the next word's own probability is worth after a word seen ``n`` times."""
    return np.log10(STRENGTH) + GROWTH * np.log10(np.maximum(n, 1))


def _left(n: np.ndarray, strength: np.ndarray) -> np.ndarray:
    """The log10 of the share that a word seen ``n`` times leaves to the next word's own probability."""
    return strength - np.log10(n + 10**strength)


def _more(met: np.ndarray, strength: np.ndarray, log10p: np.ndarray) -> np.ndarray:
    """What a pair of neighbours met so often adds to the log10 of what the first word leaves to the second."""
    more = np.zeros(len(met))
    some = np.flatnonzero(met)
    more[some] = np.logaddexp(0, (np.log10(met[some]) - strength[some] - log10p[some]) * np.log(10)) / np.log(10)
    return more


def _neighbours(known: np.ndarray, batch: pa.RecordBatch, powers: Powers):
    """Of all words of the texts, and then of all texts' ends: the text, the hash, the place in ``known``, and
    hash and place of the word before."""
    _, _, _, row, hashes = _words_of(batch, powers)
    size, end, at = batch.num_rows, _end_hash(powers), _places(known, hashes)
    end_at = int(_places(known, np.array([end]))[0])
    before = _before(hashes, row, size, end), _before(at, row, size, end_at)
    return np.r_[row, np.arange(size)], np.r_[hashes, np.full(size, end)], np.r_[at, np.full(size, end_at)], *before


def _ask_pairs(known: np.ndarray, parts: int, batches):
    """The pairs of neighbours that end in a known word, a row per block of texts and part of all pairs.

    A row has each pair once, how often it stands in the block and in its training texts, and for each time the text.
    A pair is 22 bits for its second word and 42 for its first: the place of a known word or a hash. One
    more row has the block's documents.
    """
    powers, held, tokens, texts, block = Powers(), [], 0, 0, TaskContext.get().partitionId() << 32
    few = (batch.slice(at, BLOCK_TEXTS) for batch in batches for at in range(0, batch.num_rows, BLOCK_TEXTS))
    for batch in row_slices(few, "text"):
        if held and (tokens > BLOCK_TOKENS or texts + batch.num_rows > BLOCK_TEXTS):
            yield _block(block, parts, held)
            held, tokens, texts, block = [], 0, 0, block + 1
        row, _, at, before, before_at = _neighbours(known, batch, powers)
        first = np.where(before_at >= 0, before_at.astype(np.uint64), before.view(np.uint64) >> np.uint64(23) | np.uint64(1 << 41))
        often = np.flatnonzero(at >= 0)
        pair = at[often].astype(np.uint64) << np.uint64(42) | first[often]
        held.append((pair, (row[often] + texts).astype(np.uint16), *(batch.column(c) for c in ("trains", "doc_id", "tag"))))
        tokens, texts = tokens + len(pair), texts + batch.num_rows
    if held:
        yield _block(block, parts, held)


def _block(block: int, parts: int, held: list) -> pa.RecordBatch:
    pair, text = (np.concatenate(x) for x in list(zip(*held))[:2])
    trains, ids, tags = (pa.chunked_array(x) for x in list(zip(*held))[2:])
    part = (pair % np.uint64(parts)).astype(np.min_scalar_type(parts))
    order = np.argsort(pair)
    order = order[np.argsort(part[order], kind="stable")]
    pair, text, part = pair[order], text[order], part[order]
    begin = np.flatnonzero(np.r_[True, pair[1:] != pair[:-1]][: len(pair)])
    times = np.diff(np.r_[begin, len(pair)]).astype(np.uint32)
    learned = np.add.reduceat(trains.to_numpy().astype(np.uint32)[text], begin) if len(begin) else times
    pair, part = pair[begin], part[begin]
    own, since = np.unique(part, return_index=True)
    cut = lambda values, at: [_packed(values[i:j]) for i, j in zip(at, [*at[1:], len(values)])] + [None]
    return table(
        _ASKED,
        part=[*own.tolist(), block % parts],
        block=[block] * (len(own) + 1),
        pairs=cut(pair, since),
        times=cut(times, since),
        learned=cut(learned.astype(np.uint32), since),
        texts=cut(text, begin[since]),
        ids=[None] * len(own) + [ids.to_pylist()],
        tags=[None] * len(own) + [tags.to_pylist()],
    )


def _packed(values: np.ndarray) -> bytes:
    """All first bytes, then all second ones, and so on: most of the higher ones are zero and compress well."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _unpacked(packed: bytes, kind: type) -> np.ndarray:
    columns = np.frombuffer(packed, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(columns.T).view(kind)[:, 0]


def _together(batches):
    """The rows of each value of the first column, by which they are sorted."""
    rows = (tuple(c[i].as_py() for c in batch.columns) for batch in batches for i in range(batch.num_rows))
    return groupby(rows, itemgetter(0))


def _count_pairs(frequent: pa.Table, rare: float, batches):
    """What the pairs of each part add to the texts of each block. Rows with a block's documents pass through."""
    log10p, strength = frequent["log10p"].to_numpy(), np.append(frequent["strength"].to_numpy(), rare)
    for _, rows in _together(batches):
        asked = []
        for _, block, *columns, ids, tags in rows:
            if ids is None:
                asked.append((block, *(_unpacked(c, kind) for c, kind in zip(columns, (np.uint64, np.uint32, np.uint32, np.uint16)))))
            else:
                yield table(_ADDED, block=[block], texts=[None], sums=[None], ids=[ids], tags=[tags])
        if not asked:
            continue
        pair, inverse = np.unique(np.concatenate([x[1] for x in asked]), return_inverse=True)
        met = np.bincount(inverse, weights=np.concatenate([x[3] for x in asked]))
        first = np.minimum(pair & np.uint64((1 << 42) - 1), np.uint64(len(log10p))).astype(np.int64)
        more, since = _more(met, strength[first], log10p[(pair >> np.uint64(42)).astype(np.int64)]), 0
        for block, own, times, _, texts in asked:
            sums = np.bincount(texts, weights=np.repeat(more[inverse[since : since + len(own)]], times))
            since += len(own)
            some = np.flatnonzero(sums)
            yield table(_ADDED, block=[block], texts=[some.astype(np.uint16).tobytes()], sums=[sums[some].astype(np.float32).tobytes()], ids=[None], tags=[None])


def _add_up(batches):
    """What all pairs of each text add to its score."""
    for _, rows in _together(batches):
        total = np.zeros(BLOCK_TEXTS)
        for _, texts, sums, ids, tags in rows:
            if ids is None:
                total[np.frombuffer(texts, np.uint16)] += np.frombuffer(sums, np.float32)
            else:
                documents = ids, tags
        yield table(_TEXTS, doc_id=documents[0], tag=documents[1], score=total[: len(documents[0])])


def _score_frequent(frequent: pa.Table, rare: float, floor: float, batches):
    """A row per text with the sums over its frequent words, and one per text, other word and word before it."""
    known, n, log10p = (frequent[c].to_numpy() for c in ("word_hash", "n", "log10p"))
    strength, powers = np.append(frequent["strength"].to_numpy(), rare), Powers()
    own = log10p + _left(n, strength[:-1])
    for batch in row_slices(batches, "text"):
        size, (data, offsets) = batch.num_rows, text_buffer(batch.column("text"))
        row, hashes, at, before, before_at = _neighbours(known, batch, powers)
        starts, ends, _ = word_spans(data, offsets)
        length = np.bincount(row, weights=np.r_[ends - starts + 1, np.ones(size, np.int64)], minlength=size)
        often = at >= 0
        place = at[often]
        sums = [np.bincount(row[often], weights=w, minlength=size) for w in (n[place] > 0, np.log10(n[place] + 1) - floor, own[place])]
        row_left, hash_left, first = row[~often], hashes[~often], before_at[~often]
        pair = mixed(before[~often].view(np.uint64) * _STEP + hash_left.view(np.uint64)).view(np.int64)
        by = np.lexsort((pair, row_left))
        row_left, hash_left, pair, first = row_left[by], hash_left[by], pair[by], first[by]
        fresh = np.flatnonzero(np.r_[True, (row_left[1:] != row_left[:-1]) | (pair[1:] != pair[:-1])][: len(by)])
        times = np.diff(np.r_[fresh, len(by)])
        tags, trains = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("tag", "trains"))
        more = np.zeros(len(fresh), np.int64)
        rows, none = np.r_[np.arange(size), row_left[fresh]], np.zeros(size, np.int64)
        yield table(
            _PARTS,
            word_hash=np.r_[mixed(np.arange(size).astype(np.uint64) + tags.astype(np.int64).view(np.uint64)).view(np.int64), hash_left[fresh]],  # spread over tasks
            pair=np.r_[none, pair[fresh]],
            learned=np.r_[none, times * trains[row_left[fresh]].astype(np.int64)],
            strength=np.r_[none, strength[first[fresh]]],
            doc_id=batch.column("doc_id").take(pa.array(rows)),
            tag=tags[rows],
            times=np.r_[none, times],
            rows=np.r_[np.ones(size, np.int64), more],
            tokens=np.r_[np.bincount(row, minlength=size), more],
            bytes=np.r_[length.astype(np.int64), more],
            known=np.r_[sums[0].astype(np.int64), more],
            base=np.r_[sums[1], more],
            score=np.r_[sums[2], more],
        )
