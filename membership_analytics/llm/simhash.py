"""Near-duplicate documents by the bits of their SimHash fingerprints."""

from __future__ import annotations

import re
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from membership_analytics.llm.batches import WORD_BYTES, settled, table
from membership_analytics.llm.components import connected_components

_WORD = re.compile(WORD_BYTES)
#: Node pairs handled at once in a trie; more wait their turn, so that memory stays bounded.
FRONTIER = 1 << 19


def simhash_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per input row: ``doc_id``, ``fingerprint`` (long) and ``component_id``.

    A fingerprint bit is set when it is set in over half of the XXH64 hashes of the text's shingles
    (repeats included, A-Z lower-cased; a shorter text is one shingle). Fingerprints that differ in
    at most ``max_bits`` bits are linked; ``component_id`` is the smallest document number reachable
    over links. Null and wordless texts have fingerprint 0 and are linked like any other. Repeated
    rows stay repeated and share a component; a row without a number links nothing; other columns are
    ignored; an empty table gives none.

    Only distinct fingerprints are compared. By the pigeonhole principle two linked ones agree in
    one of ``max_bits + 1`` blocks of bits, and once more within the rest, which gives the keys that
    bring them together; below a key a binary trie joined with itself finds the links.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    rows = settled(rows.mapInArrow(partial(_fingerprints, shingle_words), "doc_id long, fingerprint long"))
    nodes = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    keyed = nodes.where("node is not null").withColumn("key", F.explode(F.array(*_keys("fingerprint", max_bits)))).repartition("key").sortWithinPartitions("key", "fingerprint")
    found = connected_components(keyed.mapInArrow(partial(_links, max_bits), "a long, b long"))
    nodes = nodes.join(found, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return rows.join(nodes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of one text as an unsigned number."""
    words = _WORD.findall((text or "").encode("utf-8", "surrogatepass").lower())
    if not words:
        return 0
    line, ends = b" ".join(words), np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    width = min(shingle_words, len(words))
    starts = [0, *(ends[: len(words) - width] + 1).tolist()]
    one = xxhash.xxh64_intdigest
    hashes = np.fromiter((one(line[i:j], 42) for i, j in zip(starts, ends[width - 1 :].tolist())), ">u8", len(starts))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def _fingerprints(shingle_words: int, batches):
    schema = pa.schema([("doc_id", pa.int64()), ("fingerprint", pa.int64())])
    for batch in batches:
        prints = np.fromiter((fingerprint(x.as_py(), shingle_words) for x in batch.column("text")), np.uint64, batch.num_rows)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], schema=schema)


def _keys(column: str, max_bits: int) -> list:
    """Key columns of which two fingerprints with at most ``max_bits`` differing bits share one."""

    def blocks(bits: list[int]) -> list[list[int]]:
        return [x.tolist() for x in np.array_split(np.array(bits), max_bits + 1)]

    def taken(bits: list[int]):  # bits lie in at most two runs
        runs = np.split(np.array(bits), np.flatnonzero(np.diff(bits) != 1) + 1)
        value = F.lit(0).cast("long")
        for run in (r for r in runs if len(r)):
            part = F.shiftrightunsigned(F.col(column), int(run[0])).bitwiseAND(F.lit((1 << len(run)) - 1).cast("long"))
            value = F.shiftleft(value, len(run)).bitwiseOR(part)
        return value

    keys = []
    for i, block in enumerate(blocks(list(range(64)))):
        rest = [x for x in range(64) if x not in block]
        for j, inner in enumerate(blocks(rest)):
            low = F.shiftleft(taken(block), len(inner)).bitwiseOR(taken(inner))
            keys.append(F.xxhash64(F.lit(i * (max_bits + 1) + j), low))
    return keys


def _links(max_bits: int, batches):
    """Links enough to connect what is connected below each key, from rows sorted by key."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])
    left = None
    for batch in batches:
        rows = np.stack([batch.column(n).to_numpy(zero_copy_only=False) for n in ("key", "fingerprint", "node")])
        rows = rows if left is None else np.concatenate([left, rows], axis=1)
        last = int(np.searchsorted(rows[0], rows[0, -1])) if rows.shape[1] else 0
        left = rows[:, last:]
        if last:
            a, b = trie_links(*rows[:, :last], max_bits)
            yield table(schema, a=a, b=b)
    if left is not None and left.shape[1] > 1:
        a, b = trie_links(*left, max_bits)
        yield table(schema, a=a, b=b)


def trie_links(key: np.ndarray, prints: np.ndarray, nodes: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning set of links between nodes under the same key with close fingerprints.

    The sorted fingerprints of a key are the leaves of a binary trie, its nodes runs of leaves. Pairs
    of nodes are followed down together with the number of bits in which their paths differ, and
    dropped beyond ``max_bits``. A first walk with one bit allowed joins most of a cluster; the full
    walk then skips node pairs whose leaves all belong together already.
    """
    prints = prints.view(np.uint64)
    order = np.lexsort((prints, key))
    key, prints, nodes = key[order], prints[order], nodes[order]
    fresh = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    ends = np.r_[fresh[1:], len(key)]
    roots = np.stack([fresh, ends])[:, ends - fresh > 1]
    label = np.arange(len(key))
    if not roots.shape[1]:
        return nodes[:0], nodes[:0]
    set_before = [np.r_[0, np.cumsum((prints >> np.uint64(63 - depth)) & np.uint64(1), dtype=np.int64)] for depth in range(64)]
    for allowed in sorted({min(1, max_bits), max_bits}):
        changes = np.cumsum(np.r_[0, label[1:] != label[:-1]])
        work = [(0, np.concatenate([roots, roots, np.zeros((1, roots.shape[1]), np.int64)]))]
        while work:
            depth, pairs = work.pop()
            if pairs.shape[1] > FRONTIER:
                half = pairs.shape[1] // 2
                work += [(depth, pairs[:, :half]), (depth, pairs[:, half:])]
                continue
            a, a_end, b, b_end, differ = pairs
            joined = (changes[a_end - 1] == changes[a]) & (changes[b_end - 1] == changes[b]) & (label[a] == label[b])
            pairs = pairs[:, ~joined]
            a, a_end, b, b_end, differ = pairs
            leaves = (a_end - a == 1) & (b_end - b == 1)
            if leaves.any():
                x, y = a[leaves], b[leaves]
                near = np.bitwise_count(prints[x] ^ prints[y]) <= allowed
                label = _merge(label, x[near], y[near])
                pairs = pairs[:, ~leaves]
            if not pairs.shape[1] or depth == 64:
                continue
            a, a_end, b, b_end, differ = pairs
            count = set_before[depth]
            a_mid, b_mid = a_end - count[a_end] + count[a], b_end - count[b_end] + count[b]
            apart = a != b
            below = [
                np.stack([a, a_mid, b, b_mid, differ]),
                np.stack([a_mid, a_end, b_mid, b_end, differ]),
                np.stack([a, a_mid, b_mid, b_end, differ + 1]),
                np.stack([a_mid, a_end, b, b_mid, differ + 1])[:, apart],
            ]
            pairs = np.concatenate(below, axis=1)
            a, a_end, b, b_end, differ = pairs
            kept = (a_end > a) & (b_end > b) & (differ <= allowed) & ~((a == b) & (a_end - a == 1))
            if kept.any():
                work.append((depth + 1, pairs[:, kept]))
    moved = np.flatnonzero(label != np.arange(len(label)))
    return nodes[moved], nodes[label[moved]]


def _merge(label: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Labels after joining leaves ``x`` and ``y``; a label is a leaf that has itself as its label."""
    label = label.copy()
    while True:
        p, q = label[x], label[y]
        open_ = p != q
        if not open_.any():
            return label
        x, y, p, q = x[open_], y[open_], p[open_], q[open_]
        np.minimum.at(label, np.maximum(p, q), np.minimum(p, q))
        while (label[label] != label).any():
            label = label[label]
