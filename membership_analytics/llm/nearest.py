"""Nearest vectors by collision counting on sorted random projections."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A tile compares up to so many queries with so many rows.
TILE_QUERIES, TILE_ROWS = 4096, 1 << 15
PROJECTIONS = 48
#: Search radii on unit vectors, which lie at most 2 apart; the last window holds everything.
RADII = [0.1 * 1.3**i for i in range(12)] + [np.inf]
#: A vector at the search radius collides in a projection with the chance of one standard deviation.
#: This many collisions are reached by all but about one in fifty such vectors.
_CHANCE = math.erf(1 / math.sqrt(2))
THRESHOLD = int(PROJECTIONS * _CHANCE - 2 * math.sqrt(PROJECTIONS * _CHANCE * (1 - _CHANCE)))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows by cosine of every row for which ``is_query`` holds.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``: the cosine in double precision on
    the vectors as given, ties to the smaller number. A query is never its own neighbour. Vectors that
    are null, empty, zero or hold a null or non-finite component take no part; vectors of different
    lengths are never compared. Rows repeated under one number count once (the least vector).

    Queries and rows are dealt into tiles. In a tile every projection keeps its rows in a sorted array;
    a window around the query's own projection widens from radius to radius, rows are counted as the
    windows reach them, and those with enough collisions are compared exactly. The search ends when
    ``k`` rows lie within the radius. The last radius reaches everything, so no query stays short.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("v"), is_query.alias("asks"))
    rows = rows.where("vec_id is not null and size(v) > 0").groupBy("vec_id").agg(F.min("v").alias("v"), F.max("asks").alias("asks"))
    total, queries = rows.agg(F.count("*"), F.count_if("asks")).first()
    row_tiles, query_tiles = max(1, -(-total // TILE_ROWS)), max(1, -(-queries // TILE_QUERIES))
    deal = lambda tiles: F.pmod(F.xxhash64("vec_id"), F.lit(tiles)).cast("int")
    every = lambda tiles: F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))
    asked = rows.where("asks").select("vec_id", "v", F.lit(True).alias("asks"), deal(query_tiles).alias("q"), every(row_tiles).alias("r"))
    asked = asked.union(rows.select("vec_id", "v", F.lit(False), every(query_tiles), deal(row_tiles)))
    tiles = asked.groupBy("q", "r", F.size("v").alias("width"))

    def search(tile: pa.Table) -> pa.Table:
        return _search(k, tile)

    found = tiles.applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search(k: int, tile: pa.Table) -> pa.Table:
    tile = tile.combine_chunks()
    ids, asks = tile["vec_id"].to_numpy(), tile["asks"].to_numpy()
    v = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in tile["v"].chunks]).reshape(len(ids), -1)
    usable = np.isfinite(v).all(1) & (v != 0).any(1)
    ids, asks, v = ids[usable], asks[usable], v[usable]
    found = list(search_tile(ids[asks], v[asks], ids[~asks], v[~asks], k)) if len(ids) else []
    query, vec, score = (np.concatenate(x) for x in zip(*found)) if found else ([], [], [])
    return pa.table({"query_id": pa.array(query, pa.int64()), "vec_id": pa.array(vec, pa.int64()), "score": pa.array(score, pa.float64())})


def _scaled(v: np.ndarray) -> np.ndarray:
    """Vectors divided by a power of two each, which keeps cosines exact and squares within range."""
    return np.ldexp(v, -np.frexp(np.abs(v).max(1, keepdims=True))[1])


def search_tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int):
    """For each query: its number repeated, its nearest rows found, and their cosines."""
    if not len(query_ids) or not len(ids):
        return
    rows, queries = _scaled(rows), _scaled(queries)
    norms, query_norms = np.sqrt((rows * rows).sum(1)), np.sqrt((queries * queries).sum(1))
    directions = np.random.default_rng(7).standard_normal((rows.shape[1], PROJECTIONS))
    placed, asked = (rows / norms[:, None]) @ directions, (queries / query_norms[:, None]) @ directions
    order = np.argsort(placed, axis=0).T.astype(np.int32)
    placed = np.take_along_axis(placed.T, order, axis=1)
    low, high = (np.stack([[np.searchsorted(p, a + sign * r, side) for p, a in zip(placed, asked.T)] for r in RADII]).transpose(2, 0, 1) for sign, side in ((-1, "left"), (1, "right")))
    for q, number in enumerate(query_ids):
        hits = np.zeros(len(ids), np.int64)
        waiting = ids != number
        near, cosines = np.zeros(0, np.int64), np.zeros(0)
        begin = end = low[q, 0]
        for radius, new_begin, new_end in zip(RADII, low[q], high[q]):
            reached = [o[i:j] for o, i, j in zip(order, new_begin, begin)] + [o[i:j] for o, i, j in zip(order, end, new_end)]
            begin, end = new_begin, new_end
            hits += np.bincount(np.concatenate(reached), minlength=len(ids))
            fresh = np.flatnonzero((hits >= THRESHOLD) & waiting)
            if len(fresh):
                waiting[fresh] = False
                exact = (rows[fresh] * queries[q]).sum(1) / (norms[fresh] * query_norms[q])
                near, cosines = np.concatenate([near, fresh]), np.concatenate([cosines, exact])
                best = np.lexsort((ids[near], -cosines))[:k]
                near, cosines = near[best], cosines[best]
            if len(near) == k and 2 - 2 * cosines[-1] <= radius * radius:
                break
        yield np.full(len(near), number), ids[near], cosines
