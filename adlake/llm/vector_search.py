"""Exact top-k search by inner product over norm-bucketed vectors.

Candidates are sorted by length and cut into buckets. For a bucket, the score that a
query must still beat, divided by both lengths, is a local cosine threshold. Above 1 no
vector of the bucket (or of any later, shorter one) can qualify: length pruning. Where it is
high, a vector's coordinate along the query's largest axis decides whether it can
qualify: coordinate pruning. What is left is verified by exact integer products.

Queries and candidates meet in blocks of bounded size, one task for each pair of blocks;
every block returns its best k, and a last aggregate merges them.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_HIGH_COSINE = 0.8
_LARGEST = 2.0**53
_LONGEST = 2**63 - 1


def quantised(vectors: DataFrame, scale: float, *, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """``(vec_id, vector)`` with each component x as floor(scale * x), computed in doubles.

    Null vectors, empty ones and those with a null or non-finite component are left out.
    """
    x = F.col(embedding).cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return (vectors.where(finite & (F.size(x) > 0) & F.col(vec_id).isNotNull())
            .select(F.col(vec_id).alias("vec_id"),
                    F.transform(x, lambda v: _whole(v * F.lit(float(scale)))).alias("vector")))


def _whole(x: Column) -> Column:
    """The floor of a double as a double; from 2**53 on doubles are whole, and they end before infinity."""
    end = F.lit(sys.float_info.max)
    return F.when(F.abs(x) < _LARGEST, F.floor(x).cast("double")).otherwise(F.greatest(-end, F.least(end, x)))


def _matrix(table: pa.Table) -> np.ndarray:
    column = table["vector"].combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def block_top_k(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int,
                bucket: int = 2048) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, id, score) of each query's k best vectors; ties go to smaller ids, a query never finds itself.

    Products must stay below 2**53 over the number of vectors; see ``long_top_k`` for others.
    """
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    lengths, query_lengths = np.linalg.norm(vectors, axis=1), np.linalg.norm(queries, axis=1)
    by_length = np.argsort(-lengths, kind="stable")
    # Keys order by score, then by smaller id: unique whole numbers, so a partition is exact.
    none = -int(_LARGEST)
    best = np.full((len(queries), k), none, np.int64)
    axis = np.abs(queries).argmax(axis=1)
    along = queries[np.arange(len(queries)), axis] / np.maximum(query_lengths, 1e-300)
    for start in range(0, len(ids), bucket):
        rows = by_length[start:start + bucket]
        least = best.min(axis=1)
        needed = np.where(least == none, -np.inf, (least // len(ids)).astype(float))
        with np.errstate(divide="ignore", invalid="ignore"):
            cosine = np.where(query_lengths * lengths[rows[0]] > 0, needed / (query_lengths * lengths[rows[0]]),
                              np.where(needed > 0, np.inf, -np.inf))
        open_ = np.flatnonzero(cosine <= 1 + 1e-9)
        if not len(open_):
            continue
        steep = open_[cosine[open_] >= _HIGH_COSINE]
        for part, prune in ((np.setdiff1d(open_, steep), False), (steep, True)):
            if not len(part):
                continue
            use = rows
            if prune:
                unit = vectors[rows] / np.maximum(lengths[rows], 1e-300)[:, None]
                v, q = unit[:, axis[part]].T, along[part][:, None]
                bound = v * q + np.sqrt(np.maximum(0, 1 - v * v)) * np.sqrt(np.maximum(0, 1 - q * q))
                use = rows[(bound >= cosine[part][:, None] - 1e-9).any(axis=0)]
            keys = (queries[part] @ vectors[use].T).astype(np.int64) * len(ids) + (len(ids) - 1 - use)
            keys[ids[use] == query_ids[part][:, None]] = none
            hopeful = np.flatnonzero((keys > least[part][:, None]).any(axis=1))
            both = np.concatenate((best[part[hopeful]], keys[hopeful]), axis=1)
            best[part[hopeful]] = np.partition(both, both.shape[1] - k, axis=1)[:, -k:]
    at, column = np.nonzero(best != none)
    keys = best[at, column]
    return query_ids[at], ids[len(ids) - 1 - keys % len(ids)], keys // len(ids)


def long_top_k(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
               k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As ``block_top_k``, one query at a time in whole numbers of any size; scores end at 64 bits."""
    found, whole = [], {}
    with np.errstate(over="ignore"):
        longest = max(np.linalg.norm(vectors, axis=1).max(initial=0), 1)
        reach = np.maximum(np.linalg.norm(queries, axis=1), 1) * longest
    for query_id, query, most in zip(query_ids, queries, reach):
        kind = np.int64 if most < 2.0**62 else object
        if kind not in whole:
            whole[kind] = np.array([[int(x) for x in v] for v in vectors], kind)
        scores = whole[kind] @ np.array([int(x) for x in query], kind)
        others = np.flatnonzero(ids != query_id)
        if kind is np.int64 and len(others) > k:
            others = others[scores[others] >= np.partition(scores[others], -k)[-k]]
        best = sorted(others, key=lambda i: (-scores[i], ids[i]))[:k]
        found += [(query_id, ids[i], max(-_LONGEST, min(_LONGEST, int(scores[i])))) for i in best]
    return tuple(np.array(c, np.int64) for c in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


def any_top_k(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
              k: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Lists that together hold each query's k best vectors: very long vectors are searched apart."""
    limit = (_LARGEST / max(len(ids), 1)) ** 0.5
    with np.errstate(over="ignore"):
        long_query, long = (np.linalg.norm(m, axis=1) >= limit for m in (queries, vectors))
    pairs = ((block_top_k, ~long_query, ~long), (long_top_k, ~long_query, long), (long_top_k, long_query, np.ones(len(ids), bool)))
    return [search(query_ids[q], queries[q], ids[v], vectors[v], k) for search, q, v in pairs if q.any() and v.any()]


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 20, *, query_block: int = 4096,
          candidate_block: int = 32768) -> DataFrame:
    """Each query's k highest inner products: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``vector`` (an array of whole doubles, as ``quantised``
    gives). Ties go to the smaller id; a query does not find rows with its own id. With fewer
    than k candidates all are returned. Vectors meet only those of the same dimension.
    Repeated rows of one id and vector count once. A score beyond 64 bits is given as the largest number of that size.
    """
    sides = [df.dropDuplicates(["vec_id", "vector"]).withColumn("d", F.size("vector")) for df in (queries, candidates)]
    n_queries, n_candidates = (max(1, -(-df.count() // size)) for df, size in zip((queries, candidates),
                                                                                  (query_block, candidate_block)))
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = sides[0].withColumn("q", block(n_queries)).withColumn("c", every(n_candidates))
    right = sides[1].withColumn("c", block(n_candidates)).withColumn("q", every(n_queries))

    def search(asked: pa.Table, among: pa.Table) -> pa.Table:
        found = []
        if asked.num_rows and among.num_rows:
            found = any_top_k(asked["vec_id"].to_numpy(), _matrix(asked), among["vec_id"].to_numpy(), _matrix(among), k)
        columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, np.int64)] * 3
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    found = (left.groupBy("q", "c", "d").cogroup(right.groupBy("q", "c", "d"))
             .applyInArrow(search, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
