"""Exact top-k search by inner product with Fagin's threshold algorithm.

Vectors are dealt into blocks of bounded size. Where a block of queries meets a
block of candidates, the candidates are sorted once per dimension. The lists are
read from both ends, deeper each turn, and every candidate met is scored in full.
The values at the current depth bound the score of all others: a query stops when
that bound is below its k-th score. A last step merges the blocks' best.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors per block, on average.
BLOCK_ROWS = 8192
SCHEMA = "query_id long, vec_id long, score long"


def threshold_top_k(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, candidate ids and scores of each query's ``k`` best among ``rows``,
    ties to the smaller id, without the query's own id."""
    by_id = np.argsort(ids, kind="stable")
    rows, ids = rows[by_id], ids[by_id]
    lists = np.argsort(rows, axis=0, kind="stable")
    rising, falling = np.maximum(queries, 0), np.minimum(queries, 0)
    active, depth, found = np.arange(len(queries)), 16, []
    while len(active):
        depth = min(depth * 4, len(rows))
        seen = np.unique(np.concatenate([lists[:depth], lists[len(rows) - depth:]]))
        scores = queries[active] @ rows[seen].T
        scores[query_ids[active, None] == ids[seen]] = -np.inf
        if len(seen) > k:
            kth = np.partition(scores, len(seen) - k, axis=1)[:, len(seen) - k]
            low, high = (np.take_along_axis(rows, lists[i:i + 1 or None], 0)[0] for i in (depth - 1, len(rows) - depth))
            done = kth > rising[active] @ high + falling[active] @ low
        else:
            kth, done = np.full(len(active), -np.inf), np.zeros(len(active), bool)
        if len(seen) == len(rows):
            done[:] = True
        q, c = np.nonzero((scores[done] >= kth[done, None]) & np.isfinite(scores[done]))
        s = scores[done][q, c]
        order = np.lexsort((c, -s, q))  # seen is in id order, so c breaks ties
        q, c, s = q[order], c[order], s[order]
        first = np.searchsorted(q, q)
        best = np.arange(len(q)) - first < k
        found.append((query_ids[active[done]][q[best]], ids[seen][c[best]], s[best]))
        active = active[~done]
    return tuple(np.concatenate(x) for x in zip(*found))


def _matrix(vectors: pd.Series) -> np.ndarray:
    """Rows of equal width; shorter vectors count as zero where they end."""
    out = np.zeros((len(vectors), max(map(len, vectors), default=0)))
    for row, v in zip(out, vectors):
        row[:len(v)] = v
    return out


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 20, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Per query ``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of the ``k``
    candidates with the largest inner product, ties to the smaller id.

    Both inputs have ``vec_id`` and ``vector`` (doubles holding whole numbers). Scores
    are exact while they stay below 2^53. A candidate with the query's id is left
    out; vectors that are null or hold null or non-finite components take no part.
    """
    usable = F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sides = []
    for side in (queries, candidates):
        side = side.select("vec_id", "vector").where(usable)
        n = max(1, -(-side.count() // block_rows))
        sides.append((side.withColumn("own", F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")), n))
    (asked, n_asked), (others, n_others) = sides
    meet = lambda df, n, names: df.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(n - 1)))) \
        .select(F.col("own").alias(names[0]), F.col("other").alias(names[1]), "vec_id", "vector")

    def search(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        if q.empty or c.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        both = _matrix(pd.concat([q["vector"], c["vector"]]))
        found = threshold_top_k(both[:len(q)], q["vec_id"].to_numpy(), both[len(q):], c["vec_id"].to_numpy(), k)
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), found))).astype("int64")

    best = meet(asked, n_others, ("a", "b")).groupBy("a", "b") \
        .cogroup(meet(others, n_asked, ("b", "a")).groupBy("a", "b")).applyInPandas(search, SCHEMA)
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
