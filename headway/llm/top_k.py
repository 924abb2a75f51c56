"""Exact nearest vectors by inner product, without computing most products.

Vectors lie in blocks of bounded size, stored by dimension.  For each query, a
block adds up the products of a few dimensions at a time.  What the remaining
dimensions can still add is at most the product of both vectors' remaining norms;
candidates that cannot reach the best ones any more leave, and the rest are moved
together before the next dimensions follow.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway.llm.tables import read_table, stored_with_row_id

BLOCK_ROWS = 4096
DIMENSIONS_AT_ONCE = 16
QUERY_EVERY = 50
TOP = 5


def quantised(vectors: DataFrame) -> DataFrame:
    """(row_id, vec_id, v), stored: each component rounded down to a multiple of 1/256, which
    a double holds exactly, and a number that tells rows apart.

    Vectors that are null, or hold a null, NaN or infinite component, take no part.
    """
    whole = lambda x: F.abs(x) >= float(1 << 44)  # doubles of this size are multiples of 1/256 already
    value = F.transform("embedding", lambda x: F.when(whole(x), x.cast("double")).otherwise(F.floor(256 * x.cast("double")) / 256))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = vectors.filter(F.col("embedding").isNotNull() & F.coalesce(usable, F.lit(False)))
    return stored_with_row_id(vectors.select(F.col("vec_id").cast("long"), value.alias("v")), "quantised")[0]


def _rest_norms(vectors: np.ndarray, cuts: range) -> list[np.ndarray]:
    """Norm of what follows each group of dimensions (rows)."""
    squares = vectors.astype(np.float64) ** 2
    return [np.sqrt(squares[at + cuts.step :].sum(axis=0)) for at in cuts]


def best_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, block: np.ndarray, top: int, step: int = DIMENSIONS_AT_ONCE) -> Iterator[tuple[int, int, int]]:
    """(query, vector, score) of each query's ``top`` best in a block.

    ``queries`` and ``block`` hold whole numbers, with a row for each dimension.
    """
    if len(block) * float(np.abs(block).max(initial=0)) * float(np.abs(queries).max(initial=0)) < 2**53:
        queries, block = queries.astype(np.float64), block.astype(np.float64)  # exact, and much faster
    cuts = range(0, max(len(block), 1), step)
    rest_query, rest_block = _rest_norms(queries, cuts), _rest_norms(block, cuts)
    begun = queries[:step].T @ block[:step]
    for q, query_id in enumerate(query_ids):
        alive = np.flatnonzero(ids != query_id)
        score = begun[q, alive]
        for k, at in enumerate(cuts):
            if k:
                score = score + queries[at : at + step, q] @ block[at : at + step, alive]
            if len(alive) > top:
                reach = rest_query[k][q] * rest_block[k][alive] * (1 + 1e-9)
                stay = score + reach >= np.partition(score - reach, -top)[-top]
                if stay.mean() < 0.9:  # moving the candidates together must pay
                    alive, score = alive[stay], score[stay]
        for i in np.lexsort((ids[alive], -score))[:top]:
            yield query_id, ids[alive[i]], int(score[i])


def _as_integers(vectors: np.ndarray) -> np.ndarray:
    """256 times each component, as Python integers."""
    ratios = map(float.as_integer_ratio, vectors.ravel().tolist())
    return np.array([n * 256 // d for n, d in ratios] + [None], object)[:-1].reshape(vectors.shape)


def best_of_any_size(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, block: np.ndarray, top: int) -> Iterator[tuple[int, int, int]]:
    """As ``best_in_block``, for (vectors, dimensions) of any size in 1/256: scores that do not fit 64 bits are left out."""
    if not len(query_ids) or not len(ids):
        return
    block = _as_integers(block)
    for query_id, query in zip(query_ids, queries):
        scores = block @ _as_integers(query)
        fit = ((-score, i, score) for i, score in zip(ids, scores) if i != query_id and -(1 << 63) <= score < 1 << 63)
        for _, i, score in heapq.nsmallest(top, fit):
            yield query_id, i, score


def best_of_all(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, block: np.ndarray, top: int) -> Iterator[tuple[int, int, int]]:
    """At least each query's ``top`` best of (vectors, dimensions) in 1/256.  Only products
    with vectors so large that a sum could pass 64 bits are worked out in Python integers."""
    most = math.isqrt((1 << 62) // max(block.shape[1], 1)) / 256
    small_query, small = (np.abs(x).max(axis=1, initial=0) <= most for x in (queries, block))
    whole = lambda x: np.ascontiguousarray((256 * x).astype(np.int64).T)
    if small_query.any() and small.any():
        yield from best_in_block(query_ids[small_query], whole(queries[small_query]), ids[small], whole(block[small]), top)
    yield from best_of_any_size(query_ids[small_query], queries[small_query], ids[~small], block[~small], top)
    yield from best_of_any_size(query_ids[~small_query], queries[~small_query], ids, block, top)


def _matrix(rows: pa.Table) -> np.ndarray:
    """The vectors of at least one row, all of as many dimensions."""
    return pc.list_flatten(rows["v"]).to_numpy().reshape(len(rows), rows["dimensions"][0].as_py())


def top_k(queries: DataFrame, vectors: DataFrame, top: int = TOP, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query its ``top`` best among all other
    vectors of as many dimensions; equal scores by smaller vec_id.  Scores are inner
    products in units of 1/256 of each side; those that do not fit 64 bits do not count.

    Both sides are rows of one ``quantised`` table, dealt into blocks; every block of
    queries meets every block of vectors in a task of its own.  A query leaves out its own
    row only: rows that share its vec_id are candidates, and each has a ranking of its own
    if it is a query.  A null vec_id comes after all others.
    """
    n_queries, n_vectors = (max(1, -(-df.count() // block_rows)) for df in (queries, vectors))

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        df = df.withColumn(own, F.pmod(F.xxhash64("row_id"), F.lit(blocks))).withColumn("dimensions", F.size("v"))
        return df.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<long>")))

    def search(q: pa.Table, v: pa.Table) -> pa.Table:
        if not len(q) or not len(v):  # such a side may lack its columns
            return pa.table({c: pa.array([], pa.int64()) for c in found_columns})
        v = v.sort_by([("vec_id", "ascending"), ("row_id", "ascending")])  # equal scores then go by place; nulls are last
        own = pd.Index(v["row_id"].to_numpy()).get_indexer(q["row_id"].to_numpy())
        names = np.where(own < 0, len(v) + np.arange(len(q)), own)  # a query is named by its own place, if it has one here
        query_at = dict(zip(names.tolist(), range(len(q))))
        found = [(query_at[int(n)], int(at), score) for n, at, score in best_of_all(names, _matrix(q), np.arange(len(v)), _matrix(v), top)]
        of, at, score = (pa.array(x, pa.int64()) for x in (zip(*found) if found else ([], [], [])))
        columns = [q["row_id"].take(of), q["vec_id"].take(of), v["row_id"].take(at), v["vec_id"].take(at), score]
        return pa.table(columns, found_columns)

    found_columns = ["query_row", "query_id", "row_id", "vec_id", "score"]
    cell = ["dimensions", "of_queries", "of_vectors"]
    left = dealt(queries, "of_queries", n_queries, "of_vectors", n_vectors).groupBy(*cell)
    right = dealt(vectors, "of_vectors", n_vectors, "of_queries", n_queries).groupBy(*cell)
    found = left.cogroup(right).applyInArrow(search, ", ".join(f"{c} long" for c in found_columns))
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), F.col("vec_id").asc_nulls_last(), "row_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one."""
    vectors = quantised(read_table(spark, data_dir, "embeddings"))
    return top_k(vectors.filter(F.col("vec_id") % QUERY_EVERY == 0), vectors)
