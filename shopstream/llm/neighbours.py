"""Nearest vectors by a permutation index.

A few vectors serve as pivots.  Every vector is described by the order in which it sees them,
nearest first, and is posted under its nearest pivots together with their ranks.  A query reads the
lists of its own nearest pivots and adds up how far the ranks differ (Spearman's footrule).  The
vectors with the smallest sums are candidates, and their inner products decide.

The index is split into blocks of vectors that fit a task, and so are the queries; every pair of
blocks is one task's work.  Equal vectors are indexed once with their smallest ids.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.storage import kept

#: Pivots, how many of them a vector is posted under, and how many lists a query reads.
PIVOTS, POSTED, READ = 256, 128, 32
#: The share of a block that is ranked by inner product, and the least number of vectors.
SHARE, LEAST = 0.12, 1000
INDEX_BLOCK, QUERY_BLOCK = 16_384, 4096

_FOUND = "query_id long, ids array<long>, score double"
_SCHEMA = pa.schema([("query_id", pa.int64()), ("ids", pa.list_(pa.int64())), ("score", pa.float64())])


def _matrix(table: pa.Table) -> np.ndarray:
    column = table.column("vector").combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _orders(vectors: np.ndarray, pivots: np.ndarray, size: int) -> np.ndarray:
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :size]


def inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products summed in the order of the components, so equal vectors get equal values."""
    total = np.zeros(len(vectors))
    for column, value in zip(vectors.T, query):
        total += column * value
    return total


def search_block(vectors: np.ndarray, queries: np.ndarray, pivots: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query the places and inner products of its ``k`` nearest found, nearest first."""
    orders = _orders(vectors, pivots, POSTED)
    flat = np.argsort(orders.ravel(), kind="stable")
    lists = np.searchsorted(orders.ravel()[flat], np.arange(len(pivots) + 1))
    members, ranks = flat // orders.shape[1], (flat % orders.shape[1]).astype(np.int32)
    wanted = min(len(vectors), max(LEAST, k, int(SHARE * len(vectors))))
    found = []
    for query, order in zip(queries, _orders(queries, pivots, READ)):
        near = np.arange(len(vectors))
        if wanted < len(vectors):
            saved = np.zeros(len(vectors), np.int32)
            for rank, pivot in enumerate(order):
                part = slice(lists[pivot], lists[pivot + 1])
                saved[members[part]] += POSTED - np.abs(ranks[part] - rank)
            near = np.sort(np.argpartition(-saved, wanted - 1)[:wanted])
        rough = vectors[near] @ query
        if k < len(near):
            least = np.partition(rough, len(near) - k)[len(near) - k]
            near = near[rough >= least - 1e-9 * max(1.0, abs(least))]
        exact = inner_products(vectors[near], query)
        best = np.lexsort((near, -exact))[:k]
        found.append((near[best], exact[best]))
    return found


def nearest(vectors: DataFrame, queries: DataFrame, *, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries``.

    Both tables have the id and vector columns; a query's own id is never among its results.
    Returns ``query_id, rank`` (from 1), ``id_column`` and ``score``, the inner product in double
    precision of the vectors as given; ties go to the smaller id.  Vectors that are null, zero,
    of another length than most pivots, or hold null or non-finite components take no part.
    """
    def clean(df: DataFrame) -> DataFrame:
        vector = F.col(vector_column)
        bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
        return df.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector")).where(
            vector.isNotNull() & ~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0)
        )

    rows = clean(vectors)
    # More copies of a vector than k, and the query itself, can't be among k results.
    few = rows.withColumn("n", F.row_number().over(Window.partitionBy("vector").orderBy("id"))).where(F.col("n") <= k + 1)
    distinct = kept(few.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")).withColumn("id", F.col("ids")[0]), "vectors")
    chosen = [r["vector"] for r in distinct.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).select("vector").collect()]
    width = max((len(v) for v in chosen), key=[len(v) for v in chosen].count, default=1)
    pivots = np.array([v for v in chosen if len(v) == width], np.float64).reshape(-1, width)
    pivots /= np.maximum(np.linalg.norm(pivots, axis=1, keepdims=True), 1e-300)
    distinct = distinct.where(F.size("vector") == width)
    asked = clean(queries).where(F.size("vector") == width)
    index_blocks, query_blocks = (-(-df.count() // size) or 1 for df, size in ((distinct, INDEX_BLOCK), (asked, QUERY_BLOCK)))
    block = lambda n, salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    index = distinct.select("id", "ids", "vector", block(index_blocks, 1).alias("i"), every(query_blocks).alias("q"))
    asked = asked.select("id", "vector", every(index_blocks).alias("i"), block(query_blocks, 2).alias("q"))

    def run(index: pa.Table, asked: pa.Table) -> pa.Table:
        if not index.num_rows or not asked.num_rows:
            return _SCHEMA.empty_table()
        index = index.sort_by("id")
        ids, numbers = index.column("ids").combine_chunks(), asked.column("id").to_pylist()
        found = search_block(_matrix(index), _matrix(asked), pivots, k + 1)
        return pa.table([
            pa.array(np.repeat(numbers, [len(p) for p, _ in found])), ids.take(pa.array(np.concatenate([p for p, _ in found]))),
            pa.array(np.concatenate([s for _, s in found])),
        ], schema=_SCHEMA)

    found = index.groupBy("i", "q").cogroup(asked.groupBy("i", "q")).applyInArrow(run, _FOUND)
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    return (
        found.select("query_id", F.explode("ids").alias("id"), "score").where("id != query_id")
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_column), "score")
    )
