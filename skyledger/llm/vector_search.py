"""Exact highest inner products by pruning whole blocks of vectors.

The dimensions of a vector are its terms.  Vectors are dealt into shards of
bounded size, and a shard's vectors are ordered so that similar ones lie
together and cut into blocks.  A block knows the largest and smallest value of
each term; summed over a query's terms they bound every score in the block.  For
each query the blocks are scored in the order of that bound, through the block's
own vectors, until the bound falls below the k-th best score so far.  Each shard
returns k candidates per query, and the best k of those are the answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHARD_ROWS = 8192
QUERY_GROUP = 1024  # queries that meet a shard at once
BLOCK_ROWS = 64
BLOCKS_AT_ONCE = 8
_LIMIT = 2**63 - 1


def quantised(vector: str, scale: int = 64) -> Column:
    """floor(scale * x) of each component; null where a component is null or not finite."""
    usable = F.col(vector).isNotNull() & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("bigint")))


def top_scores(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The k highest integer inner products per query: query_id, rank, vec_id, score; ties go to the smaller id.

    Both tables have (id, vector), the vector an array of bigint.  Rows with a
    null id or vector take no part, nor do rows with the query's own id.  An id
    that repeats among the queries asks with its smallest vector.  A shorter
    vector counts as filled up with zeros.  Scores stop at the limits of 64 bits.
    """
    vectors = vectors.select("id", "vector").where("id is not null and vector is not null")
    asked = queries.where("id is not null and vector is not null").groupBy("id").agg(F.min("vector").alias("vector"))
    shards = max(1, -(-vectors.count() // SHARD_ROWS))
    groups = max(1, -(-asked.count() // QUERY_GROUP))
    dealt = vectors.select(
        F.pmod(F.xxhash64("id", "vector"), F.lit(shards)).alias("shard"),
        F.explode(_numbers(groups)).alias("part"), "id", "vector")
    sent = asked.select(
        F.explode(_numbers(shards)).alias("shard"), F.pmod(F.xxhash64("id"), F.lit(groups)).alias("part"), "id", "vector")

    def search(shard: pa.Table, wanted: pa.Table) -> pa.Table:
        rows = []
        if shard.num_rows and wanted.num_rows:
            width = max(len(v) for t in (shard, wanted) for v in t.column("vector").to_pylist())
            index = BlockIndex(shard.column("id").to_numpy(), _matrix(shard, width))
            rows = [
                {"query_id": q, "best": [{"below": -s, "vec_id": i} for s, i in best]}
                for q, best in zip(wanted.column("id").to_pylist(), index.search(wanted.column("id").to_numpy(), _matrix(wanted, width), k))
            ]
        best_type = pa.list_(pa.struct([("below", pa.int64()), ("vec_id", pa.int64())]))
        return pa.Table.from_pylist(rows, schema=pa.schema([("query_id", pa.int64()), ("best", best_type)]))

    found = dealt.groupBy("shard", "part").cogroup(sent.groupBy("shard", "part")).applyInArrow(
        search, "query_id bigint, best array<struct<below:bigint,vec_id:bigint>>")
    best = found.groupBy("query_id").agg(F.slice(F.array_sort(F.flatten(F.collect_list("best"))), 1, k).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("at", "hit")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("hit.vec_id").alias("vec_id"), (-F.col("hit.below")).alias("score"))


def _numbers(n: int) -> Column:
    return F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint"))


def _matrix(table: pa.Table, width: int) -> np.ndarray:
    out = np.zeros((table.num_rows, width), dtype=np.int64)
    for row, vector in zip(out, table.column("vector").to_pylist()):
        row[:len(vector)] = vector
    return out


class BlockIndex:
    """Vectors in blocks, with each block's largest and smallest value per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.lexsort((ids, *_leading_terms(vectors)))
        self.ids, self.vectors = ids[order], vectors[order]
        starts = np.arange(0, len(ids), BLOCK_ROWS)
        self.high = np.maximum.reduceat(self.vectors, starts, axis=0)
        self.low = np.minimum.reduceat(self.vectors, starts, axis=0)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[list[tuple[int, int]]]:
        """The best (score, id) pairs of each query."""
        kind = _exact_type(self.vectors, queries)
        vectors, high, low, queries = (x.astype(kind) for x in (self.vectors, self.high, self.low, queries))
        bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
        for own, query, bound in zip(query_ids, queries, bounds):
            blocks = np.argsort(-bound, kind="stable")
            scores, ids = np.zeros(0, kind), np.zeros(0, np.int64)
            for at in range(0, len(blocks), BLOCKS_AT_ONCE):
                if len(scores) == k and bound[blocks[at]] < scores[-1]:
                    break
                rows = (blocks[at:at + BLOCKS_AT_ONCE, None] * BLOCK_ROWS + np.arange(BLOCK_ROWS)).reshape(-1)
                rows = rows[rows < len(vectors)]
                rows = rows[self.ids[rows] != own]
                new = vectors[rows] @ query
                if len(scores) == k:
                    rows, new = rows[new >= scores[-1]], new[new >= scores[-1]]
                scores, ids = np.concatenate([scores, new]), np.concatenate([ids, self.ids[rows]])
                best = np.lexsort((ids, -scores))[:k]
                scores, ids = scores[best], ids[best]
            yield [(max(-_LIMIT, min(_LIMIT, int(s))), int(i)) for s, i in zip(scores, ids)]


def _leading_terms(vectors: np.ndarray) -> list[np.ndarray]:
    """Sort keys that bring vectors with the same strongest terms together."""
    if not vectors.shape[1]:
        return []
    size = np.abs(vectors.astype(float))
    first = size.argmax(axis=1)
    rows = np.arange(len(vectors))
    strongest = first * 2 + (vectors[rows, first] > 0)
    size[rows, first] = -1
    second = size.argmax(axis=1)
    return [second * 2 + (vectors[rows, second] > 0), strongest]


def _exact_type(vectors: np.ndarray, queries: np.ndarray) -> type:
    """Floats while every score fits their 53 bits, else 64-bit integers, else Python's."""
    largest = [max(abs(int(x.max(initial=0))), abs(int(x.min(initial=0)))) for x in (vectors, queries)]
    bound = 2 * largest[0] * largest[1] * max(1, vectors.shape[1])
    return np.float64 if bound < 2**53 else np.int64 if bound < 2**63 else object
