"""Approximate nearest neighbours by multi-index hashing of learned binary codes.

Vectors become codes of 128 bits: the signs of their coordinates after rotations
that are learned so that little is lost by keeping signs only.  A code is cut
into 16 substrings of a byte, and an index for each substring lists the rows by
its value.  If two codes differ in at most r bits, then in at least one place
their substrings differ in no more than a sixteenth of that.  So probing the lists of
all values that close finds every code within the radius, and only those rows are
scored with their original vectors.

The radius is not guessed: for a sample of the queries the true neighbours are
found among all rows, and the radius is what covers nearly all of them.

Every row lies in one shard of the index and every query visits all shards,
a group of queries at a time, so a task holds one shard and one group at most.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.shared import stored
from skyledger.llm.vectors import finite, to_matrix

CODE_BYTES = 16
BITS = 8 * CODE_BYTES
SAMPLE_VECTORS = 20_000  # rotations are learned on about so many vectors
SAMPLE_QUERIES = 200  # the radius is set by about so many queries
COVERED = 0.98  # share of the sample's true neighbours within the radius
TILE_BYTES = 32 << 20  # vectors of a shard, and of a group of queries, as doubles

_BYTE = np.arange(256, dtype=np.uint8)
# The 256 byte values by distance from each byte value, and how many lie within 0 to 8 bits.
_BY_DISTANCE = np.argsort(np.bitwise_count(_BYTE[:, None] ^ _BYTE), axis=1, kind="stable")
_WITHIN = np.cumsum(np.bincount(np.bitwise_count(_BYTE), minlength=9))


@dataclass
class Coder:
    """Rotations of vectors into binary codes.

    Highest inner products become smallest distances when every vector gets one
    more coordinate that fills its length up to the longest one's, and a query
    is stretched to that length.
    """

    longest: float
    centre: np.ndarray
    rotation: np.ndarray

    def rows(self, vectors: np.ndarray) -> np.ndarray:
        return self._codes(_filled_up(vectors, self.longest))

    def queries(self, vectors: np.ndarray) -> np.ndarray:
        length = np.linalg.norm(vectors, axis=1, keepdims=True)
        return self._codes(np.column_stack([vectors / length * self.longest, np.zeros(len(vectors))]))

    def _codes(self, points: np.ndarray) -> np.ndarray:
        return np.packbits((points - self.centre) @ self.rotation > 0, axis=1)


def _filled_up(vectors: np.ndarray, longest: float) -> np.ndarray:
    missing = longest**2 - (vectors**2).sum(axis=1)
    return np.column_stack([vectors, np.sqrt(np.maximum(missing, 0))])


def learn_codes(vectors: np.ndarray, longest: float, rounds: int = 30) -> Coder:
    """Learn rotations by turns: take the signs, then the rotation that comes closest to them."""
    points = _filled_up(vectors, longest)
    centre = points.mean(axis=0)
    points = points - centre
    axes = np.linalg.svd(points.T @ points)[0][:, :BITS]
    points = points @ axes
    rng = np.random.default_rng(0)
    parts = []
    while (missing := BITS - sum(p.shape[1] for p in parts)) > 0:
        width = min(missing, points.shape[1])
        turn = np.linalg.qr(rng.normal(size=(points.shape[1], points.shape[1])))[0][:, :width]
        for _ in range(rounds):
            left, _, right = np.linalg.svd(points.T @ np.where(points @ turn > 0, 1.0, -1.0), full_matrices=False)
            turn = left @ right
        parts.append(turn)
    return Coder(longest, centre, axes @ np.concatenate(parts, axis=1))


class SubstringIndex:
    """Rows listed by the value of each byte of their codes."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = [np.argsort(column, kind="stable") for column in codes.T]
        self.starts = [np.searchsorted(column[order], np.arange(257)) for column, order in zip(codes.T, self.order)]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose codes differ from ``code`` in at most ``radius`` bits."""
        each, rest = divmod(radius, CODE_BYTES)
        found = np.zeros(len(self.codes), bool)
        for place, value in enumerate(code):
            # If a code is outside all of these, it differs in over ``radius`` bits.
            near = each if place <= rest else each - 1
            if near < 0:
                break
            order, starts = self.order[place], self.starts[place]
            for other in _BY_DISTANCE[value, :_WITHIN[min(near, 8)]].tolist():
                found[order[starts[other]:starts[other + 1]]] = True
        rows = np.flatnonzero(found)
        return rows[np.bitwise_count(self.codes[rows] ^ code).sum(axis=1) <= radius]


def best_rows(
    ids: np.ndarray, vectors: np.ndarray, largest: float, query_id: int, query: np.ndarray, k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Places and inner products of the ``k`` best rows, best first, ties to the smaller id, without the query's own.

    ``largest`` bounds the size of every entry of ``vectors``.
    """
    rough = vectors @ query
    rough[ids == query_id] = -np.inf
    rows = np.flatnonzero(rough > -np.inf)
    if len(rows) > k:  # the rough scores of equal vectors may differ in their last digits
        spare = 1e-12 * largest * np.abs(query).sum()
        rows = rows[rough[rows] >= np.partition(rough[rows], -k)[-k] - spare]
    scores = (vectors[rows] * query).sum(axis=1)
    best = np.lexsort((ids[rows], -scores))[:k]
    return rows[best], scores[best]


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _needed_radius(rows: DataFrame, queries: DataFrame, width: int, k: int) -> int:
    """The distance in bits that covers nearly all true neighbours of a sample of the queries."""
    sample = queries.orderBy(F.xxhash64("id")).limit(SAMPLE_QUERIES).toPandas()
    ids, codes = sample["id"].to_numpy(), np.frombuffer(b"".join(sample["code"]), np.uint8).reshape(-1, CODE_BYTES)
    asked = np.zeros((len(sample), width))
    for row, vector in zip(asked, sample["vector"]):
        row[:len(vector)] = vector

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            row_ids, vectors, row_codes = batch.column(0).to_numpy(), to_matrix(batch.column(1), width), _codes(batch.column(2))
            largest = np.abs(vectors).max()
            for own, query, code in zip(ids, asked, codes):
                best, scores = best_rows(row_ids, vectors, largest, own, query, k)
                bits = np.bitwise_count(row_codes[best] ^ code).sum(axis=1)
                yield pa.record_batch({
                    "query_id": np.full(len(best), own), "vec_id": row_ids[best], "score": scores, "bits": bits.astype(np.int32)})

    true = _ranked(rows.select("id", "vector", "code").mapInArrow(compare, "query_id bigint, vec_id bigint, score double, bits int"), k)
    return int(np.ceil(true.agg(F.percentile("bits", COVERED)).first()[0]))


def _codes(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, CODE_BYTES)


def index_vectors(vectors: DataFrame) -> tuple[DataFrame, int]:
    """(id, vector, code, asked) of all usable vectors, stored, and their width.

    ``vectors`` has (id, vector, asked); ``asked`` marks queries, whose code as a
    query stands in ``query_code``.  Of rows with the same id the smallest vector
    counts, as a query if any of them is one.
    """
    usable = vectors.where(finite("vector") & F.col("id").isNotNull() & F.exists("vector", lambda x: x != 0))
    unique = stored(usable.groupBy("id").agg(F.min("vector").alias("vector"), F.max("asked").alias("asked")), "code-vectors")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    rows, width, longest = unique.agg(F.count("*"), F.max(F.size("vector")), F.max(length)).first()
    schema = f"id bigint, vector {unique.schema['vector'].dataType.simpleString()}, asked boolean, code binary, query_code binary"
    if not rows:
        return unique.sparkSession.createDataFrame([], schema), 0
    wanted = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1_000_000)) < 1_000_000 * min(1.0, SAMPLE_VECTORS / rows)
    sample = unique.where(wanted).select("vector").toArrow().column(0).combine_chunks()
    if not len(sample):
        sample = unique.select("vector").limit(SAMPLE_VECTORS).toArrow().column(0).combine_chunks()
    coder = learn_codes(to_matrix(sample, width), longest)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = to_matrix(batch.column(1), width)
                codes = [pa.array([c.tobytes() for c in of(vectors)], pa.binary()) for of in (coder.rows, coder.queries)]
                yield pa.record_batch([*batch.columns, *codes], names=["id", "vector", "asked", "code", "query_code"])

    return stored(unique.select("id", "vector", "asked").mapInArrow(encode, schema), "code-index"), width


def nearest(vectors: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` highest inner products found for each row that ``asked`` marks: query_id, rank, vec_id, score.

    ``vectors`` has (id bigint, vector, asked boolean).  Candidates are all rows
    but those with the query's own id.  Rows with a null id take no part, nor do
    vectors that are null, all zeros, or hold nulls or values that aren't finite.
    Shorter vectors count as filled up with zeros.  Ties go to the smaller id.
    A query with fewer than ``k`` rows within the radius is asked again with a
    larger one, so each gets ``k`` neighbours if there are that many others.
    """
    index, width = index_vectors(vectors)
    queries = index.where("asked").select("id", "vector", F.col("query_code").alias("code"))
    total, asked = index.count(), queries.count()
    if total < 2 or not asked:
        return index.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    radius = _needed_radius(index, queries, width, k)
    complete = min(k, total - 1)
    answers = None
    while True:
        found = stored(_search(index, total, queries, asked, width, radius, k), "code-neighbours")
        answers = found if answers is None else answers.join(queries, answers["query_id"] == queries["id"], "left_anti").unionByName(found)
        full = found.where(F.col("rank") == complete).select(F.col("query_id").alias("id"))
        queries = stored(queries.join(full, "id", "left_anti"), "code-queries")
        asked = queries.count()
        if not asked or radius >= BITS:
            return answers.select("query_id", "rank", "vec_id", "score")
        radius = min(BITS, radius + CODE_BYTES)


def _search(rows: DataFrame, total: int, queries: DataFrame, asked: int, width: int, radius: int, k: int) -> DataFrame:
    tile = max(1, TILE_BYTES // (8 * width))
    shards = -(-total // tile)
    spread = 2 * rows.sparkSession.sparkContext.defaultParallelism // shards  # groups that small tables need to keep all cores busy
    groups = max(-(-asked // tile), min(asked, spread))

    def dealt(df: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        return df.select(
            F.pmod(F.xxhash64("id"), F.lit(own_count)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(other_count - 1).cast("bigint"))).alias(other), "id", "vector", "code")

    def search(key: tuple, shard: pa.Table, wanted: pa.Table) -> pa.Table:
        parts = []
        if shard.num_rows and wanted.num_rows:
            ids, vectors = shard.column("id").to_numpy(), to_matrix(shard.column("vector").combine_chunks(), width)
            lists = SubstringIndex(_codes(shard.column("code")))
            largest = np.abs(vectors).max()
            asked_vectors = to_matrix(wanted.column("vector").combine_chunks(), width)
            for own, query, code in zip(wanted.column("id").to_pylist(), asked_vectors, _codes(wanted.column("code"))):
                near = lists.within(code, radius)
                best, scores = best_rows(ids[near], vectors[near], largest, own, query, k)
                parts.append((np.full(len(best), own), ids[near[best]], scores))
        columns = [np.concatenate(x) for x in zip(*parts)] if parts else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    found = dealt(rows, "shard", shards, "part", groups).groupBy("shard", "part").cogroup(
        dealt(queries, "part", groups, "shard", shards).groupBy("shard", "part")).applyInArrow(
        search, "query_id bigint, vec_id bigint, score double")
    return _ranked(found, k)
