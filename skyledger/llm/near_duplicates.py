"""Groups of near-duplicate documents, found with HyperMinHash and confirmed on full word sets.

A document is the set of its distinct runs of ``words_per_shingle`` words.  Two
documents are linked when their sets' Jaccard similarity reaches the threshold,
and a group is everything that links connect.

1. Documents with equal sets form a class; from here on a class is one node.
2. Every class has 128 compressed registers, cut into 32 bands of four.  Classes
   that agree on a band are candidates: at a similarity of 0.8 a pair shares no
   band with a chance of 5e-8.
3. In each bucket of candidates the registers give a collision-corrected
   estimate of the similarity; only classes with a promising partner go on.
4. Their full sets are fetched and compared.  A bucket returns links that join
   its members into groups, at most one fewer than members, never all pairs.
5. Connected components over these links give the groups.

Large buckets are cut into blocks, and every pair of blocks is a unit of work of
bounded size, so no group of copies lands in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.components import connected_components
from skyledger.llm.flags import hash_flags, may_hold
from skyledger.llm.registers import BANDS, BUCKETS, ROWS_PER_BAND, band_keys, estimated_jaccard, registers
from skyledger.llm.shared import releasing, stored
from skyledger.llm.wordhash import hash_words, mix, shingles

BLOCK = 256  # members of a bucket that are compared with each other, or with another block, at once
ESTIMATE_MARGIN = 0.22  # six standard deviations of the estimate from 128 registers


def near_duplicate_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words_per_shingle: int = 5,
    similarity_percent: int = 80,
) -> DataFrame:
    """One row per row of ``docs``: id, n_shingles, component_id (the group's smallest id) and kept.

    ``kept`` is true for the row whose id is the component's.  A text with fewer
    words than a shingle is one shingle.  A document without words is empty and
    linked with nothing; a row without id is too, and has a null component.  Rows
    with the same id and text are copies like any others.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    signed = stored(_signatures(source, words_per_shingle), "signatures")
    classes = (
        signed.where("id is not null and n_shingles > 0").groupBy("node")
        .agg(F.min("id").alias("id"), F.first("registers").alias("registers"), F.first("bands").alias("bands"))
    )
    promising = stored(_promising(classes, similarity_percent), "candidates")
    links = _confirmed(source, promising, words_per_shingle, similarity_percent)
    roots = connected_components(links)
    members = signed.where("id is not null and n_shingles > 0").groupBy("node").agg(F.min("id").alias("low"))
    grouped = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    lowest = grouped.groupBy("root").agg(F.min("low").alias("component_id"))
    of_node = grouped.join(lowest, "root").select("node", "component_id")
    linked = F.col("id").isNotNull() & (F.col("n_shingles") > 0)
    found = signed.where(linked).select("id", "n_shingles", "node").join(of_node, "node")
    alone = signed.where(~linked).select("id", "n_shingles", F.col("id").alias("component_id"))
    return found.select("id", "n_shingles", "component_id").unionByName(alone).select(
        F.col("id").alias(id_column), "n_shingles", "component_id",
        F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"),
    )


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    return np.unique(shingles(words, size))


def set_node(elements: np.ndarray) -> int:
    """A signed 64-bit name for a set; equal sets have the same."""
    with np.errstate(over="ignore"):
        total = mix(elements ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum(dtype=np.uint64) + np.uint64(len(elements))
    return int(mix(np.array([total], dtype=np.uint64)).view(np.int64)[0])


def _signatures(source: DataFrame, size: int) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = hash_words(batch.column("text"))
            n = np.zeros(len(batch), np.int64)
            node = np.zeros(len(batch), np.int64)
            signature: list[bytes | None] = [None] * len(batch)
            bands: list[np.ndarray | None] = [None] * len(batch)
            for i in range(len(batch)):
                elements = shingle_set(words.of(i), size)
                n[i] = len(elements)
                if len(elements):
                    own = registers(elements)
                    node[i], signature[i], bands[i] = set_node(elements), own.tobytes(), band_keys(own).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(n), pa.array(node), pa.array(signature, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))],
                names=["id", "n_shingles", "node", "registers", "bands"],
            )

    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(
        releasing(sign), f"id {id_type}, n_shingles bigint, node bigint, registers binary, bands array<bigint>")


def _units(members: DataFrame) -> DataFrame:
    """Each row (bucket, size, node, ...) under every unit of work it takes part in.

    A bucket of up to ``BLOCK`` members is one unit.  A larger one is cut into
    blocks by node, and each pair of blocks is a unit; ``side`` tells its halves apart.
    """
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node", F.lit(7)), blocks).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), blocks - 1),
        lambda other: F.struct(F.least(own, other).alias("i"), F.greatest(own, other).alias("j")),
    )
    return (
        members.withColumn("pair", F.explode(pairs))
        .withColumn("unit", F.xxhash64("bucket", "pair.i", "pair.j"))
        .withColumn("side", F.when(F.col("pair.i") == F.col("pair.j"), 0).when(own == F.col("pair.i"), 1).otherwise(2))
        .drop("pair")
    )


def _promising(classes: DataFrame, percent: int) -> DataFrame:
    """(unit, side, node, id, registers) of classes that have a promising partner in the unit."""
    keys = classes.select("node", F.explode("bands").alias("bucket"))
    sizes = keys.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = keys.join(sizes, "bucket").join(classes.select("node", "id", "registers"), "node")
    units = _units(members).select("unit", "side", "bucket", "node", "id", "registers")
    least = percent / 100 - ESTIMATE_MARGIN

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_units(batches):
            side = batch.column("side").to_numpy()
            signature = _signature_matrix(batch)
            keys = _bands_of(signature)
            band = np.argmax(keys == batch.column("bucket").to_numpy()[:, None], axis=1)
            kept = np.zeros(len(batch), bool)
            for low, high in unit_ranges(batch):
                for i in range(low, high - 1):
                    rest = slice(i + 1, high)
                    near = _worth_checking(signature, keys, side, band[i], i, rest, least)
                    if near.any():
                        kept[i] = True
                        kept[rest] |= near
            yield batch.filter(pa.array(kept)).select(["unit", "side", "bucket", "node", "id", "registers"])

    return units.repartition("unit").sortWithinPartitions("unit").mapInArrow(releasing(keep), units.schema)


def _worth_checking(signature, keys, side, band, i, rest, least) -> np.ndarray:
    """Which rows of ``rest`` row i must be compared with here: promising ones that share no earlier band."""
    near = (signature[rest] == signature[i]).mean(axis=1)
    near = estimated_jaccard(near, BUCKETS, BUCKETS) >= least
    near &= (side[rest] == 0) | (side[rest] != side[i])
    if near.any() and band:
        near &= ~(keys[rest, :band] == keys[i, :band]).any(axis=1)
    return near


def _signature_matrix(batch: pa.RecordBatch) -> np.ndarray:
    column = batch.column("registers")
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint16).reshape(len(batch), BUCKETS)


def _bands_of(signature: np.ndarray) -> np.ndarray:
    packed = np.ascontiguousarray(signature).view("<u8").reshape(len(signature), BANDS)
    return mix(packed + mix(np.arange(1, BANDS + 1, dtype=np.uint64))).view(np.int64)


def whole_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches cut anew so that no unit (rows sorted by it) is spread over two of them."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        units = batch.column("unit").to_numpy()
        cut = int(np.searchsorted(units == units[-1], True))  # where the last unit begins
        if held and held[-1].column("unit")[-1].as_py() != units[0] or cut:
            head = [*held, batch.slice(0, cut)] if cut else held
            yield _joined(head)
            held = [batch.slice(cut)]
        else:
            held.append(batch)
    if held:
        yield _joined(held)


def _joined(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    parts = [p for p in parts if len(p)]
    return parts[0] if len(parts) == 1 else pa.concat_batches(parts)


def unit_ranges(batch: pa.RecordBatch) -> list[tuple[int, int]]:
    units = batch.column("unit").to_numpy()
    edges = [0, *(np.flatnonzero(units[1:] != units[:-1]) + 1).tolist(), len(units)]
    return [(a, b) for a, b in zip(edges, edges[1:]) if b - a > 1]


def _confirmed(source: DataFrame, promising: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) between classes, confirmed on their full sets."""

    # Most documents have no promising partner and leave before anything of them is shuffled.
    wanted = stored(promising.select("id").distinct(), "wanted-documents")
    flags = source.sparkSession.sparkContext.broadcast(hash_flags(wanted.select(F.xxhash64("id").alias("hash")), "hash"))

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(may_hold(flags.value, batch.column("hash").to_numpy())))
            if len(batch):
                words = hash_words(batch.column("text"))
                sets = [shingle_set(words.of(i), size) for i in range(len(batch))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array([set_node(x) for x in sets], pa.int64()),
                     pa.array([x.tobytes() for x in sets], pa.binary())],
                    names=["id", "node", "elements"],
                )

    # One Python step before the join: with another after it, each task would hold two Python processes.
    id_type = source.schema["id"].dataType.simpleString()
    sets = (
        source.select("id", "text", F.xxhash64("id").alias("hash"))
        .mapInArrow(releasing(full_sets), f"id {id_type}, node bigint, elements binary")
        .join(wanted, "id", "left_semi").select("node", "elements")
    )
    # An id may occur on several rows; the name of the set tells which text is meant.
    rows = promising.drop("id").join(sets, "node").repartition("unit").sortWithinPartitions("unit")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_units(batches):
            found = [pair for low, high in unit_ranges(batch) for pair in _unit_links(batch.slice(low, high - low), percent)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([a for a, _ in found], pa.int64()), pa.array([b for _, b in found], pa.int64())], names=["a", "b"])

    return rows.mapInArrow(releasing(link), "a bigint, b bigint")


def _unit_links(unit: pa.RecordBatch, percent: int) -> list[tuple[int, int]]:
    """Links that join the members of one unit into groups; pairs already joined are not compared again."""
    node = unit.column("node").to_numpy()
    side = unit.column("side").to_numpy()
    signature = _signature_matrix(unit)
    keys = _bands_of(signature)
    band = int(np.argmax(keys[0] == unit.column("bucket")[0].as_py()))
    sets = [np.frombuffer(x, dtype=np.uint64) for x in unit.column("elements").to_pylist()]
    group = np.arange(len(node))
    links = []
    for i in range(len(node) - 1):
        rest = slice(i + 1, len(node))
        near = _worth_checking(signature, keys, side, band, i, rest, percent / 100 - ESTIMATE_MARGIN)
        others = np.flatnonzero(near) + i + 1
        others = others[group[others] != group[i]]
        if not len(others):
            continue
        for j, similar in zip(others, similar_sets(sets[i], [sets[j] for j in others], percent)):
            if similar and group[i] != group[j]:
                links.append((int(node[i]), int(node[j])))
                group[group == group[j]] = group[i]
    return links


def similar_sets(own: np.ndarray, others: list[np.ndarray], percent: int) -> np.ndarray:
    """For each other set: is the similarity to ``own`` at least ``percent``?  Sets are ascending and not empty."""
    sizes = np.array([len(x) for x in others])
    together = np.concatenate(others)
    at = np.minimum(np.searchsorted(own, together), len(own) - 1)
    shared = np.add.reduceat((own[at] == together).astype(np.int64), np.concatenate([[0], np.cumsum(sizes)[:-1]]))
    return 100 * shared >= percent * (len(own) + sizes - shared)


assert BANDS * ROWS_PER_BAND == BUCKETS
