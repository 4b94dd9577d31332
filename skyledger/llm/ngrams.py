"""Log probability of texts under an interpolated word bigram model counted over the whole corpus.

A text is its words and one end token; the end token also stands before the
first word.  A token's probability is a mixture of three estimates: the share of
its bigram among those with the same context, its own share of all tokens, and
an equal share for every known token and the unknown one.  The weights depend on
how often the context was seen (buckets of doubling frequency).  They are learned
by deleted interpolation: expectation-maximisation over training tokens, each
scored with itself taken out of the counts.

Counts do not fit in one place, and neither does a row per token pass through a
shuffle cheaply.  So documents are handled in chunks, which are numbered and stored
once.  A chunk sends each of its distinct n-grams once, with its own count, to the
place that adds them up, and gets back, in the same order, how often each occurs
elsewhere.  So no hash travels twice.
Texts and totals meet once; what is kept of that are the counts of each token, and
learning the weights and scoring are plain scans of those.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from skyledger.llm.packing import by_size
from skyledger.llm.shared import stored
from skyledger.llm.wordhash import hash_words, mix

CHUNK_BYTES = 10_000_000
SCAN_BYTES = 2_000_000  # packed counts that are worked on at once, to keep memory low
PLACES = 256  # the first byte of an n-gram's hash names the place that counts it
END = np.uint64(0x5EED0FE0D0C5)
CONTEXT_BUCKETS = 24
STEPS = 8  # grid of the tuning histogram: steps per halving of a probability
SMOOTHING = 0.1  # of the plain unigram score


def score_texts(docs: DataFrame, training: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, n_tokens, n_known, train_tokens, base_score, score.

    ``training`` names a boolean column: the rows to learn from.  ``base_score`` is
    the smoothed unigram score, ``score`` that of the interpolated model, both as
    log10 of the probability of the whole text.  A null text counts as empty and
    consists of the end token.  Equal rows get equal scores, null ids included.
    """
    source = docs.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"),
        F.coalesce(F.col(training), F.lit(False)).alias("train"))
    id_type, ids = source.schema["id"].dataType.simpleString(), to_arrow_type(source.schema["id"].dataType)
    chunks = stored(source.mapInArrow(_pack_chunks, "chunk bigint, docs binary"), "ngram-chunks")
    parts = chunks.mapInArrow(_local_counts, "place int, size int, chunk bigint, hashes binary, counts binary")
    totals = stored(
        parts.groupBy("place", "size").applyInArrow(
            _add_up, "chunk bigint, size int, place int, elsewhere binary, tokens bigint, types bigint"),
        "ngram-totals")
    tokens, types = totals.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("types"), F.lit(0))).first()
    counted = totals.where("chunk is not null").drop("tokens", "types")
    seen = stored(
        chunks.groupBy("chunk").cogroup(counted.groupBy("chunk")).applyInArrow(
            partial(_token_counts, ids), f"id {id_type}, train boolean, ends bigint, own binary, pair binary"), "ngram-tokens")
    histogram = (
        seen.where("train").select("ends", "own", "pair")
        .mapInArrow(partial(_held_out, tokens), "context int, bigram int, unigram int, n double")
        .groupBy("context", "bigram", "unigram").agg(F.sum("n").alias("n")).toPandas()  # bounded by the grid
    )
    weights = mixture_weights(histogram, types)
    return seen.select("id", "ends", "own", "pair").mapInArrow(
        partial(_score, tokens, types, weights),
        f"id {id_type}, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double",
    ).withColumnRenamed("id", id_column)


def _pack_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of bounded size, each with the texts of one numbered chunk, compressed together."""
    number, parts, size = TaskContext.get().partitionId() << 24, [], 0

    def packed() -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, parts[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
            for part in parts:
                writer.write_batch(part)
        return pa.record_batch({"chunk": pa.array([number], pa.int64()), "docs": pa.array([sink.getvalue().to_pybytes()], pa.binary())})

    for batch in batches:
        for part in by_size(batch, "text", CHUNK_BYTES):
            if parts and size + part.column("text").nbytes > CHUNK_BYTES:
                yield packed()
                number, parts, size = number + 1, [], 0
            parts.append(part)
            size += part.column("text").nbytes
    if parts:
        yield packed()


def _unpack(docs: bytes) -> tuple[pa.Table, pa.Array]:
    """The texts of a chunk: their rows, and the column of texts in one piece."""
    table = pa.ipc.open_stream(docs).read_all().combine_chunks()
    return table, pa.concat_arrays(table.column("text").chunks)


def token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of all texts in order, each token's bigram with the one before, and where each text begins."""
    words = hash_words(texts)
    first = words.first + np.arange(len(words.first))
    tokens = np.insert(words.hashes, words.first[1:], END)
    before = np.concatenate([[END], tokens[:-1]]).astype(np.uint64)  # the end of one text is the start of the next
    return tokens, mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens), first


def _distinct(column: np.ndarray, learn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes, each row's place among them, and their counts in the rows to learn from."""
    hashes, at = np.unique(column, return_inverse=True)
    return hashes, at, np.bincount(at[learn], minlength=len(hashes))


def _local_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for number, packed in ((n.as_py(), docs.as_py()) for batch in batches for n, docs in zip(*batch.columns)):
        part, texts = _unpack(packed)
        tokens, bigrams, first = token_hashes(texts)
        learn = np.repeat(part.column("train").to_numpy().astype(bool), np.diff(first))
        rows = []
        for size, column in ((1, tokens), (2, bigrams)):
            hashes, _, counts = _distinct(column, learn)
            cuts = np.searchsorted(hashes, np.arange(1, PLACES, dtype=np.uint64) << np.uint64(56))
            for place, (low, high) in enumerate(zip([0, *cuts], [*cuts, len(hashes)])):
                if high > low:
                    rows.append((place, size, number, _packed_hashes(hashes[low:high]), _packed(counts[low:high])))
        yield pa.RecordBatch.from_pylist(
            [dict(zip(("place", "size", "chunk", "hashes", "counts"), r)) for r in rows],
            schema=pa.schema([("place", pa.int32()), ("size", pa.int32()), ("chunk", pa.int64()),
                              ("hashes", pa.binary()), ("counts", pa.binary())]))


def _packed(values: np.ndarray) -> bytes:
    """64-bit values with all first bytes first, then all second ones: high bytes are mostly zero and compress."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes()


def _unpacked(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).reshape(-1).view("<u8")


def _packed_counts(counts: np.ndarray) -> bytes:
    """As ``_packed``, with half the bytes where they do; the first byte tells how many a value has."""
    width = 4 if counts.max(initial=0) < 2**32 else 8
    return bytes([width]) + np.ascontiguousarray(counts.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T).tobytes()


def _unpacked_counts(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8, offset=1).reshape(packed[0], -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view(f"<u{packed[0]}").astype(np.int64)


def _packed_hashes(ascending: np.ndarray) -> bytes:
    return _packed(np.diff(ascending, prepend=np.uint64(0)))


def _unpacked_hashes(planes: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(planes), dtype=np.uint64)


def _add_up(key: tuple, table: pa.Table) -> pa.Table:
    """Total counts of the n-grams of one place; each chunk gets what the others add to its own."""
    place, size = key[0].as_py(), key[1].as_py()
    packed = table.column("hashes").to_pylist()
    hashes = np.concatenate([_unpacked_hashes(x) for x in packed])
    counts = np.concatenate([_unpacked(x) for x in table.column("counts").to_pylist()]).astype(np.int64)
    lengths = [len(x) // 8 for x in packed]
    _, at = np.unique(hashes, return_inverse=True)
    sums = np.bincount(at, counts).astype(np.int64)
    elsewhere = sums[at] - counts
    compressor = zstandard.ZstdCompressor()
    rows, low = [], 0
    for chunk, length in zip(table.column("chunk").to_pylist(), lengths):
        part = elsewhere[low:low + length]
        low += length
        if part.any():
            rows.append({"chunk": chunk, "size": size, "place": place, "elsewhere": compressor.compress(_packed_counts(part))})
    if size == 1:
        rows.append({"size": size, "place": place, "tokens": int(sums.sum()), "types": int((sums > 0).sum())})
    return pa.Table.from_pylist(rows, schema=pa.schema([
        ("chunk", pa.int64()), ("size", pa.int32()), ("place", pa.int32()), ("elsewhere", pa.binary()),
        ("tokens", pa.int64()), ("types", pa.int64())]))


def _token_counts(ids: pa.DataType, key: tuple, chunk: pa.Table, totals: pa.Table) -> pa.Table:
    """For each text of a chunk, how often each of its tokens and bigrams occurs in all texts to learn from."""
    schema = pa.schema([
        ("id", ids), ("train", pa.bool_()), ("ends", pa.int64()), ("own", pa.binary()), ("pair", pa.binary())])
    if not chunk.num_rows:
        return schema.empty_table()
    docs, texts = _unpack(chunk.column("docs")[0].as_py())
    tokens, bigrams, first = token_hashes(texts)
    learn = np.repeat(docs.column("train").to_numpy().astype(bool), np.diff(first))
    rows = totals.select(["size", "place", "elsewhere"]).to_pylist()
    found = []
    for size, column in ((1, tokens), (2, bigrams)):
        hashes, at, counts = _distinct(column, learn)
        counts = counts.astype(np.int64)
        for row in rows:
            if row["size"] == size:
                more = _unpacked_counts(zstandard.decompress(row["elsewhere"]))
                low = np.searchsorted(hashes, np.uint64(row["place"]) << np.uint64(56))
                counts[low:low + len(more)] += more
        if size == 1:
            ends = int(counts[hashes.searchsorted(END)])
        found.append([_packed_counts(part) for part in np.split(counts[at], first[1:-1])])
    return pa.table([docs.column("id"), docs.column("train"), pa.array([ends] * len(docs), pa.int64()),
                     *(pa.array(x, pa.binary()) for x in found)], schema=schema)


def _counts(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """For each token of some texts: counts of itself, of the token before and of both; and where each text begins."""
    own, pair = ([_unpacked_counts(x) for x in batch.column(c).to_pylist()] for c in ("own", "pair"))
    first = np.cumsum([0, *map(len, own)])
    own, pair = np.concatenate(own), np.concatenate(pair)
    before = np.concatenate([[0], own[:-1]])
    before[first[:-1]] = batch.column("ends").to_numpy()
    return own, before, pair, first


def _context(before: np.ndarray) -> np.ndarray:
    return np.minimum(np.frexp(before.astype(float))[1], CONTEXT_BUCKETS - 1)


def _held_out(tokens: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Histogram of the estimates for training tokens, each token taken out of the counts."""
    def grid(top: np.ndarray, bottom: np.ndarray | float) -> np.ndarray:
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(top > 0, np.round(-STEPS * np.log2(top / np.maximum(bottom, 1))), -1).astype(np.int64)

    for part in (part for batch in batches for part in by_size(batch, "own", SCAN_BYTES)):
        own, before, pair, _ = _counts(part)
        own, before, pair = own - 1, before - 1, pair - 1
        cell = (_context(before).astype(np.int64) << 40) | (grid(pair, before) + 1 << 20) | (grid(own, tokens - 1) + 1)
        cells, n = np.unique(cell, return_counts=True)
        yield pa.record_batch({
            "context": pa.array(cells >> 40, pa.int32()), "bigram": pa.array((cells >> 20 & 0xFFFFF) - 1, pa.int32()),
            "unigram": pa.array((cells & 0xFFFFF) - 1, pa.int32()), "n": pa.array(n, pa.float64())})


def mixture_weights(histogram: pd.DataFrame, types: int, rounds: int = 60) -> np.ndarray:
    """Weights of the bigram, unigram and equal shares per context bucket, by expectation-maximisation.

    A bucket without held-out tokens keeps the weights that all buckets share.
    """
    def chance(grid: pd.Series) -> np.ndarray:
        return np.where(grid >= 0, 2.0 ** (-grid.to_numpy(dtype=float) / STEPS), 0.0)

    estimates = np.stack([
        chance(histogram["bigram"]), chance(histogram["unigram"]), np.full(len(histogram), 1.0 / (types + 1))], axis=1)
    context, n = histogram["context"].to_numpy(dtype=int), histogram["n"].to_numpy(dtype=float)
    weights = np.full((CONTEXT_BUCKETS, 3), 1 / 3)
    for _ in range(rounds if len(n) else 0):
        share = weights[context] * estimates
        share *= (n / share.sum(axis=1))[:, None]
        used = np.stack([np.bincount(context, share[:, k], minlength=CONTEXT_BUCKETS) for k in range(3)], axis=1)
        used += used.sum(axis=0) / used.sum() + 1e-6  # one token's worth of the common weights
        weights = used / used.sum(axis=1, keepdims=True)
    return weights


def _score(tokens: int, types: int, weights: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (part for batch in batches for part in by_size(batch, "own", SCAN_BYTES)):
        own, before, pair, first = _counts(part)
        base = np.log10((own + SMOOTHING) / (tokens + SMOOTHING * (types + 1)))
        mix_of = weights[_context(before)]
        chance = mix_of[:, 0] * pair / np.maximum(before, 1) + mix_of[:, 1] * own / max(tokens, 1) + mix_of[:, 2] / (types + 1)
        begin = first[:-1]  # every text has its end token, so no text is empty here
        yield pa.record_batch([
            part.column("id"), pa.array(np.diff(first)), pa.array(np.add.reduceat((own > 0).astype(np.int64), begin)),
            pa.array(np.full(len(begin), tokens), pa.int64()), pa.array(np.add.reduceat(base, begin)),
            pa.array(np.add.reduceat(np.log10(chance), begin))],
            names=["id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])
