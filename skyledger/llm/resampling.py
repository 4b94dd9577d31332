"""Draw documents whose words look like those of a target collection.

Every run of one to three words is a feature, hashed into one of a fixed number
of buckets.  How much more often a bucket occurs in the target than in the
documents is its gain; a document's weight is the sum of the gains of its
features.  Adding Gumbel noise to the weights and keeping the highest scores
draws documents without replacement, in proportion to the exponent of their weight.

The texts of a batch are joined with a separator byte that UTF-8 never uses, and
one pass of a regular expression finds the words of all of them.  The documents'
offsets among the words then tell which runs would cross from one document into
the next.  The CRC-32 of a run is put together from those of its words, so no
run is ever built as a string.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.shared import stored
from skyledger.operators.ranking import with_global_position

BUCKETS = 10_000
LONGEST_RUN = 3
_SEPARATOR = b"\xff"
_SEPARATOR_CRC = zlib.crc32(_SEPARATOR)
_WORDS = re.compile(rb"[0-9a-z\x80-\xfe]+|\xff")
_BATCH_BYTES = 4 << 20  # texts that are joined at once; a longer text stands alone


def _shift_tables() -> tuple[np.ndarray, np.ndarray]:
    """What up to 63 further bytes, and 2**k of them, make of each byte of a CRC-32."""
    byte = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        byte = np.where(byte & 1, byte >> 1 ^ np.uint32(0xEDB88320), byte >> 1).astype(np.uint32)
    steps = [np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]]
    for _ in range(64):
        steps.append(byte[steps[-1] & 255] ^ steps[-1] >> 8)
    doubled = [steps[64]]
    for _ in range(34):
        doubled.append(_shift(doubled[-1], doubled[-1].reshape(-1), 0))
    return np.stack(steps[:64]).reshape(-1), np.stack(doubled).reshape(len(doubled), -1)


def _shift(crcs: np.ndarray, table: np.ndarray, at: np.ndarray | int) -> np.ndarray:
    out = table[at + (crcs & 255)]
    for k in range(1, 4):
        out ^= table[at + (256 * k + (crcs >> np.uint32(8 * k) & 255))]
    return out


_UP_TO_63, _POWERS = _shift_tables()


def followed(crcs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The part of a joined text's CRC-32 that comes from a text with ``sizes`` more bytes after it.

    The CRC-32 of a + b is ``followed(crc(a), len(b)) ^ crc(b)``.
    """
    out = _shift(crcs, _UP_TO_63, (sizes & 63) << 10)
    blocks, k = sizes >> 6, 0
    while (long := np.flatnonzero(blocks >> k)).size:
        hit = long[(blocks[long] >> k & 1).astype(bool)]
        out[hit] = _shift(out[hit], _POWERS[k], 0)
        k += 1
    return out


@dataclass
class Runs:
    """The runs of words in some texts."""

    words: np.ndarray  # number of words of each text
    buckets: np.ndarray  # of every run
    text: np.ndarray  # the text each run belongs to


def runs_of(texts: list[bytes]) -> Runs:
    """All runs of 1 to ``LONGEST_RUN`` words; A to Z count as a to z, only other letters, digits and signs as they are."""
    found = _WORDS.findall(_SEPARATOR.join([*texts, b""]).lower())
    crcs = np.fromiter(map(zlib.crc32, found), np.uint32, len(found))
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    ends = (crcs == _SEPARATOR_CRC) & (sizes == 1)
    offsets = np.flatnonzero(ends) - np.arange(len(texts))  # words before the end of each text
    crcs, sizes = crcs[~ends], sizes[~ends]
    text = np.searchsorted(offsets, np.arange(len(crcs)), side="right")
    after_space = followed(np.full(len(crcs), zlib.crc32(b" "), np.uint32), sizes) ^ crcs
    run, buckets, owners = crcs, [crcs % BUCKETS], [text]
    for size in range(1, LONGEST_RUN):
        run = followed(run[:-1], sizes[size:] + 1) ^ after_space[size:]
        whole = text[size:] == text[:len(text) - size]
        buckets.append(run[whole] % BUCKETS)
        owners.append(text[size:][whole])
    return Runs(np.diff(offsets, prepend=0), np.concatenate(buckets), np.concatenate(owners))


def _pieces(column: pa.ChunkedArray | pa.Array) -> Iterator[list[bytes]]:
    """The texts of a column in order, a bounded number of bytes at a time; null is empty."""
    texts, size = [], 0
    for text in column.cast(pa.large_binary()):
        raw = text.as_py() or b""
        if texts and size + len(raw) > _BATCH_BYTES:
            yield texts
            texts, size = [], 0
        texts.append(raw)
        size += len(raw)
    if texts:
        yield texts


def bucket_counts(texts: DataFrame, text: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket.  Null and empty texts have none."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for piece in _pieces(batch.column(0)):
                total += np.bincount(runs_of(piece).buckets, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.record_batch({"bucket": pa.array(used, pa.int32()), "n": pa.array(total[used])})

    counted = texts.select(F.col(text).cast("string")).mapInArrow(count, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(BUCKETS, np.int64)
    for row in counted.collect():  # a row for each bucket at most
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(counts: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's shares in the target and in the documents, rounded down."""
    ratio = (target + 1.0) * (counts.sum() + float(BUCKETS)) / ((counts + 1.0) * (target.sum() + float(BUCKETS)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_words, n_features, weight) of every row of ``docs``."""
    id_type = docs.schema[doc_id].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, features, weights = [], [], []
            for piece in _pieces(batch.column(1)):
                runs = runs_of(piece)
                words.append(runs.words)
                features.append(np.bincount(runs.text, minlength=len(piece)))
                weights.append(np.bincount(runs.text, gains[runs.buckets], len(piece)).astype(np.int64))
            if words:
                yield pa.record_batch(
                    [batch.column(0), *(pa.array(np.concatenate(x), pa.int64()) for x in (words, features, weights))],
                    names=["doc_id", "n_words", "n_features", "weight"])

    return docs.select(doc_id, F.col(text).cast("string")).mapInArrow(
        score, f"doc_id {id_type}, n_words bigint, n_features bigint, weight bigint")


def noise(doc_id: str, seed: int) -> Column:
    """Gumbel noise in thousandths, rounded down, from a hash of the seed and the id; the same on every run."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit("")))
    share = (F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share))).cast("bigint")


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 5, seed: int = 42, least_words: int = 20,
    doc_id: str = "doc_id", text: str = "text", target_text: str = "text",
) -> DataFrame:
    """Draw ``percent`` of the documents that have ``least_words`` words: those most like ``target``.

    Returns doc_id, n_features, weight, score and rank for every row of
    ``docs``; rank runs from 1 over the drawn rows in order of falling score,
    ties going to the smaller id, and is null for the others.  Null and empty
    texts weigh 0 and are never drawn.  Rows that repeat are ranked one after the
    other.  A null id counts as an empty one.  Without target texts all gains
    come from the documents alone.  Other columns are not read.
    """
    gains = bucket_gains(bucket_counts(docs, text), bucket_counts(target, target_text))
    weighed = weigh(docs, gains, doc_id, text)
    scored = stored(weighed.withColumn("score", F.col("weight") + noise("doc_id", seed)), "resampling-scores")
    long_enough = F.col("n_words") >= least_words
    drawn = percent * scored.where(long_enough).count() // 100
    order = [long_enough.desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_first()]
    place = with_global_position(scored, order, "_place")
    return place.select(
        "doc_id", "n_features", "weight", "score", F.when(F.col("_place") <= drawn, F.col("_place")).alias("rank"))
