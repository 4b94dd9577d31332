"""Packing tokenized documents into training sequences of equal length by the sum-of-squares rule.

A document longer than a sequence fills whole ones; what remains is placed
online.  An array counts the open sequences at each fill level, and a piece goes
to the level that keeps the sum of the squared counts smallest.  That keeps open
sequences spread over many levels, so that later pieces find an exact fit.

Each task packs the documents of its own partition, without a shuffle.  At its
end the pieces of sequences still open are laid end to end and cut anew, which
leaves at most one sequence with padding per task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.shared import releasing
from skyledger.llm.tokens import CachedTokenizer, default_tokenizer

END_OF_DOCUMENT = 1
BATCH_CHARS = 2_000_000  # texts tokenized at a time


@dataclass
class Piece:
    doc: object
    start: int
    ids: np.ndarray
    doc_tokens: int


class SumOfSquaresPacker:
    """Online packing; ``add`` and ``finish`` return sequences (lists of pieces) that are complete."""

    def __init__(self, size: int):
        self.size = size
        self.levels = np.zeros(size + 1, dtype=np.int64)
        self.open: dict[int, list[list[Piece]]] = {}

    def best_level(self, length: int) -> int:
        """The fill level to put a piece on; 0 opens a new sequence."""
        before, after = self.levels[:self.size - length + 1], self.levels[length:]
        change = 2 * (after - before) + 2  # of the sum of squares: one level loses a sequence, another gets it
        change[-1] = 1 - 2 * before[-1]  # a full sequence is no longer counted
        change[before == 0] = np.iinfo(np.int64).max
        change[0] = 2 * after[0] + 1 if length < self.size else 0
        # Of equal changes the fullest level wins, which leaves the fewest sequences open.
        return len(change) - 1 - int(np.argmin(change[::-1]))

    def add(self, doc: object, ids: np.ndarray) -> list[list[Piece]]:
        done = []
        whole = len(ids) - len(ids) % self.size
        for at in range(0, whole, self.size):
            done.append([Piece(doc, at, ids[at:at + self.size], len(ids))])
        if whole < len(ids):
            piece = Piece(doc, whole, ids[whole:], len(ids))
            level = self.best_level(len(piece.ids))
            sequence = []
            if level:
                sequence = self.open[level].pop()
                self.levels[level] -= 1
            sequence.append(piece)
            level += len(piece.ids)
            if level == self.size:
                done.append(sequence)
            else:
                self.open.setdefault(level, []).append(sequence)
                self.levels[level] += 1
        return done

    def finish(self) -> list[list[Piece]]:
        """Close all open sequences: their pieces end to end, cut at every full sequence."""
        done, current, room = [], [], self.size
        for level in sorted(self.open, reverse=True):
            for sequence in self.open[level]:
                for piece in sequence:
                    at = 0
                    while at < len(piece.ids):
                        part = piece.ids[at:at + room]
                        current.append(Piece(piece.doc, piece.start + at, part, piece.doc_tokens))
                        at, room = at + len(part), room - len(part)
                        if not room:
                            done.append(current)
                            current, room = [], self.size
        self.open, self.levels[:] = {}, 0
        return [*done, current] if current else done


def pack(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", tokenizer: str | None = None,
    sequence_tokens: int = 2048, end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """One row per piece: id, start, length, ids (little-endian unsigned 32-bit), doc_tokens, sequence_id, offset.

    A document is its token ids followed by ``end_id``; a null or empty text is
    just that.  ``start`` counts the document's ids before the piece, ``offset``
    the ids before it in its sequence.  Rows that repeat are packed again.
    """
    path = tokenizer or default_tokenizer()
    end = np.array([end_id], dtype="<u4").tobytes()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = CachedTokenizer(path)
        packer = SumOfSquaresPacker(sequence_tokens)
        next_id = TaskContext.get().partitionId() << 33

        def rows(sequences: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal next_id
            flat = [(next_id + k, p) for k, sequence in enumerate(sequences) for p in sequence]
            offsets = [at for sequence in sequences for at in np.cumsum([0, *(len(p.ids) for p in sequence[:-1])]).tolist()]
            next_id += len(sequences)
            return pa.RecordBatch.from_arrays(
                [pa.array([p.doc for _, p in flat], id_type), pa.array([p.start for _, p in flat], pa.int64()),
                 pa.array([len(p.ids) for _, p in flat], pa.int64()),
                 pa.array([p.ids.tobytes() for _, p in flat], pa.binary()),
                 pa.array([p.doc_tokens for _, p in flat], pa.int64()),
                 pa.array([k for k, _ in flat], pa.int64()), pa.array(offsets, pa.int64())],
                names=["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )

        id_type = pa.int64()
        for batch in batches:
            id_type = batch.schema.field("id").type
            for part in by_size(batch, "text", BATCH_CHARS):
                texts = part.column("text").fill_null("").to_pylist()
                done = []
                for doc, ids in zip(part.column("id").to_pylist(), encoder.encode(texts)):
                    done += packer.add(doc, np.frombuffer(ids + end, dtype="<u4"))
                yield rows(done)
        yield rows(packer.finish())

    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_name = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(
        releasing(work), f"id {id_name}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
    ).withColumnRenamed("id", id_column)


def by_size(batch: pa.RecordBatch, column: str, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``most_bytes`` of text each; a longer text is a slice of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(batch):
        limit = (ends[at - 1] if at else 0) + most_bytes
        to = max(at + 1, int(np.searchsorted(ends, limit, side="right")))
        yield batch.slice(at, to - at)
        at = to
