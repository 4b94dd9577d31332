"""Small helpers that the operators of this package share."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.session import new_run_dir
from skyledger.sources.tables import table_path


WHILE_STORING = {
    # Nothing reads the write's shuffle files again; without this they stay until the driver collects garbage.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Texts go to Python by their size: ten thousand at a time, the default, can be any number of bytes.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
}


def read_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, "documents"))


def fold(doc_id: str, folds: int) -> Column:
    """Fold 0 to ``folds`` - 1 of a document by the CRC-32 of its id as text; a null id is in fold 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds, F.lit(0))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a new folder of the shared work folder and read back.

    This cuts the lineage: a lost executor costs a reread, not a new run of
    everything before, and later steps see the very same rows.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, purpose)
    earlier = {key: spark.conf.get(key) for key in WHILE_STORING}
    try:
        for key, value in WHILE_STORING.items():
            spark.conf.set(key, value)
        df.write.option("compression", "zstd").parquet(path)
    finally:
        for key, value in earlier.items():
            spark.conf.set(key, value)
    return spark.read.schema(df.schema).parquet(path)


def release_memory() -> None:
    """Give memory that is no longer used back to the system.

    A Python worker serves one task after another, and without this it keeps
    the most that any of them took while others need it.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
    if trim:
        trim(0)


def releasing(step: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """``step`` for ``mapInArrow``, with its memory released when it ends."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from step(batches)
        release_memory()

    return run
