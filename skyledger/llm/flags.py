"""A table of bits that tells which hashes may be present, of a fixed size however many there are.

It is small enough to send everywhere and lets most rows that have no partner
skip a join's shuffle.  With very many hashes most bits are set; then it spares
less, and the join that follows still gives the right rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FLAG_BITS = 24


def hash_flags(df: DataFrame, column: str) -> np.ndarray:
    """Bits for the leading ``FLAG_BITS`` bits of a column of 64-bit hashes, 64 to a word."""
    place = f"shiftrightunsigned({column}, {64 - FLAG_BITS})"
    words = df.groupBy(F.expr(f"shiftright({place}, 6)").alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast({place} & 63 as int))")).alias("bits")).toPandas()
    flags = np.zeros(1 << FLAG_BITS - 6, np.uint64)
    flags[words["word"].to_numpy(dtype=np.int64)] = words["bits"].to_numpy(dtype=np.int64).view(np.uint64)
    return flags


def may_hold(flags: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """False only for hashes that were not in the column."""
    place = hashes.view(np.uint64) >> np.uint64(64 - FLAG_BITS)
    return (flags[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
