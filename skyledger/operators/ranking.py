"""Global row positions without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned on the order keys and sorted within each
partition; each row gets its rank inside its partition, and a partition's
offset is the number of rows in all earlier partitions.  The per-partition
counts are one row per partition, so broadcasting them is bounded by the
partition count, not by the data.

The ranked data is checkpointed (reliably, to the cluster's checkpoint
folder) before the counts are taken, so a lost executor or a re-run cannot
re-partition the rows differently between the two uses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.session import work_root

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def with_global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add the 1-based position of every row in ``order`` (which must be total)."""
    work_root(df.sparkSession)  # makes sure a checkpoint folder is set
    ranged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_mid"), _ROW_BITS)
    counts = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    local = F.col("_mid") - F.shiftleft(F.col("_part"), _ROW_BITS)
    return (
        ranged.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + local + 1).cast("bigint"))
        .drop("_part", "_offset", "_mid")
    )


def with_next_row(df: DataFrame, group: list[str], order: list[Column], carry: list[str]) -> DataFrame:
    """Each row with the ``carry`` columns of the next row of its group, ``next_``-prefixed.

    Rows are numbered over (group, order), which must be a total order, and
    row ``p`` is joined to row ``p + 1`` on the number.  The join key is
    unique, so a group holding a large share of the rows spreads over many
    tasks instead of landing in one, as it would under a window.  The last
    row of a group has null ``next_`` columns.
    """
    numbered = with_global_position(df, [*[F.col(g).asc_nulls_first() for g in group], *order], "_pos")
    nxt = numbered.select(
        (F.col("_pos") - 1).alias("_pos"),
        *[F.col(g).alias(f"_next_group_{i}") for i, g in enumerate(group)],
        *[F.col(c).alias(f"next_{c}") for c in carry],
    )
    joined = numbered.join(nxt, "_pos", "left")
    same = F.lit(True)
    for i, g in enumerate(group):
        same = same & F.col(g).eqNullSafe(F.col(f"_next_group_{i}"))
    nulls = [F.when(same, F.col(f"next_{c}")).alias(f"next_{c}") for c in carry]
    return joined.select(*df.columns, *nulls)
