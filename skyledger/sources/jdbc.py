"""Stored tables in a SQL database over JDBC.

Writes go out in batches from every executor; reads are split into parallel
range queries on a numeric key.  Each table is one ``DataFrame``; the caller
passes the JDBC URL and connection properties of its database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_BATCH_SIZE = 1000  # rows per INSERT batch


def write_table(df: DataFrame, url: str, table: str, properties: dict | None = None,
                batch_size: int = DEFAULT_BATCH_SIZE, mode: str = "append") -> None:
    """Write ``df`` to ``table``; each partition inserts in batches of ``batch_size`` rows."""
    (df.write.mode(mode).option("batchsize", batch_size)
       .jdbc(url, table, properties=dict(properties or {})))


def read_table(spark: SparkSession, url: str, table: str, key: str, num_partitions: int,
               properties: dict | None = None) -> DataFrame:
    """Read ``table`` as ``num_partitions`` parallel range queries over the numeric ``key``.

    The key's bounds are fetched first with one small aggregate query.
    """
    props = dict(properties or {})
    bounds = (spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b", properties=props)
              .select(F.col("lo").cast("long"), F.col("hi").cast("long")).first())
    if bounds is None or bounds[0] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=key, lowerBound=bounds[0], upperBound=bounds[1] + 1,
                           numPartitions=num_partitions, properties=props)


def write_tables(tables: dict[str, DataFrame], url: str, properties: dict | None = None,
                 batch_size: int = DEFAULT_BATCH_SIZE) -> None:
    """Write several tables in the given order (dimensions before facts)."""
    for name, df in tables.items():
        write_table(df, url, name, properties, batch_size)
