"""The stored tables: Parquet folders laid out by load.

Every table lives under ``<root>/<table>/load_id=<id>/``; positions add
``report_date=<date>/`` inside their load.  A load is written by overwriting
its own ``load_id`` folder whole, so rerunning a load replaces every row of
the first attempt (also under dates the new attempt lacks), while a new load
id appends.  Readers see the union of all loads.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

LOAD_ID = "load_id"


def table_root(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}"


def load_path(root: str, table: str, load_id: str) -> str:
    return f"{table_root(root, table)}/{LOAD_ID}={load_id}"


def path_exists(spark: SparkSession, path: str) -> bool:
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def write_load(
    df: DataFrame, root: str, table: str, load_id: str, partition_by: list[str] | None = None, keep: bool = False,
) -> str:
    """Replace the rows of one load of a table with ``df``; with ``keep``, add to them."""
    path = load_path(root, table, load_id)
    writer = df.write.mode("append" if keep else "overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_stored(spark: SparkSession, root: str, table: str, exclude_load: str | None = None) -> DataFrame | None:
    """All loads of a stored table with ``load_id`` as text, or None if nothing is stored yet."""
    path = table_root(root, table)
    if not path_exists(spark, path):
        return None
    try:
        df = spark.read.option("basePath", path).parquet(path)
    except AnalysisException as exc:
        if "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
    if not isinstance(df.schema[LOAD_ID].dataType, StringType):
        # Partition discovery may read numeric-looking load ids as numbers.
        schema = StructType([
            StructField(f.name, StringType(), True) if f.name == LOAD_ID else f for f in df.schema.fields
        ])
        df = spark.read.schema(schema).option("basePath", path).parquet(path)
    if exclude_load is not None:
        df = df.where(F.col(LOAD_ID) != F.lit(exclude_load))
    return df
