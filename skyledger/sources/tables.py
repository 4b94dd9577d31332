"""Reading the input tables of a feed folder.

Every table is one Parquet data set ``<base>/<name>.parquet`` (a file or a
folder of files).  Reads go through ``spark.read.parquet`` so that column
pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

SCHEDULE_FEED = "schedule_feed"
POSITION_REPORTS = "position_reports"
POSITION_LINES = "position_lines"
SCHEDULE_DOCUMENTS = "schedule_documents"
STATUS_UPDATES = "status_updates"
DELAY_OVERRIDES = "delay_overrides"
REFERENCE_EDITS = "reference_edits"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def prune_schema(schema: StructType, paths: list[str]) -> StructType:
    """The part of ``schema`` that holds the given dotted leaf paths.

    Paths step through arrays of structs transparently, so
    ``data.statusDetails.state`` keeps ``state`` inside the elements of
    ``statusDetails`` inside the elements of ``data``.  Reading Parquet with
    the pruned schema fetches only those leaf columns; Spark cannot prune
    nested fields through a generator that reads many of them.
    """
    tree: dict = {}
    for path in paths:
        node = tree
        for part in path.split("."):
            node = node.setdefault(part, {})

    def prune(dtype: DataType, node: dict) -> DataType:
        if not node:
            return dtype
        if isinstance(dtype, ArrayType):
            return ArrayType(prune(dtype.elementType, node), dtype.containsNull)
        if isinstance(dtype, StructType):
            fields = [
                StructField(f.name, prune(f.dataType, node[f.name]), f.nullable)
                for f in dtype.fields
                if f.name in node
            ]
            missing = set(node) - {f.name for f in dtype.fields}
            if missing:
                raise ValueError(f"unknown field(s) {sorted(missing)} in schema {dtype.simpleString()}")
            return StructType(fields)
        raise ValueError(f"cannot step into {dtype.simpleString()}")

    return prune(schema, tree)


def read_columns(spark: SparkSession, base_dir: str, name: str, paths: list[str]) -> DataFrame:
    """Read only the listed (possibly nested) columns of a table."""
    path = table_path(base_dir, name)
    full = spark.read.parquet(path).schema
    return spark.read.schema(prune_schema(full, paths)).parquet(path)
