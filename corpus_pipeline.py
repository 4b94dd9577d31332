"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept, and writes its result
as Parquet before it returns it.  So its Python steps get texts by their size,
whatever settings the session has where the result is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import decontaminate, jobs, near_duplicates, packing, pii, quality
from skyledger.llm.shared import read_documents, stored
from skyledger.sources.tables import table_path


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Documents whose id is not in ``dropped``; rows without an id stay, rows that share one share its fate.

    The ids are stored first, so that their size is known: while it is small
    they are sent to the documents, and no text is shuffled.
    """
    ids = stored(dropped.select("doc_id").distinct(), "dropped-ids")
    return docs.join(ids, "doc_id", "left_anti").select(*docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    scored = quality.score(docs, jobs.quality_model(spark, base_dir), name="_quality")
    return stored(scored.where(F.col("_quality") >= jobs.ACCEPT_AT).select(*docs.columns), "pipeline-quality")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id."""
    groups = near_duplicates.near_duplicate_groups(docs)
    return stored(without(docs, groups.where(~F.col("kept"))), "pipeline-near-duplicates")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = decontaminate.find_leaks(docs, spark.read.parquet(table_path(base_dir, "benchmark")))
    return stored(without(docs, leaks), "pipeline-decontamination")


def remove_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace personal data and the words that disclose it."""
    safe = pii.sanitise(docs).drop("text").withColumnRenamed("safe_text", "text")
    return stored(safe.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns), "pipeline-personal-data")


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences."""
    return stored(packing.pack(docs), "pipeline-packing")


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", remove_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents of ``base_dir``; the pieces of the packed sequences."""
    docs = read_documents(spark, base_dir)
    for _, stage in STAGES:
        docs = stage(spark, docs, base_dir)
    return docs
