"""Jobs over the text tables: each takes (spark, base_dir) and applies one operator to a whole table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import chat, code_search, decontaminate, language, near_duplicates, ngrams, packing, pii, quality, resampling, secrets
from skyledger.llm import vector_search, whitening
from skyledger.llm.shared import fold, read_documents, stored
from skyledger.sources.tables import table_path

ACCEPT_AT = 0.3  # least quality score of a text worth keeping


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is held out from training."""
    docs = read_documents(spark, base_dir)
    model = language.fit(docs.where(fold("doc_id", 5) != 0))
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item."""
    return decontaminate.find_leaks(read_documents(spark, base_dir), spark.read.parquet(table_path(base_dir, "benchmark")))


def quality_model(spark: SparkSession, base_dir: str) -> quality.QualityModel:
    """Fitted on the labelled documents, without a held-out fifth."""
    labels = spark.read.parquet(table_path(base_dir, "labels")).select("doc_id", "quality")
    return quality.fit(read_documents(spark, base_dir), labels.where(fold("doc_id", 5) != 0))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document and whether it is good enough."""
    scored = quality.score(read_documents(spark, base_dir).select("doc_id", "text"), quality_model(spark, base_dir))
    return scored.select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= ACCEPT_AT).cast("int").alias("predicted"))


def secret_findings(spark: SparkSession, base_dir: str, reviewed: DataFrame | None = None) -> DataFrame:
    """Every long token and assigned credential of every document with the probability that it is a secret.

    ``reviewed`` findings (doc_id, start, end, label) are learned from; without them, what is known of the values is.
    """
    found = stored(secrets.candidates(read_documents(spark, base_dir)), "secret-candidates")
    labelled = secrets.label_by_evidence(found) if reviewed is None else found.join(reviewed, ["doc_id", "start", "end"])
    return secrets.classify(found, secrets.fit(labelled))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and read them back from the output: turns and learned text as digests."""
    formatted = chat.format_conversations(conversations)
    turns, learned = chat.read_turns(F.col("formatted")), chat.learned_text(F.col("segments"))
    read = formatted.select("conv_id", "formatted", "wrong_turn", turns.alias("turns"), learned.alias("learned"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(F.concat_ws("", lines), 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"), "wrong_turn")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 highest inner products for every twentieth embedding, against all others."""
    rows = spark.read.parquet(table_path(base_dir, "embeddings")).select(
        F.col("vec_id").alias("id"), vector_search.quantised("embedding").alias("vector"))
    return vector_search.top_scores(rows, rows.where("id % 20 = 0"), 20)


def _of_kind(kind: int) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Places of personal data, and of words that disclose it, in every document."""
    found = pii.sanitise(read_documents(spark, base_dir).select("doc_id", "text")).select("doc_id", "spans")
    names = F.array(*[F.lit(k) for k in pii.KINDS])

    def listed(spans: str | Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])))

    counts = [
        F.size(F.filter("spans", _of_kind(k))).cast("bigint").alias(f"n_{name}")
        for k, name in enumerate(pii.PATTERNS)]
    base = F.filter("spans", lambda s: s["kind"] < len(pii.PATTERNS))
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed("spans").alias("spans"))


def near_duplicates_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by pairs of words."""
    return near_duplicates.near_duplicate_groups(read_documents(spark, base_dir), words_per_shingle=2)


def document_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probability of every document under an n-gram model; a tenth of them is held out from training."""
    docs = read_documents(spark, base_dir).select("doc_id", "text").withColumn("train", fold("doc_id", 10) != 0)
    scores = ngrams.score_texts(docs, "train")
    return scores.withColumn("held_out", fold("doc_id", 10) == 0)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's tokens in training sequences of 2048, as digests of the pieces."""
    pieces = packing.pack(read_documents(spark, base_dir))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def documents_like_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weight of every document by how much its words resemble the benchmark's, and the ranks of those drawn."""
    return resampling.resample(read_documents(spark, base_dir), spark.read.parquet(table_path(base_dir, "benchmark")))


def neighbours_by_code(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest embeddings found for every twentieth one, among all others."""
    rows = spark.read.parquet(table_path(base_dir, "embeddings"))
    return code_search.nearest(rows.select(
        F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), (F.col("vec_id") % 20 == 0).alias("asked")))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding on the eight strongest components, scaled to variance 1."""
    rows = whitening.whiten(spark.read.parquet(table_path(base_dir, "embeddings")), "vec_id", "embedding")
    return rows.withColumnRenamed("id", "vec_id").withColumn("deviation", F.expr("try_cast(deviation as bigint)"))
