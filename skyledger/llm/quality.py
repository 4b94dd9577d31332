"""Quality of texts by how well they compress with dictionaries of good and of bad text.

A zstandard dictionary is trained on the texts of each label.  A new text is
compressed with both: a text like the good ones gets smaller with the good
dictionary.  The difference of the two sizes and the size itself, both divided
by the text's length, go through a logistic calibration fitted on labelled texts
that neither dictionary has seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.shared import release_memory

DICTIONARY_BYTES = 112_640
SAMPLE_TEXTS = 2500  # of each label, half for its dictionary and half for the calibration
LONGEST_SAMPLE = 50_000  # characters; longer texts are scored whole but not learned from
LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    weights: tuple[float, ...]

    def scores(self, texts: list[str]) -> np.ndarray:
        """Probability of the good label for each text."""
        return _sigmoid(_terms(_features(texts, self.good, self.bad)) @ np.array(self.weights))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    if not content:
        return zstandard.ZstdCompressor(level=LEVEL, write_content_size=False, write_checksum=False)
    dictionary = zstandard.ZstdCompressionDict(content)
    dictionary.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False, write_checksum=False, write_dict_id=False)


def _features(texts: list[str], good: bytes, bad: bytes) -> np.ndarray:
    """Per text: (size with the bad dictionary - size with the good one) / length, and the smaller size / length."""
    raw = [x.encode() for x in texts]
    sizes = np.array([[len(c.compress(x)) for x in raw] for c in (_compressor(good), _compressor(bad))], dtype=float)
    length = np.array([len(x) for x in raw], dtype=float) + 16  # an empty text still makes a frame
    return np.stack([(sizes[1] - sizes[0]) / length, sizes.min(axis=0) / length], axis=1).reshape(len(texts), 2)


def _terms(features: np.ndarray) -> np.ndarray:
    """Inputs of the calibration: the difference, the size, and their squares and product."""
    d, s = features[:, 0] * 10, features[:, 1] * 5
    return np.stack([np.ones_like(d), d, s, d * d, s * s, d * s], axis=1)


def fit(
    docs: DataFrame, labels: DataFrame, label_column: str = "quality", text_column: str = "text", id_column: str = "doc_id",
    sample_texts: int = SAMPLE_TEXTS,
) -> QualityModel:
    """Train on documents that ``labels`` marks 1 (good) or 0 (bad); other labels and null texts are left out.

    About ``sample_texts`` documents of each label are drawn by a hash of their id.
    The drawn ids are few at any input size, so they are sent to the
    documents, and those are read once without a shuffle.  With one label
    missing every text gets the other's share as its score.
    """
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).where(
        "id is not null and label in (0, 1)")
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    draw = F.pmod(F.xxhash64("id", F.lit(11)), F.lit(1_000_000)) / 1_000_000.0
    share = F.create_map(*[F.lit(x) for k in (0, 1) for x in (k, sample_texts / max(sizes.get(k, 0), sample_texts))])
    drawn = known.where(draw < share[F.col("label")]).dropDuplicates(["id"])
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sample = texts.join(F.broadcast(drawn), "id").where(F.length("text") <= LONGEST_SAMPLE).dropDuplicates(["id"]).select(
        "text", "label", (F.pmod(F.xxhash64("id", F.lit(12)), F.lit(2)) == 0).alias("calibrate")).orderBy("id").collect()
    texts = {k: [r["text"] for r in sample if r["label"] == k and not r["calibrate"]] for k in (0, 1)}
    good, bad = _dictionary(texts[1]), _dictionary(texts[0])
    held = [r for r in sample if r["calibrate"]] or sample
    if not held:
        return QualityModel(good, bad, (0.0,) * 6)
    terms = _terms(_features([r["text"] for r in held], good, bad))
    return QualityModel(good, bad, tuple(_logistic(terms, np.array([r["label"] for r in held], dtype=float)).tolist()))


def _dictionary(texts: list[str]) -> bytes:
    """A dictionary of typical content; the texts themselves where they are too few to train one."""
    samples = [part for x in texts for part in _parts(x.encode())]
    size = min(DICTIONARY_BYTES, sum(map(len, samples)) // 8)
    try:
        return zstandard.train_dictionary(size, samples, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def _parts(raw: bytes, size: int = 2048) -> list[bytes]:
    return [raw[at:at + size] for at in range(0, len(raw), size)]


def _logistic(terms: np.ndarray, labels: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Logistic regression by Newton steps; the penalty keeps separable data finite."""
    weights = np.zeros(terms.shape[1])
    for _ in range(30):
        p = _sigmoid(terms @ weights)
        slope = terms.T @ (labels - p) - penalty * weights
        bend = (terms * (p * (1 - p))[:, None]).T @ terms + penalty * np.eye(len(weights))
        step = np.linalg.solve(bend, slope)
        weights += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return weights


def score(docs: DataFrame, model: QualityModel, text_column: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with one more column: the probability that the text is good.

    Whole texts are compressed; a null text counts as empty.  An existing
    column ``name`` is replaced.
    """
    docs = docs.drop(name)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # two dictionaries of fixed size

    @F.pandas_udf("double")
    def probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.scores(texts.fillna("").tolist()), dtype=float)
        release_memory()

    return docs.withColumn(name, probability(F.col(text_column)))
