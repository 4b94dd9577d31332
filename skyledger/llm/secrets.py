"""Credentials in texts: long tokens and assigned values, with false positives removed by a random forest.

Every long token is a candidate finding, and so is any value, however short and
with any signs, that is assigned to a credential word or stands where a URL has
its password.  The forest sees how long it is, how
likely its character transitions are in ordinary words, how much of it known word
pieces cover, whether it is part of a path, and whether the words beside it speak
of credentials.  It is trained from labelled findings.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.language import default_vocabulary, read_pieces

CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{12,}={0,2}")
FEATURES = ["length", "digits", "capitals", "transitions", "coverage", "in_path", "credential_words", "assigned"]
CREDENTIAL_WORDS = re.compile(r"(?i)(?:pass(?:word|wd)?|pwd|token|secret|api[_-]?key|access[_-]?key|credential|auth)")
ASSIGNMENT = re.compile(r"[=:]+>?")
ASSIGNED_TO = re.compile(CREDENTIAL_WORDS.pattern + r"[\w.-]*[\"'\]]?\s*$")
VALUE = re.compile(r"""[ \t]*(?:"([^"\r\n]+)"|'([^'\r\n]+)'|["']?(\S+))""")
URL_USER = re.compile(r"://[^\s/:@]*:$")
RUN = re.compile(r"\S*")
CLOSING = re.compile(r"""[\s"',;.)\]}>]*""")
NEARBY = 40  # characters on each side that count as neighbouring words
SAMPLE_FINDINGS = 50_000

LEAST_PLACES = 3  # different surroundings that show a value to be no secret

# Forms of credentials that their issuers document.
KNOWN_FORMS = r"^(?:AKIA|ASIA)[A-Z0-9]{16}$|^gh[pousr]_[A-Za-z0-9]{36}$|^xox[abprs]-[A-Za-z0-9-]{10,}$"


def find_candidates(text: str) -> list[tuple[int, int]]:
    """Start and end of every candidate of a text, in order."""
    long = {m.start(): m.end() for m in CANDIDATE.finditer(text)}
    spans = set(long.items())
    at = run_end = last_at = 0
    while sign := ASSIGNMENT.search(text, at):
        at = sign.end()
        if at > run_end:  # the end of the run of non-space characters, and its last @
            run_end = RUN.match(text, at).end()
            last_at = text.rfind("@", at, run_end)
        if ASSIGNED_TO.search(text[max(0, sign.start() - NEARBY):sign.start()]) and (value := VALUE.match(text, at)):
            start, end = value.span(value.lastindex)
        elif sign.group() == ":" and last_at > at and not text.startswith("//", at):
            start, end = at, last_at
        else:
            continue
        at = end
        if start not in long or not CLOSING.fullmatch(text, long[start], max(end, long[start])):
            spans.add((start, end))
    return sorted(spans)


class CandidateFeatures:
    """Features of candidates.  The character transitions are those of the vocabulary's own pieces."""

    def __init__(self, pieces: list[bytes]):
        words = {p.decode("ascii").strip().lower() for p in pieces if p.strip().isalpha() and p.isascii()}
        self.words = {w for w in words if len(w) >= 3}
        counts = np.full((128, 128), 0.05)
        for word in self.words:
            codes = np.frombuffer(word.encode(), np.uint8)
            np.add.at(counts, (codes[:-1], codes[1:]), 1)
        self.transitions = np.log2(counts / counts.sum(axis=1, keepdims=True))

    def coverage(self, value: str) -> float:
        """Share of the characters inside known words, longest first from the left."""
        at = covered = 0
        while at < len(value):
            size = next((n for n in range(min(8, len(value) - at), 2, -1) if value[at:at + n] in self.words), 0)
            covered += size
            at += size or 1
        return covered / len(value)

    def of(self, text: str, start: int, end: int) -> tuple[float, ...]:
        value = text[start:end]
        codes = np.minimum(np.frombuffer(value.lower().encode(), np.uint8), 127)
        before, after = text[max(0, start - NEARBY):start], text[end:end + NEARBY]
        return (
            float(len(value)), sum(map(str.isdigit, value)) / len(value), sum(map(str.isupper, value)) / len(value),
            float(self.transitions[codes[:-1], codes[1:]].mean()) if len(codes) > 1 else 0.0, self.coverage(value.lower()),
            float("/" in value or before[-1:] in ("/", ".", "\\")),
            float(bool(CREDENTIAL_WORDS.search(before) or CREDENTIAL_WORDS.search(after) or URL_USER.search(before) and "@" in after[:1])),
            float(bool(re.search(r"[=:]>?\s*[\"']?$", before))))


def _surroundings(text: str, start: int, end: int) -> int:
    return zlib.crc32(f"{text[max(0, start - NEARBY):start]}\0{text[end:end + NEARBY]}".encode())


def candidates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", vocabulary: str | None = None) -> DataFrame:
    """(id, start, end, value, surroundings, features...) of every candidate in every whole text; null texts have none.

    ``surroundings`` is a hash of the text on both sides.
    """
    path = vocabulary or default_vocabulary()
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("text is not null")

    def find(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        features = CandidateFeatures(read_pieces(path))
        for part in parts:
            rows = [
                (doc, start, end, text[start:end], _surroundings(text, start, end), *features.of(text, start, end))
                for doc, text in zip(part["id"], part["text"]) for start, end in find_candidates(text)]
            yield pd.DataFrame(rows, columns=["id", "start", "end", "value", "surroundings", *FEATURES])

    id_type = source.schema["id"].dataType.simpleString()
    found = source.mapInPandas(
        find, f"id {id_type}, start bigint, end bigint, value string, surroundings bigint, " + ", ".join(f"{f} double" for f in FEATURES))
    return found.withColumnRenamed("id", id_column)


def label_by_evidence(found: DataFrame) -> DataFrame:
    """First labels where nobody has reviewed findings yet, from what the forest doesn't see.

    1 for values in a form that an issuer of credentials documents, without
    the issuers' own examples.  0 for values that stand in several different
    surroundings: a secret has one place and its copies, while words, names
    and paths recur anywhere.  The label of all others is null.
    """
    places = found.groupBy("value").agg(F.countDistinct("surroundings").alias("places")).where(F.col("places") >= LEAST_PLACES)
    issued = F.regexp_like("value", F.lit(KNOWN_FORMS)) & ~F.contains(F.upper("value"), F.lit("EXAMPLE"))
    return found.join(places, "value", "left").withColumn(
        "label", F.when(issued, 1.0).when(F.col("places").isNotNull(), 0.0)).drop("places")


def fit(labelled: DataFrame, trees: int = 40, sample_findings: int = SAMPLE_FINDINGS) -> RandomForestClassificationModel | float:
    """Train on findings with a ``label`` of 0 or 1, on a random sample of about ``sample_findings`` of each.

    Where only one label occurs there is nothing to tell apart: the
    result is that label, the score of every finding; without labels it is 0.5.
    """
    labelled = labelled.where("label in (0, 1)")
    sizes = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return float(next(iter(sizes), 0.5))
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, sample_findings / n))])
    draw = F.pmod(F.xxhash64("value", "start"), F.lit(1_000_000)) / 1_000_000.0
    sample = _assembled(labelled.where(draw < share[F.col("label")]))
    total = sum(sizes.values())
    weight = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, total / (2.0 * n))])
    forest = RandomForestClassifier(numTrees=trees, maxDepth=8, seed=1, weightCol="weight")
    return forest.fit(sample.withColumn("weight", weight[F.col("label")]))


def _assembled(found: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(found)


def classify(found: DataFrame, model: RandomForestClassificationModel | float) -> DataFrame:
    """``found`` with score, the probability of a real secret, and is_secret."""
    if isinstance(model, float):
        scored = found.withColumn("score", F.lit(model))
    else:
        scored = model.transform(_assembled(found)).withColumn("score", vector_to_array("probability")[1]).drop(
            "features", "rawPrediction", "probability", "prediction")
    return scored.drop("surroundings").withColumn("is_secret", F.col("score") >= 0.5)
