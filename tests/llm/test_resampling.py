"""Resampling towards a target collection, against features built one by one."""

import hashlib
import math
import re
import zlib

import numpy as np

from skyledger.llm import resampling

WORDS = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id bigint, text string, score string"


def _features(text):
    words = WORDS.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return words, [
        zlib.crc32(" ".join(words[at:at + size]).encode()) % resampling.BUCKETS
        for size in (1, 2, 3) for at in range(len(words) - size + 1)]


def _expected(docs, target, percent):
    found = {i: _features(text) for i, text, _ in docs}
    ours = np.bincount([b for _, f in found.values() for b in f], minlength=resampling.BUCKETS)
    theirs = np.bincount([b for t in target for b in _features(t)[1]], minlength=resampling.BUCKETS)
    rows = {}
    for i, (words, features) in found.items():
        weight = sum(math.floor(1000 * math.log(
            (theirs[b] + 1) * (ours.sum() + 10_000) / ((ours[b] + 1) * (theirs.sum() + 10_000)))) for b in features)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    long_enough = sorted((i for i in rows if len(found[i][0]) >= 20), key=lambda i: (-rows[i][2], i))
    for rank, i in enumerate(long_enough[:percent * len(long_enough) // 100], 1):
        rows[i][3] = rank
    return rows


def test_resampling_equals_single_features(spark):
    rng = np.random.default_rng(2)
    vocabulary = ["Flight", "gate", "été", "日本語", "x1", "delay-time", "it's", "\x7f", "ÀB", "a" * 70, "b" * 5000, "\x00"]
    docs = [(i, " ".join(rng.choice(vocabulary, rng.integers(0, 90))), "extra") for i in range(120)]
    docs += [(200, None, None), (201, "", ""), (202, "One", "")]
    target = ["flight gate delay", "Gate, gate! x1", None]
    df = spark.createDataFrame(docs, SCHEMA).repartition(4)
    got = resampling.resample(df, spark.createDataFrame([(t,) for t in target], "text string"), percent=20)
    assert {r["doc_id"]: [r["n_features"], r["weight"], r["score"], r["rank"]] for r in got.collect()} == _expected(docs, target, 20)


def test_resampling_of_odd_tables(spark):
    target = spark.createDataFrame([("some words",)], "text string")
    assert resampling.resample(spark.createDataFrame([], SCHEMA), target).collect() == []
    repeated = spark.createDataFrame([(7, "same words " * 15, "")] * 10 + [(None, "word " * 30, "")], SCHEMA)
    ranks = sorted(r["rank"] for r in resampling.resample(repeated, target.where("false"), percent=50).collect() if r["rank"])
    assert ranks == [1, 2, 3, 4, 5]
