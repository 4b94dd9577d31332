import random

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm.components import connected_components
from skyledger.llm.near_duplicates import near_duplicate_groups, similar_sets
from skyledger.llm.registers import BUCKETS, registers
from skyledger.llm.wordhash import hash_words, mix, shingles

WORDS = [f"w{k}" for k in range(400)]


def brute_force(rows, size, percent=80):
    """Components over all pairs, with Python sets of word tuples."""
    sets = {}
    for doc, text in rows:
        words = bytes(text or "", "utf-8").lower().split()
        n = min(size, len(words))
        sets[doc] = {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set()
    root = {doc: doc for doc in sets}
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {doc: low if r == high else r for doc, r in root.items()}
    return {doc: (len(sets[doc]), root[doc], root[doc] == doc) for doc in sets}


def corpus():
    """Texts made up for the test: copies edited more or less, a large group of copies, and odd rows."""
    rng = random.Random(5)
    rows = []
    for base in range(25):
        words = rng.choices(WORDS, k=rng.choice([3, 5, 9, 40, 200]))
        for _ in range(rng.choice([1, 2, 6, 12])):
            copy = [rng.choice(WORDS) if rng.random() < rng.choice([0, 0.02, 0.06, 0.1]) else w for w in words]
            rows.append((len(rows) + 1, " ".join(copy)))
    rows += [(len(rows) + 1 + k, "The same text over and over again") for k in range(300)]
    rows += [(9001, None), (9002, ""), (9003, " \n\t"), (9004, "one"), (9005, "ONE"), (9006, "x" * 200_000)]
    return rows


@pytest.mark.parametrize("size", [2, 5])
def test_groups_equal_those_of_all_pairs(spark, size):
    rows = corpus()
    docs = spark.createDataFrame([(d, t, 0, "x") for d, t in rows], "doc_id long, text string, node int, id string").repartition(5)
    found = near_duplicate_groups(docs, words_per_shingle=size).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == brute_force(rows, size)
    assert len(found) == len(rows)


def test_empty_table_repeated_and_missing_ids(spark):
    schema = "doc_id long, text string"
    assert near_duplicate_groups(spark.createDataFrame([], schema)).count() == 0
    rows = near_duplicate_groups(spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b"), (2, "a b")], schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in rows) == [(0, 0, True), (1, 1, True), (1, 1, True), (2, 1, False)]


def test_words_are_split_at_ascii_spaces_only():
    words = hash_words(pa.array(["The cat", None, "a\x0bb  C", "the cat", "", "c"]))
    assert np.diff(words.first).tolist() == [1, 0, 3, 1, 0, 1]
    assert words.of(0)[0] == words.of(3)[0] and words.of(2)[2] == words.of(5)[0]
    long = "y" * 150_000  # longer than the blocks that are hashed at a time
    first, second = hash_words(pa.array([f"a {long} b", f"b {long}"])).of(0), hash_words(pa.array([f"b {long}"])).of(0)
    assert first[1] == second[1] and first[2] == second[0]
    assert len(shingles(first, 2)) == 2 and len(shingles(first, 9)) == 1


def test_registers_agree_as_often_as_sets_are_similar():
    values = mix(np.arange(60_000, dtype=np.uint64))
    shares = [
        (registers(np.sort(part[:90])) == registers(np.sort(part[10:]))).mean()
        for part in np.array_split(values, 600)]  # 80 of 100 elements shared
    assert len(registers(values[:1])) == BUCKETS
    assert abs(np.mean(shares) - 0.8) < 0.02


def test_similarity_at_the_threshold_counts():
    own = np.arange(10, dtype=np.uint64)
    assert similar_sets(own[:8], [own, own[1:], own[:4]], 80).tolist() == [True, False, False]


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(1, 60)] + [(100, 90), (90, 100), (7, 7)], "a long, b long")
    found = {r.node: r.root for r in connected_components(edges).collect()}
    assert found == {**{k: 1 for k in range(1, 61)}, 90: 90, 100: 90}
    assert connected_components(edges.limit(0)).count() == 0
