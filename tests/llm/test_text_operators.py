import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skyledger.llm import chat, decontaminate, packing, pii, tokens, vector_search
from skyledger.llm.decontaminate import find_leaks
from skyledger.llm.shared import stored
from skyledger.llm.tokens import default_tokenizer

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def checksum(digits):
    doubled = [int(c) * (1 + k % 2) for k, c in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10


def plain_spans(text):
    """The personal data of a text by the plain patterns, one regular expression at a time."""
    rules = {
        "email": lambda v, d: True, "ip": lambda v, d: all(int(x) <= 255 for x in v.split(".")),
        "card": lambda v, d: 14 <= len(d) <= 19 and not checksum(d), "phone": lambda v, d: 10 <= len(d) <= 15}
    found = [(m.start(), k, m.end()) for k, (kind, p) in enumerate(PLAIN.items()) for m in re.finditer(p, text or "")
             if rules[kind](m.group(), re.sub("[^0-9]", "", m.group()))]
    return sorted(found)


def test_personal_data_equals_the_plain_patterns(spark):
    """Addresses and numbers here are made up for the test."""
    rng = random.Random(1)
    alphabet = ["a", "b@", "@", ".", "1", "25", "255", "256.", "4111", " ", "-", "+1", "(", ")", "_", "é", "𝒳", "4111 1111 1111 1111"]
    texts = ["".join(rng.choices(alphabet, k=40)) for _ in range(400)]
    texts += [None, "", "a@b.com_x@y.z.w 1.2.3.4.5.6.7.8", "1" * 100_000, "a" * 100_000 + "@", "+1" + "-2" * 50_000]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, spans string")
    found = pii.sanitise(docs).collect()
    assert len(found) == len(texts)
    for r in found:
        assert [(s.start, s.kind, s.end) for s in r.spans] == plain_spans(r.text)
        assert all(r.text[s.start:s.end] == s.value for s in r.spans)
        assert r.safe_text == r.text if not r.spans else r.safe_text != r.text


def test_words_that_give_an_address_away_are_removed(spark):
    """A made-up nickname stands beside one address in many different texts and nowhere else."""
    rng = random.Random(2)
    words = [a + b for a in ("ka", "lo", "mi", "tu") for b in ("ra", "se", "no", "pi", "du")]
    def some():
        return " ".join(rng.choices(words, k=12))
    rows = [(k, f"{some()} Zorblax x.y@mail.example {some()}") for k in range(8)]
    rows += [(100 + k, some()) for k in range(300)] + [(500, "Zorb ka lo")]
    found = {r.doc_id: r for r in pii.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all("Zorblax" not in found[k].safe_text and "[EMAIL]" in found[k].safe_text for k in range(8))
    assert all(found[k].safe_text == t for k, t in rows if k >= 100)
    assert sum(len(found[k].spans) for k in range(8)) == 16


def test_copies_do_not_hide_words_that_give_an_address_away(spark):
    """The nickname and the address are made up for the test."""
    rng = random.Random(5)
    def some():
        return " ".join("".join(rng.choices("abcdefgh", k=3)) for _ in range(12))
    letters = [f"{some()} Zorblax x.y@mail.example {some()}" for _ in range(5)]
    rows = list(enumerate(letters * 20 + [some() for _ in range(300)]))
    found = pii.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id < 100").collect()
    assert len(found) == 100 and all("Zorblax" not in r.safe_text for r in found)


def test_texts_full_of_personal_data_and_any_column_names(spark):
    """The addresses are made up for the test."""
    text = "start " + " ".join(f"user{k}@a{k}.example x" for k in range(5000)) + " end"
    columns = ["doc_id", "text", "general", "removed", "_key", "key", "row", "entities"]
    row, empty = pii.sanitise(spark.createDataFrame([(1, text, *"abcdef"), (2, "", *"abcdef")], columns)).orderBy("doc_id").collect()
    assert row["safe_text"] == "start " + " ".join(["[EMAIL] x"] * 5000) + " end"
    assert all(text[s["start"]:s["end"]] == s["value"] for s in row["spans"]) and len(row["spans"]) == 5000
    assert [row[c] for c in columns[2:]] == list("abcdef") and (empty["spans"], empty["safe_text"]) == ([], "")


def test_words_far_from_an_address_can_give_it_away(spark):
    """Letters, nicknames and addresses are made up for the test."""
    rng = random.Random(6)
    def some(n):
        return ["".join(rng.choices("abcdefgh", k=3)) for _ in range(n)]
    rows = [(k, " ".join(["From Zorblax", *some(40), "so please write to me at my usual address x.y@mail.example"])) for k in range(10)]
    copied = some(80)
    for k in range(100, 110):  # edited copies of one text are no evidence
        copied[rng.randrange(80)] = some(1)[0]
        rows.append((k, " ".join(["From Quibblo", *copied, "a.b@mail.example"])))
    rows += [(k, " ".join(some(40))) for k in range(200, 500)]
    found = {r.doc_id: r.safe_text for r in pii.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all("Zorblax" not in found[k] and "[EMAIL]" in found[k] for k in range(10))
    assert all("Quibblo" in found[k] for k in range(100, 110))


def test_conversations_come_back_from_their_format(spark):
    """Turns made up for the test, some of which imitate the template's own marks."""
    rng = random.Random(4)
    marks = [*chat.DEFAULT_TEMPLATE.control_strings, "\\", "<", "[", "/", "\n", "é", "x"]
    rows = [(c, t, rng.choice(["user", "assistant", "system", "tool", "[TEXT]", None]), "".join(rng.choices(marks, k=6)))
            for c in range(60) for t in range(rng.randint(1, 6))]
    rows += [(900, 0, "user", "hi"), (900, 1, "assistant", None), (901, 0, "user", "a"), (901, 1, "user", "b"), (None, 0, "user", "c")]
    formatted = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = formatted.select(
        "conv_id", "wrong_turn", chat.read_turns(F.col("formatted")).alias("turns"), chat.learned_text(F.col("segments")).alias("learned")).collect()
    for r in found:
        turns = [(role or "", text or "") for c, _, role, text in rows if c == r.conv_id]
        assert [(t.role, t.text) for t in r.turns] == turns
        assert r.learned == "".join(text for role, text in turns if role == "assistant")
    assert {r.conv_id: r.wrong_turn for r in found if r.conv_id is None or r.conv_id >= 900} == {900: None, 901: 2, None: None}


def test_search_equals_all_scores(spark, monkeypatch):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(300, 6)).round(1).tolist() + [[0.5] * 6] * 40
    rows = [(k, v) for k, v in enumerate(vectors)] + [(1000, None), (1020, [0.1, None]), (1040, [float("nan")]), (1060, [float("inf")]), (None, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").select(
        F.col("vec_id").alias("id"), vector_search.quantised("embedding").alias("vector"))
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 100)
    monkeypatch.setattr(vector_search, "QUERY_GROUP", 7)
    found = vector_search.top_scores(table, table.where("id % 20 = 0"), 5).collect()
    whole = np.floor(np.array(vectors) * 64).astype(int)
    expected = set()
    for q in range(0, len(vectors), 20):
        best = sorted((-int(s), k) for k, s in enumerate(whole @ whole[q]) if k != q)[:5]
        expected |= {(q, n + 1, k, -s) for n, (s, k) in enumerate(best)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert vector_search.top_scores(table.limit(0), table).count() == 0


def test_blocks_out_of_reach_are_not_scored():
    vectors = np.repeat(np.eye(8, dtype=np.int64) * 10, 64, axis=0)
    index = vector_search.BlockIndex(np.arange(len(vectors)), vectors)
    assert len(index.high) == 8 and (index.high == index.low).all()
    best = next(index.search(np.array([-1]), np.eye(8, dtype=np.int64)[:1], 3))
    assert best == [(10, 0), (10, 1), (10, 2)]


def test_questions_with_other_figures_are_found(spark):
    """The questions are made up for the test."""
    item = "Maria has 12 apples and buys 30 lbs more from John so how many does Maria have now"
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "too short")], "item_id long, text string")
    rows = [(1, "Well. Anna has 5 apples and buys 7 kg more from Peter so how many does Anna have now. Bye"),
            (2, "Anna has 5 apples"), (3, None), (4, ""), (5, item.upper()), (6, item), (6, item), (None, item),
            (7, "Eve has 5 apples and buys 7 kg more from Bob so how many does Tom have now")]
    found = find_leaks(spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, item_id string"), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} >= {(1, 1), (5, 1), (6, 1)}
    assert {r.doc_id for r in found.collect()} <= {1, 5, 6, 7}
    assert find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark.limit(0)).count() == 0


def test_a_question_is_found_beside_its_variants(spark):
    """The questions are made up for the test."""
    def ask(a, b, c):
        return f"A farmer has {a} red hens and sells {b} of them so how many of the {c} eggs does each buyer get"

    twice = "they add 4 to the old sum and then they add 9 to the old sum and then they stop"
    benchmark = spark.createDataFrame([(1, ask(12, 5, 30)), (2, twice)], "item_id long, text string")
    rows = [(1, f"{ask(12, 5, 30)}. {ask(14, 6, 32)}. {ask(16, 7, 34)}."), (2, f"{ask(14, 6, 32)}. Now {ask(16, 7, 34)}."), (3, twice)]
    found = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (2, 1), (3, 2)}


def test_questions_of_numbers_and_short_ones_are_found(spark):
    """The questions are made up for the test."""
    items = ["Solve 3x + 5 = 20 for x", "What is 12 + 7 * 3 - 4", "Define entropy"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = [(k, f"First some words. {item}? Then others.") for k, item in enumerate(items)]
    rows += [(10, "Solve 4x + 6 = 30 for y"), (11, "What is 1 + 2 * 9 - 5"), (12, "define the entropy"), (13, "entropy"), (14, None)]
    found = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 0), (1, 1), (2, 2), (10, 0), (11, 1)]


def test_a_phrase_of_many_questions_is_looked_up_for_few(spark):
    """The questions are made up for the test."""
    rng = random.Random(8)
    def word():
        return "".join(rng.choices("bcdfglmnprst", k=7))
    items = [(k, f"Which of the following is the best {' '.join(word() for _ in range(9))}") for k in range(200)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = [(k, f"Which of the following is the best {word()} {word()}") for k in range(300)] + [(1000 + k, t) for k, t in items[:20]]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()} == {(1000 + k, k) for k in range(20)}
    windows = decontaminate._window_rows(benchmark.toDF("id", "text")).withColumnRenamed("id", "item")
    forms = windows.groupBy("item", "form").agg(F.countDistinct("window").alias("windows"))
    looked_up = decontaminate.rarest_windows(windows, forms, 0.5)
    assert looked_up.groupBy("window").agg(F.countDistinct("item").alias("items")).where("items > 1").isEmpty()


def test_windows_equal_a_plain_search():
    """Texts of many numbers: the windows found at once are those found word by word."""
    rng = random.Random(4)
    texts = [" ".join(rng.choices(["12", "7", "sum", "of", "then", "x"], k=rng.randint(0, 30))) for _ in range(200)]
    shape, _, slot, first = decontaminate.template(pa.array(texts))
    ends = decontaminate._window_ends(slot, first)
    hashes = decontaminate.RunHashes(shape)
    same = {}
    for begin, stop in zip(first, first[1:]):
        for at in range(begin, stop):
            fits = [e for e in range(at + 5, stop + 1) if (~slot[at:e]).sum() >= 3]
            assert ends[at] == (fits[0] if fits else 0)
            if fits:
                same.setdefault(tuple(shape[at:fits[0]]), set()).add(int(hashes.of(np.array([at]), np.array(fits[:1]))[0]))
    assert all(len(h) == 1 for h in same.values()) and len(set.union(*same.values())) == len(same) > 100


def test_exact_wording_is_found_in_any_case(spark):
    """The question is made up for the test."""
    item = "Én qué año ñandú Élan compró Óscar İzmir über Änderung"
    rows = [(1, item.upper()), (2, item.title()), (3, item.lower()), (4, item)]
    found = find_leaks(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {r.doc_id for r in found.collect()} == {1, 2, 3, 4}


def test_packed_pieces_hold_every_token_once(spark):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(default_tokenizer())
    rng = random.Random(6)
    texts = [" ".join(rng.choices(["the", "cat", "sat.\nOn", "dösen", "x  y", " ", "\n"], k=rng.randint(0, 300))) for _ in range(120)]
    texts += [None, "", "word " * 5000, texts[0]]
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, start int").repartition(3)
    pieces = packing.pack(docs, sequence_tokens=256).toPandas()
    for doc, rows in pieces.sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(rows["ids"]), "<u4").tolist()
        assert ids == [*plain.encode(texts[doc] or "", add_special_tokens=False).ids, 1]
        assert rows["start"].tolist() == [0, *rows["length"].cumsum()[:-1]] and (rows["doc_tokens"] == len(ids)).all()
    assert pieces["doc_id"].nunique() == len(texts)
    fills = []
    for _, rows in pieces.sort_values("offset").groupby("sequence_id"):
        assert rows["offset"].tolist() == [0, *rows["length"].cumsum()[:-1]]
        fills.append(rows["length"].sum())
    assert max(fills) == 256 and sum(f < 256 for f in fills) <= 3


@pytest.mark.parametrize("length, level", [(60, 40), (100, 0), (30, 40)])
def test_a_piece_goes_where_the_squares_grow_least(length, level):
    packer = packing.SumOfSquaresPacker(100)
    packer.levels[[40, 70]] = [3, 1]
    change = {}
    for h in [0, *np.flatnonzero(packer.levels)]:
        if h + length <= 100:
            after = packer.levels.copy()
            after[h] -= h > 0
            after[h + length] += h + length < 100
            change[int(h)] = int((after**2).sum())
    assert change[packer.best_level(length)] == min(change.values()) and packer.best_level(length) == level


def test_texts_reach_python_in_batches_of_bounded_size(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": pa.array([batch.nbytes], pa.int64())})

    texts = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("some words "), 1000).alias("text"))
    found = stored(texts.mapInArrow(sizes, "size bigint"), "batch-sizes").agg(F.sum("size"), F.max("size")).first()
    assert found[0] > 33_000_000 and found[1] < 9_000_000


def test_words_are_tokenized_once_whatever_punctuation_ends_them(monkeypatch):
    from tokenizers import Tokenizer

    asked = []
    plain_ids = tokens._ids
    monkeypatch.setattr(tokens, "_ids", lambda tokenizer, texts: asked.extend(texts) or plain_ids(tokenizer, texts))
    cached, plain = tokens.CachedTokenizer(default_tokenizer()), Tokenizer.from_file(default_tokenizer())
    texts = [
        "So the reshuffled words met again", "So the reshuffled, words... met; again!", "it's 'quoted' don't, x' s' (seen) 7, 7a. é, é–, –, ́, á,",
        "one\ntwo, three.\nFour 中文, ½,  , <|endoftext|>, end\n\n,", "a  b, c", "", " ", ",",
    ]
    for text in texts:
        asked.clear()
        assert np.frombuffer(cached.encode([text])[0], "<u4").tolist() == ids_of_whole(plain, text)
        if text == texts[1]:
            assert not any("words" in x or "reshuffled" in x for x in asked)


def ids_of_whole(tokenizer, text):
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text, add_special_tokens=False).ids
