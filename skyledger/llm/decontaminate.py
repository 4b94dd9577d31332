"""Benchmark questions inside documents, also with other numbers, names or units.

Every text is brought to a template: numbers, names and units become typed
placeholders, the other words are lower-cased without punctuation.  A window is
a run of at least five template words that goes on until it holds three ordinary
ones, so a formula takes part however many numbers it has.  Windows are joined by
hash with those of the benchmark.  A document holds an item when it has at least
half of the item's windows and the values in the placeholders match up: one value
of the item always stands for the same value of the document, as in a question
asked anew with other figures.  A document may hold an item several times with
different figures, so the values are compared within each occurrence.

An item with fewer ordinary words than that, but two at least, is compared as one
whole template.  Capitals tell no names where all words have them.  So a document
also holds an item when it has half of the windows of the item's very words in any
case, or all words of an item shorter than a window.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.flags import hash_flags, may_hold
from skyledger.llm.packing import by_size
from skyledger.llm.shared import releasing, stored
from skyledger.llm.wordhash import hash_spans, hash_words, mix, text_buffer, word_bounds

WINDOW = 5
ORDINARY_WORDS = 3  # of a window; one with fewer fits too many texts
WHOLE_ORDINARY_WORDS = 2  # of an item that is compared as a whole
BYTES_AT_ONCE = 1 << 20  # of text, to bound a task's memory
TEMPLATE, WHOLE = 0, -1  # forms of a window; other numbers are the size of a run of the very words

# Words for units of measure, money and time that may follow a number.
UNITS = """
mm cm m km in ft yd mi mile miles inch inches foot feet yard yards meter meters metre metres
g kg mg lb lbs oz gram grams kilogram kilograms pound pounds ounce ounces ton tons
l ml liter liters litre litres gallon gallons cup cups
s sec ms min h hr second seconds minute minutes hour hours day days week weeks month months year years
dollar dollars cent cents euro euros usd eur gbp percent degree degrees mph kmh watt watts volt volts
""".split()

_PUNCTUATION = np.zeros(256, dtype=bool)
_PUNCTUATION[[b for b in range(0x21, 0x7F) if not chr(b).isalnum()]] = True
_DIGIT = np.zeros(256, dtype=bool)
_DIGIT[ord("0"):ord("9") + 1] = True
_UPPER = np.zeros(256, dtype=bool)
_UPPER[ord("A"):ord("Z") + 1] = True
_SENTENCE_END = np.zeros(256, dtype=bool)
_SENTENCE_END[[ord(c) for c in ".!?:"]] = True
_UNIT_HASHES = np.sort(hash_words(pa.array(UNITS)).hashes)
_VARIABLE_HASHES = hash_words(pa.array(list("bcdefghjklmnopqrstuvwxyz"))).hashes
_NUMBER, _NAME, _UNIT = (np.uint64(0xF1E1D000 + k) for k in range(3))


def template(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Template words, the words themselves, whether each is a placeholder, and where each text begins.

    A word with a digit is a number.  A unit counts only after a number.  A name
    is a capitalised word that does not begin a sentence, or a single letter other
    than "a" and "i", as variables have.  Punctuation alone is no word.
    """
    written, edges = text_buffer(texts)
    capital = _UPPER[written[word_bounds(written, edges)[0]]]
    data, offsets = text_buffer(pc.utf8_lower(texts))  # letters beyond A to Z may change their length
    starts, ends = word_bounds(data, offsets)
    words = hash_spans(data, starts, ends, _PUNCTUATION)
    real = words != mix(np.zeros(1, np.uint64))[0]
    number = np.zeros(len(starts), bool)
    if len(starts):
        digits = np.concatenate([[0], np.cumsum(_DIGIT[data], dtype=np.int64)])
        number = digits[ends] > digits[starts]
        after_end = np.concatenate([[True], _SENTENCE_END[data[ends[:-1] - 1]]])
        after_end[np.minimum(np.searchsorted(starts, offsets[:-1]), len(starts) - 1)] = True
        name = capital & ~after_end & ~number
        name |= np.isin(words, _VARIABLE_HASHES)
        words, number, name = words[real], number[real], name[real]
    else:
        name = number
    starts = starts[real]
    unit = np.zeros(len(words), bool)
    if len(words):
        at = np.minimum(np.searchsorted(_UNIT_HASHES, words), len(_UNIT_HASHES) - 1)
        unit[1:] = (_UNIT_HASHES[at] == words)[1:] & number[:-1] & ~number[1:]
    name &= ~unit
    out = words.copy()
    out[number], out[name], out[unit] = _NUMBER, _NAME, _UNIT
    return out, words, number | name | unit, np.searchsorted(starts, offsets)


def _window_ends(slot: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where the template window that begins at each word ends; 0 if its text ends before."""
    n = len(slot)
    ordinary = np.flatnonzero(~slot)
    third = np.searchsorted(ordinary, np.arange(n)) + ORDINARY_WORDS - 1
    ends = np.append(ordinary + 1, np.full(ORDINARY_WORDS, n + WINDOW))[np.minimum(third, len(ordinary))]
    ends = np.maximum(ends, np.arange(n) + WINDOW)
    return np.where(ends <= np.repeat(first[1:], np.diff(first)), ends, 0)


def _window_rows(rows: DataFrame, present: np.ndarray | None = None, sizes: Iterable[tuple[int, int]] = ()) -> DataFrame:
    """(id, form, place, window, size, slots) per window of a text.

    ``form`` is ``TEMPLATE``, ``WHOLE``, or the size of a run of the very words,
    numbers and names included.  ``slots`` are the values in the placeholders of the
    first two.  A benchmark item shorter than a window is one run of its words.
    With ``present`` flags the rows are documents: only windows that may be among
    the flagged ones are given, in the forms and ``sizes`` that the benchmark has.
    """
    shared = None if present is None else rows.sparkSession.sparkContext.broadcast(present)
    longest = max((size for form, size in sizes if form == TEMPLATE), default=0)
    wholes = sorted({size for form, size in sizes if form == WHOLE})
    runs = sorted({size for form, size in sizes if form > 0})

    def spans(slot: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Form, begins and ends of the windows of a batch."""
        ends = _window_ends(slot, first)
        lengths, begins = np.diff(first), np.arange(len(slot))
        text_end = np.repeat(first[1:], lengths)
        if shared is None:
            at = np.flatnonzero(ends)
            yield TEMPLATE, at, ends[at]
            ordinary = np.concatenate([[0], np.cumsum(~slot)])
            ordinary = ordinary[first[1:]] - ordinary[first[:-1]]
            short = np.flatnonzero((ordinary >= WHOLE_ORDINARY_WORDS) & (ordinary < ORDINARY_WORDS) & (lengths >= WINDOW))
            yield WHOLE, first[short], first[short + 1]
            for size in range(1, WINDOW + 1):
                fits = begins + size <= text_end if size == WINDOW else np.repeat(lengths == size, lengths) & (begins + size == text_end)
                yield size, begins[fits], begins[fits] + size
        else:
            at = np.flatnonzero((ends > 0) & (ends - begins <= longest))
            yield TEMPLATE, at, ends[at]
            for form, size in [*((WHOLE, n) for n in wholes), *((n, n) for n in runs)]:
                at = begins[begins + size <= text_end]
                yield form, at, at + size

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in by_size(whole, "text", BYTES_AT_ONCE)):
            shape, words, slot, first = template(batch.column("text"))
            text = np.repeat(np.arange(len(first) - 1), np.diff(first))
            of_shape, of_words = RunHashes(shape), RunHashes(words)
            for form, begins, ends in spans(slot, first):
                hashes = (of_words if form > 0 else of_shape).of(begins, ends)
                if shared is not None:
                    good = may_hold(shared.value, hashes)
                    begins, ends, hashes = begins[good], ends[good], hashes[good]
                values = [[] if form > 0 else words[b:e][slot[b:e]].view(np.int64) for b, e in zip(begins, ends)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(text[begins])), pa.array(np.full(len(begins), form), pa.int32()),
                     pa.array(begins - first[text[begins]], pa.int64()), pa.array(hashes.view(np.int64)),
                     pa.array(ends - begins, pa.int64()), pa.array(values, pa.list_(pa.int64()))],
                    names=["id", "form", "place", "window", "size", "slots"])

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(releasing(find), f"id {id_type}, form int, place bigint, window bigint, size bigint, slots array<bigint>")


class RunHashes:
    """Hashes of runs of words, each in the same time however long the run is.

    The words are the digits of a number in an odd base; a run is the difference of
    two of its beginnings, moved to the same place by the base's inverse.
    """

    BASE = 0x9E3779B97F4A7C15

    def __init__(self, words: np.ndarray):
        self.back = self._powers(pow(self.BASE, -1, 1 << 64), len(words))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(words) * self._powers(self.BASE, len(words))[:-1], dtype=np.uint64)])

    @staticmethod
    def _powers(base: int, n: int) -> np.ndarray:
        return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, base, np.uint64)]), dtype=np.uint64)

    def of(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[begins]) * self.back[begins] + (ends - begins).astype(np.uint64))


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    item_column: str = "item_id", item_text_column: str = "text", least_share: float = 0.5,
) -> DataFrame:
    """One row per document and benchmark item it holds: ids, matched, windows, slots, consistent.

    ``matched`` of the item's ``windows`` distinct windows occur in the document.
    Of the ``slots`` distinct pairs of an item's value and the document's value
    in its place, ``consistent`` are the only one for the item's value; at least
    half of them must be, in the whole document or in one occurrence of the item.
    The figures are those of the occurrence that matches best, by template or
    word for word.  An item of fewer than five words is found where these stand
    in a row.  Null or empty texts and rows without id match nothing.  Rows that
    share an id count as one.
    """
    items = stored(_window_rows(
        benchmark.select(F.col(item_column).alias("id"), F.col(item_text_column).alias("text")).where("id is not null")
    ).select(F.col("id").alias("item"), "form", F.col("place").alias("at"), "window", "size", F.col("slots").alias("theirs")).distinct(), "benchmark-windows")
    forms = items.groupBy("item", "form").agg(F.countDistinct("window").alias("windows"), F.max(F.col("at") + F.col("size")).alias("words"))
    sizes = [tuple(r) for r in items.select("form", F.when(F.col("form") != TEMPLATE, F.col("size")).alias("size")).distinct().collect()]
    longest = items.where(F.col("form") == TEMPLATE).agg(F.max("size")).first()[0] or 0
    sizes = [(form, longest if form == TEMPLATE else size) for form, size in sizes]

    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("id is not null")
    windows = stored(_window_rows(source, hash_flags(items, "window"), sizes).select("id", "place", "window", "slots").distinct(), "document-windows")
    pairs = windows.select("id", "window").distinct().join(rarest_windows(items, forms, least_share), "window").select("id", "item", "form").distinct()
    hits = (
        pairs.join(items.drop("size"), ["item", "form"]).join(windows, ["id", "window"])
        .groupBy("id", "item", "form").agg(F.collect_list(F.struct("place", "at", "window", "slots", "theirs")).alias("hits"))
        .join(forms, ["item", "form"]).where(F.size(F.array_distinct("hits.window")) >= F.col("windows") * least_share)
    )

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                best_occurrence([tuple(h.values()) for h in found.as_py()], words.as_py(), windows.as_py() * least_share)
                for found, words, windows in zip(*(batch.column(c) for c in ("hits", "words", "windows")))]
            kept = pa.array([k for k, row in enumerate(rows) if row], pa.int64())
            figures = np.array([row for row in rows if row], np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(kept) for c in ("id", "item")), pa.array(figures[:, 0]), batch.column("windows").take(kept),
                 pa.array(figures[:, 1]), pa.array(figures[:, 2])],
                names=["id", "item", "matched", "windows", "slots", "consistent"])

    id_type, item_type = (hits.schema[c].dataType.simpleString() for c in ("id", "item"))
    found = hits.mapInArrow(
        releasing(judge), f"id {id_type}, item {item_type}, matched bigint, windows bigint, slots bigint, consistent bigint")
    best = found.groupBy("id", "item").agg(
        F.max_by(F.struct("matched", "windows", "slots", "consistent"), F.struct(F.col("matched") / F.col("windows"), "matched")).alias("best"))
    return best.select(F.col("id").alias(id_column), F.col("item").alias(item_column), "best.*")


def rarest_windows(items: DataFrame, forms: DataFrame, least_share: float) -> DataFrame:
    """(item, form, window): so many of each item's rarest windows that no document with enough of all lacks them all.

    A phrase that stands in many items is thus looked up for few of them.
    """
    each = items.select("item", "form", "window").distinct()
    common = each.groupBy("window").agg(F.count("*").alias("items"))
    order = Window.partitionBy("item", "form").orderBy("items", "window")
    enough = F.col("windows") - F.ceil(F.col("windows") * least_share) + 1
    return each.join(common, "window").withColumn("rank", F.row_number().over(order)).join(forms, ["item", "form"]).where(
        F.col("rank") <= enough).select("item", "form", "window")


def best_occurrence(hits: list[tuple], words: int, least: float) -> tuple[int, int, int] | None:
    """(matched, slots, consistent) of the best match of an item of ``words`` words, or None.

    A hit is a window's place in the document and in the item, its hash, and the
    values in its placeholders in both.  The hits of one occurrence have about the
    same shift between both places; those of two differ by the item's length.
    """
    support = Counter(place - at for place, at, *_ in hits)
    aligned = {}
    for hit in sorted(hits, key=lambda h: (support[h[0] - h[1]], -h[1])):
        aligned[hit[0], hit[2], tuple(hit[3])] = hit  # of an item's equal windows, the one whose neighbours match too
    groups = defaultdict(list)
    step = max(1, words // 2)
    for hit in aligned.values():
        band = (hit[0] - hit[1]) // step
        for group in (None, band, band - 1):  # None is the whole document
            groups[group].append(hit)
    best = None
    for group in groups.values():
        matched = len({hit[2] for hit in group})
        if matched >= least:
            pairs = {pair for *_, ours, theirs in group for pair in zip(theirs, ours)}
            partners = Counter(theirs for theirs, _ in pairs)
            consistent = sum(n == 1 for n in partners.values())
            if 2 * consistent >= len(pairs):
                best = max(best or (0, 0, 0), (matched, len(pairs), consistent))
    return best
