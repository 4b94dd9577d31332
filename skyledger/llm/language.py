"""Language of a text by unigram pieces, summed over every way to cut its words.

The pieces are those of a fixed public vocabulary.  Each language has a
probability for each piece, and a word's probability is the sum over all its
segmentations into pieces of the product of theirs (forward algorithm).  A text
is scored by its words and the share of the language in the training texts.

The piece probabilities are learned by expectation-maximisation: expected counts
of the pieces over all segmentations (forward-backward), summed by Spark.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
LONGEST_PIECE = 8  # bytes, so that a piece fits a 64-bit number
LONGEST_WORD = 64  # bytes; a longer word is cut, and no piece crosses the cut
SAMPLE_CHARS = 3_000_000  # of each language
ROUNDS = 3


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def read_pieces(path: str) -> list[bytes]:
    """Pieces of a rank file, without those too long for the forward algorithm; all 256 bytes are among them."""
    with open(path, "rb") as lines:
        pieces = {base64.b64decode(line.split()[0]) for line in lines if line.strip()}
    pieces |= {bytes([b]) for b in range(256)}
    return sorted(p for p in pieces if len(p) <= LONGEST_PIECE)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    priors: np.ndarray  # log share of each language
    pieces: list[bytes]
    chances: np.ndarray  # pieces x languages; the last row, for no piece, is zero


def words_of(text: str) -> list[bytes]:
    """Lower-case words with the space before them, cut at ``LONGEST_WORD`` bytes."""
    words = [b" " + w for w in text.lower().encode().split()]
    if max(map(len, words), default=0) <= LONGEST_WORD:
        return words
    return [w[at:at + LONGEST_WORD] for w in words for at in range(0, len(w), LONGEST_WORD)]


class PieceIndex:
    """Numbers of pieces, looked up for many byte strings of one length at once."""

    def __init__(self, pieces: list[bytes]):
        self.none = len(pieces)
        self.by_size = {}
        for size in range(1, LONGEST_PIECE + 1):
            found = sorted((int.from_bytes(p, "big"), k) for k, p in enumerate(pieces) if len(p) == size)
            self.by_size[size] = np.array([c for c, _ in found], np.uint64), np.array([k for _, k in found], np.int32)

    def find(self, codes: np.ndarray, size: int) -> np.ndarray:
        known, numbers = self.by_size[size]
        if not len(known):
            return np.full(codes.shape, self.none, np.int32)
        at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
        return np.where(known[at] == codes, numbers[at], np.int32(self.none))


class Lattice:
    """The pieces that fit at each place of a list of words, words of equal length side by side."""

    def __init__(self, words: list[bytes], index: PieceIndex):
        self.groups = []
        by_length: dict[int, list[int]] = {}
        for k, word in enumerate(words):
            by_length.setdefault(len(word), []).append(k)
        for length, members in by_length.items():
            letters = np.frombuffer(b"".join(words[k] for k in members), np.uint8).reshape(len(members), length).T.astype(np.uint64)
            cut, codes = {}, np.zeros((length + 1, len(members)), np.uint64)
            for size in range(1, min(LONGEST_PIECE, length) + 1):
                codes = codes[:-1] << np.uint64(8) | letters[size - 1:]
                cut[size] = index.find(codes, size)
            self.groups.append((length, np.array(members), cut))

    def forward(self, chances: np.ndarray) -> Iterator[tuple[int, np.ndarray, dict, np.ndarray]]:
        """Per group: the summed probability of each word's first bytes, for every language."""
        for length, members, cut in self.groups:
            total = np.zeros((length + 1, len(members), chances.shape[1]))
            total[0] = 1.0
            for end in range(1, length + 1):
                for size in range(1, min(LONGEST_PIECE, end) + 1):
                    total[end] += total[end - size] * chances[cut[size][end - size]]
            yield length, members, cut, total


def word_scores(words: list[bytes], model: LanguageModel, index: PieceIndex) -> np.ndarray:
    """Log probability of each word in each language."""
    out = np.zeros((len(words), len(model.languages)))
    for _, members, _, total in Lattice(words, index).forward(model.chances):
        out[members] = np.log(np.maximum(total[-1], 1e-300))
    return out


def expected_counts(words: list[bytes], counts: np.ndarray, chances: np.ndarray, index: PieceIndex) -> np.ndarray:
    """Expected uses of each piece over all segmentations of one language's counted words."""
    out = np.zeros(index.none + 1)
    for length, members, cut, before in Lattice(words, index).forward(chances[:, None]):
        after = np.zeros_like(before)
        after[length] = 1.0
        for start in range(length - 1, -1, -1):
            for size in range(1, min(LONGEST_PIECE, length - start) + 1):
                after[start] += chances[cut[size][start]][:, None] * after[start + size]
        weight = counts[members] / np.maximum(before[length, :, 0], 1e-300)
        for size, pieces in cut.items():
            for start in range(length - size + 1):
                use = before[start, :, 0] * chances[pieces[start]] * after[start + size, :, 0] * weight
                out += np.bincount(pieces[start], use, minlength=len(out))
    return out[:-1]


def fit(
    labelled: DataFrame, text_column: str = "text", language_column: str = "lang", vocabulary: str | None = None,
    sample_chars: int = SAMPLE_CHARS,
) -> LanguageModel:
    """Learn from rows with a text and a language; other rows are left out.

    Whole texts are drawn by a hash, up to about ``sample_chars`` characters of
    each language.  Their words are counted and the expected piece counts
    summed by Spark; the driver gets one row per language and piece.
    """
    pieces = read_pieces(vocabulary or default_vocabulary())
    rows = labelled.select(F.col(text_column).alias("text"), F.col(language_column).alias("lang")).where(
        "text is not null and lang is not null")
    totals = {r["lang"]: r for r in rows.groupBy("lang").agg(F.count("*").alias("n"), F.sum(F.length("text")).alias("chars")).collect()}
    languages = tuple(sorted(totals))
    if not languages:
        return LanguageModel((), np.zeros(0), pieces, np.zeros((len(pieces) + 1, 0)))
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, sample_chars / max(totals[k]["chars"], sample_chars))])
    draw = F.pmod(F.xxhash64("text", F.lit(21)), F.lit(1_000_000)) / 1_000_000.0
    sample = rows.where(draw < share[F.col("lang")])

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for lang, texts in part.groupby("lang")["text"]:
                words = pd.Series([w for text in texts for w in words_of(text)], dtype=object).value_counts()
                yield pd.DataFrame({"lang": lang, "word": words.index, "n": words.to_numpy(dtype=float)})

    words = sample.mapInPandas(count, "lang string, word binary, n double").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    words = words.persist()
    chances = np.full((len(pieces) + 1, len(languages)), 1.0 / len(pieces))
    chances[-1] = 0.0
    for _ in range(ROUNDS):
        shared = words.sparkSession.sparkContext.broadcast((pieces, languages, chances))

        def expect(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            known, names, current = shared.value
            index = PieceIndex(known)
            for part in parts:
                for lang, rows in part.groupby("lang"):
                    found = expected_counts(rows["word"].tolist(), rows["n"].to_numpy(), current[:, names.index(lang)], index)
                    used = np.flatnonzero(found > 1e-6)
                    yield pd.DataFrame({"lang": lang, "piece": used, "n": found[used]})

        sums = words.mapInPandas(expect, "lang string, piece int, n double").groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas()
        counts = np.full((len(pieces), len(languages)), 0.01)
        counts[sums["piece"].to_numpy(dtype=int), sums["lang"].map(languages.index).to_numpy(dtype=int)] += sums["n"].to_numpy()
        chances[:-1] = counts / counts.sum(axis=0)
    words.unpersist()
    docs = np.array([totals[k]["n"] for k in languages], dtype=float)
    return LanguageModel(languages, np.log(docs / docs.sum()), pieces, chances)


class TextScorer:
    """Scores texts; the scores of words seen before are kept, up to ``most_words``."""

    def __init__(self, model: LanguageModel, most_words: int = 300_000):
        self.model = model
        self.most_words = most_words
        self.index = PieceIndex(model.pieces)
        self.known: dict[bytes, int] = {}
        self.scores = np.zeros((0, len(model.languages)))

    def __call__(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and its posterior probability for each text."""
        cut = [words_of(x) for x in texts]
        if len(self.known) > self.most_words:
            self.known, self.scores = {}, self.scores[:0]
        new = list({w for words in cut for w in words}.difference(self.known))
        if new:
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.scores = np.concatenate([self.scores, word_scores(new, self.model, self.index)])
        names, chances = [], np.zeros(len(texts))
        for k, (text, words) in enumerate(zip(texts, cut)):
            if not self.model.languages or not any(map(str.isalpha, text)):
                names.append(UNDETERMINED)
                continue
            at = np.fromiter(map(self.known.__getitem__, words), dtype=np.int64, count=len(words))
            total = self.model.priors + self.scores[at].sum(axis=0)
            best = int(total.argmax())
            names.append(self.model.languages[best])
            chances[k] = 1 / np.exp(total - total[best]).sum()
        return names, chances


def identify(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """``docs`` with lang_pred and score (0 to 1); columns of these names are replaced.

    Whole texts are scored.  A text that is null or has no letter gets ``und``
    and the score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by vocabulary times languages

    @F.pandas_udf("lang_pred string, score double")
    def language(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = TextScorer(shared.value)
        for texts in batches:
            texts = texts.fillna("").tolist()
            parts = [scorer(texts[at:at + 500]) for at in range(0, len(texts), 500)]
            yield pd.DataFrame({
                "lang_pred": [x for names, _ in parts for x in names],
                "score": [float(x) for _, chances in parts for x in chances],
            })

    docs = docs.drop("lang_pred", "score")
    return docs.withColumn("_found", language(F.col(text_column))).select(*docs.columns, "_found.lang_pred", "_found.score")
