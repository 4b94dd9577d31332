"""Token ids of whole texts under a public byte-level BPE vocabulary, with a cache of words.

In this vocabulary a space belongs to the word after it, so a text that has no
space before other white space can be cut before each space without changing
its ids.  The pieces repeat a lot: each is tokenized once and then looked up.
Letters and the punctuation after them never share a token, so a word that was
met before is not tokenized again when it ends a clause.
"""

from __future__ import annotations

import os
import re
import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already uses every core

AT_ONCE = 16  # texts given to the tokenizer, whose results take a hundred bytes for each id
_SPACE_BEFORE_SPACE = re.compile(r" \s")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@lru_cache(maxsize=1)
def _load(path: str) -> tuple:
    """The tokenizer, one for words of letters alone, and the bytes of each id; read once per process."""
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel, Sequence, Split

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    of_words = Tokenizer(tokenizer.model)
    # Such words are cut at spaces only, which is faster than the vocabulary's own pattern.
    of_words.pre_tokenizer = Sequence([Split(" ", "merged_with_next"), ByteLevel(add_prefix_space=False, use_regex=False)])
    vocabulary = tokenizer.get_vocab()
    sizes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
    for token, token_id in vocabulary.items():
        sizes[token_id] = len(token)  # a token has a character for each byte
    return tokenizer, of_words, sizes


def _ids(tokenizer, texts: list[str]) -> list[np.ndarray]:
    found = []
    for at in range(0, len(texts), AT_ONCE):
        found += [np.array(x.ids, dtype="<u4") for x in tokenizer.encode_batch_fast(texts[at:at + AT_ONCE], add_special_tokens=False)]
    return found


class CachedTokenizer:
    """Ids as little-endian unsigned 32-bit bytes.  Strings of special tokens in a text are ordinary text."""

    def __init__(self, path: str, most_pieces: int = 800_000):
        self._tokenizer, self._of_words, self._bytes = _load(path)
        self._known: dict[str, bytes] = {}
        self._marks: dict[str, bytes] = {}  # punctuation with no space before it
        self._most_pieces = most_pieces

    def _learn(self, pieces: list[str]) -> None:
        """Tokenize new pieces; a word of letters and the punctuation that ends it are looked up apart."""
        known, marks = self._known, self._marks
        words, ended, others = set(), [], []
        for piece in pieces:
            word = piece.rstrip(string.punctuation)
            if not word.isalpha():
                others.append(piece)
                continue
            if word not in known:
                words.add(word)
            if len(word) < len(piece):
                ended.append((piece, word, piece[len(word):]))
        self._learn_whole(self._of_words, list(words))
        self._learn_whole(self._tokenizer, others)
        new = list({mark for _, _, mark in ended}.difference(marks))
        marks.update(zip(new, (ids.tobytes() for ids in _ids(self._tokenizer, new))))
        for piece, word, mark in ended:
            known[piece] = known[word] + marks[mark]

    def _learn_whole(self, tokenizer, pieces: list[str]) -> None:
        """Tokenize many pieces at a time: laid end to end they keep their ids."""
        groups = [pieces[at:at + 256] for at in range(0, len(pieces), 256)]
        for group, ids in zip(groups, _ids(tokenizer, [" " + " ".join(group) for group in groups])):
            ends = np.cumsum([len(x.encode()) + 1 for x in group])
            cuts = np.searchsorted(np.cumsum(self._bytes[ids]), ends) + 1
            raw, at = ids.tobytes(), 0
            for piece, to in zip(group, (4 * cuts).tolist()):
                self._known[piece], at = raw[at:to], to

    def encode(self, texts: list[str]) -> list[bytes]:
        if not texts:
            return []
        if len(self._known) > self._most_pieces:
            self._known, self._marks = {}, {}
        whole = [_SPACE_BEFORE_SPACE.search(x) is not None for x in texts]
        cut = pc.split_pattern(pa.array(["" if w else x for x, w in zip(texts, whole)], pa.large_string()), " ")
        first = cut.offsets.to_numpy()
        pieces = cut.values.dictionary_encode()
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn([x for x in distinct if x not in self._known])
        # A text's first piece has no space before it.
        starts = _ids(self._tokenizer, [x if w else x.partition(" ")[0] for x, w in zip(texts, whole)])
        ids = pa.array([*map(self._known.__getitem__, distinct), *(x.tobytes() for x in starts)], pa.large_binary())
        at = pieces.indices.to_numpy().astype(np.int64)
        at[first[:-1]] = len(distinct) + np.arange(len(texts))
        found = ids.take(pa.array(at))
        ends = np.frombuffer(found.buffers()[1], np.int64)[first].tolist()
        data = memoryview(found.buffers()[2])
        return [bytes(data[a:b]) for a, b in zip(ends, ends[1:])]
