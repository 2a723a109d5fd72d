"""Encoding texts to token ids inside Spark tasks, with the vocabulary files of public tokenizers."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa

from rallyline.llm import textbatch

# Words that one Python worker remembers; some 100 MB. Results do not depend on it. Longer words are rarely
# seen again, and where texts have no spaces, whole sentences are words.
REMEMBERED_WORDS = 450_000
REMEMBERED_LENGTH = 40
CLOSED = re.compile(rb"([a-z])([.,;:!?])")
# Words that may hold a special token, which only its own spelling stands for.
SPECIAL = re.compile(rb"[^\x20\x09-\x0D]*<\|[^\x20\x09-\x0D]*")
SEPARATOR = "~"
JOINED_WORDS = 256


class WordEncoder:
    """Encodes texts with a tokenizers file, one distinct word at a time.

    It is for vocabularies that ignore case, drop white space, and never join a
    letter to a punctuation mark. A text's ids are then the ids of its words in a
    row, with case and closing marks out of the way. Most words of a corpus
    repeat, and a repeated word is only looked up. New words are encoded many at
    once, as a text with a separator between them whose id shows where each ends.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.vocabulary_size = self.tokenizer.get_vocab_size()
        self.separator = self._ids([SEPARATOR])[0]
        self.known: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Encode new words; those that hold the separator or may hold a special token by themselves."""
        alone = [w for w in words if SEPARATOR in w or "<|" in w] if len(self.separator) == 1 else words
        self.known.update(zip(alone, (ids.tobytes() for ids in self._ids(alone)), strict=True))
        together = [w for w in words if w not in self.known]
        groups = [together[i : i + JOINED_WORDS] for i in range(0, len(together), JOINED_WORDS)]
        for group, ids in zip(groups, self._ids([f" {SEPARATOR} ".join([*g, ""]) for g in groups]), strict=True):
            ends, coded = (4 * np.flatnonzero(ids == self.separator)).tolist(), ids.tobytes()
            starts = [0, *(end + 4 for end in ends[:-1])]
            self.known.update(zip(group, [coded[a:b] for a, b in zip(starts, ends, strict=True)], strict=True))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of all texts as one array, and the number of ids of each text."""
        plain = [CLOSED.sub(rb"\1 \2", _lower(t.encode())) for t in texts.to_pylist()]
        rows, word_ids, vocabulary = textbatch.words(pa.array(plain, pa.large_binary()).cast(textbatch.TEXT))
        words = vocabulary.to_pylist()
        if len(self.known) > REMEMBERED_WORDS:  # common words are in these texts too, and stay
            self.known = {w: self.known[w] for w in words if w in self.known}
        new = [w for w in words if w not in self.known]
        self._learn(new)
        coded = [self.known[w] for w in words]
        forget_long(self.known, new)
        ids = np.frombuffer(b"".join(coded), np.uint32)
        sizes = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
        return _gather(ids, np.cumsum(sizes) - sizes, sizes, word_ids), textbatch.per_row(rows, len(texts), sizes[word_ids])


def forget_long(known: dict[str, object], new: list[str]) -> None:
    """Drop the ``new`` words that are too long to be remembered."""
    for word in new:
        if len(word) > REMEMBERED_LENGTH:
            del known[word]


def _lower(text: bytes) -> bytes:
    """``text`` in small letters, but for words that may hold a special token."""
    lower = text.translate(textbatch.LOWER)
    if b"<|" not in text:
        return lower
    mixed = bytearray(lower)
    for word in SPECIAL.finditer(text):
        mixed[word.start() : word.end()] = word[0]
    return bytes(mixed)


def _gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray, order: np.ndarray) -> np.ndarray:
    """The runs ``values[starts[i]:starts[i] + sizes[i]]`` for each i of ``order``, one after the other."""
    sizes, starts = sizes[order], starts[order]
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(starts - (ends - sizes), sizes) + np.arange(total)]


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per Python worker and file, so that words stay known from task to task."""
    return WordEncoder(path)
