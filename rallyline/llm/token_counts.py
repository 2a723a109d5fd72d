"""Unigram token counts without tokenizing every text.

A unigram tokenizer splits a pre-token (here a word with its leading space)
into the vocabulary pieces with the best total score. The best split of a
prefix does not depend on what follows, so words that start alike share that
work: the distinct words of a batch form a trie, and each of its nodes, a
prefix, gets its forward score and number of pieces once. Visiting the words in
sorted order walks the trie depth first, and the scores on the path from the
root are all that has to be kept. A word's end node holds its count.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rallyline.llm import inputs, textbatch
from rallyline.llm.encoders import REMEMBERED_WORDS, forget_long

SPACE = "▁"
BYTE_PENALTY = 10.0


class TrieCounter:
    """Counts the pieces of words under a unigram vocabulary, given as the score of each piece.

    A character that is no piece is spelled in UTF-8 bytes, each scored below
    the worst piece. Of equally good splits the one with fewer pieces counts.
    """

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.byte_score = min(scores.values(), default=0.0) - BYTE_PENALTY
        self.known: dict[str, int] = {}

    def counts(self, words: list[str]) -> np.ndarray:
        """The number of pieces of each of the distinct ``words``."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {w: self.known[w] for w in words if w in self.known}
        new = sorted(w for w in words if w not in self.known)
        self._walk(new)
        counts = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        forget_long(self.known, new)
        return counts

    def _walk(self, words: list[str]) -> None:
        scores, longest = self.scores, self.longest
        before, path = "", [(0.0, 0)]  # for each prefix: best score, and minus its number of pieces
        for word in words:
            spelled = SPACE + word
            shared = len(os.path.commonprefix([before, spelled]))
            del path[shared + 1 :]
            for end in range(shared + 1, len(spelled) + 1):
                size = len(spelled[end - 1].encode())
                score, pieces = path[end - 1]
                best = (score + size * self.byte_score, pieces - size)
                for start in range(max(0, end - longest), end):
                    own = scores.get(spelled[start:end])
                    if own is not None:
                        score, pieces = path[start]
                        best = max(best, (score + own, pieces - 1))
                path.append(best)
            self.known[word] = -path[-1][1]
            before = spelled


def unigram_scores(model: str) -> dict[str, float]:
    """Log-probabilities for the pieces of a sentencepiece file, by Zipf's law from their rank in the file."""
    from sentencepiece import SentencePieceProcessor

    file = SentencePieceProcessor(model_file=model)
    plain = [i for i in range(file.get_piece_size()) if not (file.is_control(i) or file.is_unknown(i) or file.is_byte(i))]
    total = log(sum(1 / rank for rank in range(1, len(plain) + 1)))
    return {file.id_to_piece(i): -log(rank) - total for rank, i in enumerate(plain, 1)}


@lru_cache(maxsize=2)
def _counter(model: str) -> TrieCounter:
    """One counter per Python worker and file, so that words stay known from task to task."""
    return TrieCounter(unigram_scores(model))


def count_tokens(docs: DataFrame, model: str, keep: list[str], text: str = "text") -> DataFrame:
    """The ``keep`` columns, ``n_words`` and ``n_tokens`` of each row; null and empty texts have 0 of both.

    ``model`` is the path of a sentencepiece file, the same on every executor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model)
        for batch in textbatch.slices(batches, text):
            rows, ids, vocabulary = textbatch.words(textbatch.texts(batch, text))
            tokens = counter.counts(vocabulary.to_pylist())
            counted = [textbatch.per_row(rows, batch.num_rows), textbatch.per_row(rows, batch.num_rows, tokens[ids])]
            columns = [*(batch.column(c) for c in keep), *map(pa.array, counted)]
            yield pa.RecordBatch.from_arrays(columns, [*keep, "n_words", "n_tokens"])

    schema = docs.select(*keep).schema.add("n_words", "long").add("n_tokens", "long")
    return docs.select(*dict.fromkeys([*keep, text])).mapInArrow(run, schema)


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words and unigram tokens of every document, with the vocabulary in the folder that TOKENIZER_DIR names."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(inputs.documents(spark, base_dir), model, keep=["doc_id"])
