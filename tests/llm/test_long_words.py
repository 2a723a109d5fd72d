"""Texts without spaces, and with far too many."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from rallyline.llm import chat_format, encoders, token_counts


def test_long_words_are_encoded_and_forgotten():
    encoder = encoders.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ["a stone bridge", "石橋は川の上にあります。" * 9, "bridge " + "stone" * 99]
    ids, sizes = encoder.encode(pa.array(texts))
    whole = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert ids.tolist() == [i for e in whole for i in e.ids] and sizes.tolist() == [len(e.ids) for e in whole]
    assert set(encoder.known) == {"a", "stone", "bridge"}


def test_counted_words_are_remembered_unless_long(monkeypatch):
    monkeypatch.setattr(token_counts, "REMEMBERED_WORDS", 2)
    counter = token_counts.TrieCounter({"▁": -1.0, "a": -2.0, "aa": -2.5})
    assert counter.counts(["a", "aa", "aaa", "a" * 100]).tolist() == [2, 2, 3, 51]
    assert counter.counts(["aa", "aaaa"]).tolist() == [2, 3]
    assert set(counter.known) == {"aa", "aaaa"}


def test_a_million_spaces_read_back():
    form = chat_format.template(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    for text in (" " * 1_000_000, "a" + " \n" * 400_000 + "b </s>"):
        ids, learned = form.turn("assistant", text)
        assert learned == len(ids) - 1 and form.text(np.array(ids[1:-1])) == text
