"""Words that look like special tokens."""

from __future__ import annotations

import pyarrow as pa
from tokenizers import Tokenizer

from rallyline.llm import encoders, token_files


def test_special_tokens_in_other_cases_are_plain_words():
    path = token_files.default_tokenizer()
    plain = Tokenizer.from_file(path)
    for t in ["a <|ENDOFTEXT|> B", "<|EndOfText|>", "x<|endoftext|>Y", "Stone.<|StartOfText|>. River"]:
        ids, _ = encoders.WordEncoder(path).encode(pa.array([t], pa.large_string()))
        assert ids.tolist() == plain.encode(t, add_special_tokens=False).ids, t
