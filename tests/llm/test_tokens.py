"""The remembering encoder gives the tokenizer's own ids."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tidemark.llm import tokens
from tidemark.llm.tokens import Encoder, tokenizer_file

# Characters that tokenizers treat differently: quotes before short endings, blanks of all kinds, letters whose
# lower case is special, marks that join the letter before them, and the strings of special tokens.
ODD = [*"aZé ß''''sStrReEvVLlmMdD  \n\t\r\xa0.,!?-—’…€12½²\x1c\x85\x0bİʼẞΣσςéÅ　\x00\x7f\xad", "<|endoftext|>", "<|startoftext|>"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_tokenizers(name, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED", 500)
    encoder = Encoder(tokenizer_file(name))
    assert encoder.cut is not None
    draw = random.Random(4)
    texts = ["".join(draw.choices(ODD[: draw.choice([12, 24, 40, len(ODD)])], k=draw.randint(0, 40))) for _ in range(20_000)]
    for lo in range(0, len(texts), 1000):
        part = texts[lo : lo + 1000]
        plain = [np.array(x.ids, "<u4").tobytes() for x in encoder.tokenizer.encode_batch(part, add_special_tokens=False)]
        assert encoder.encode(part) == plain
