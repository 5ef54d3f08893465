"""Jobs over whole tables made here: digests against plain Python, and the corpus pipeline from end to end."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer
from stockcount.llm import  packing


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_special_tokens_can_be_plain_text(tokenizer):
    text = "a <|endoftext|> b"
    encode = lambda special: packing.word_encoder(tokenizer.to_str(), {}, special)(text).tolist()
    assert tokenizer.token_to_id("<|endoftext|>") in encode(True)
    assert tokenizer.token_to_id("<|endoftext|>") not in encode(False)
