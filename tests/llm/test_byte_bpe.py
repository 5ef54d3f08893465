"""Byte-level BPE against tiktoken, and as an exact round trip."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from stockcount.llm import byte_bpe


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def reference(ranks_path):
    ranks = {token: i for i, token in enumerate(byte_bpe.read_ranks(ranks_path))}
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def texts():
    rng = random.Random(7)
    letters = [*range(32, 127), *range(0xA0, 0x600), *range(0xAC00, 0xAC80), *range(0x1F600, 0x1F640), 9, 10, 13, 0x2003, 0x85, 0]
    mixed = ["".join(chr(rng.choice(letters)) for _ in range(rng.randint(1, 400))) for _ in range(200)]
    return [None, "", " ", "  \n\n x", "<|endoftext|> it's 2024", "a" * 20_000, "word " * 60_000, " " * 500 + "end", *mixed, mixed[0]]


def test_ids_equal_tiktoken_and_decode_to_the_text(spark, tmp_path, ranks_path, reference):
    rows = [(i, text, "x") for i, text in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    want = []
    for i, text, _ in rows:
        ids = reference.encode_ordinary(text or "")
        want.append((i, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                     hashlib.sha256((text or "").encode()).hexdigest()))
    assert sorted(map(tuple, byte_bpe.tokenized_documents(spark, str(tmp_path), ranks_path).collect())) == want
    encoded = byte_bpe.encode_texts(docs, ranks_path)
    assert encoded.columns == docs.columns
    assert byte_bpe.encode_texts(docs.limit(0), ranks_path).collect() == []


def test_tokens_that_merges_never_reach_still_match_whole_words(tmp_path):
    # Made-up ranks: "abc" is a token, but neither "ab" nor "bc" is, so merging single bytes can't build it.
    tokens = [bytes([i]) for i in range(256)] + [b"abc"]
    codec = byte_bpe.ByteBPE(byte_bpe.sentencepiece_model(tokens))
    ids = lambda text: np.frombuffer(codec.encode(text), "<u4").tolist()
    assert ids("abc") == [256]
    assert ids("abcd") == [97, 98, 99, 100]
    assert codec.decode(codec.encode("abcd abc")) == b"abcd abc"


def test_ranks_with_gaps_are_refused(tmp_path):
    path = tmp_path / "ranks"
    path.write_text("YQ== 0\nYg== 2\n")
    with pytest.raises(ValueError, match="gaps"):
        byte_bpe.read_ranks(str(path))
