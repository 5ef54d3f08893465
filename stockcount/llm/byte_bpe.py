"""Byte-level BPE encoding and decoding with sentencepiece, from a file of token ranks."""

from __future__ import annotations

import base64
import itertools
import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# How texts are split before merging; no token crosses such a split.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

CACHED_TOKENS = 100_000   # pre-tokens a worker remembers
CACHED_LENGTH = 64        # and the longest of them
TOGETHER = 50_000         # pre-tokens of a text encoded together

# Each byte is spelled as one letter, so that pieces are texts whatever their bytes.
LETTERS = {byte: chr(0x100 + byte) for byte in range(256)}
BYTES = {ord(letter): byte for byte, letter in LETTERS.items()}


def spell(data: bytes) -> str:
    """``data`` with one letter per byte."""
    return data.decode("latin-1").translate(LETTERS)


def unspell(letters: str) -> bytes:
    """The bytes that :func:`spell` wrote."""
    return letters.translate(BYTES).encode("latin-1")


def read_ranks(path: str) -> list[bytes]:
    """Tokens of a rank file (base64 token and rank per line), in the order of their ranks.

    Ranks must run from 0 without gaps, as they become the tokens' ids.
    """
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, filter(bytes.strip, lines))}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"ranks in {path} have gaps")
    return [ranks[i] for i in range(len(ranks))]


def _field(number: int, value: bytes | str | int | float) -> bytes:
    """One field of a protocol buffer message."""
    def varint(n: int) -> bytes:
        out = b""
        while n > 127:
            out, n = out + bytes([n & 127 | 128]), n >> 7
        return out + bytes([n])
    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return varint(number << 3) + varint(value)
    data = value.encode() if isinstance(value, str) else value
    return varint(number << 3 | 2) + varint(len(data)) + data


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ``i`` is ``tokens[i]``.

    Lower ranks have higher scores, so they merge first.  Texts are taken as
    they are: nothing is normalised, added or removed.  One more piece stands
    for unknown letters, which spelled bytes never contain.
    """
    piece = lambda text, score, kind: _field(1, _field(1, text) + _field(2, score) + _field(3, kind))
    normal, unknown, bpe = 1, 2, 2
    pieces = [piece(spell(token), -float(rank), normal) for rank, token in enumerate(tokens)]
    pieces.append(piece("<unk>", 0.0, unknown))
    training = _field(3, bpe) + _field(40, len(tokens))
    as_is = _field(1, "identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(pieces) + _field(2, training) + _field(3, as_is)


class ByteBPE:
    """Encodes texts to token ids, and ids to bytes."""

    def __init__(self, model: bytes, split_pattern: str = SPLIT_PATTERN) -> None:
        import regex
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=model)
        self.split = regex.compile(split_pattern)
        pieces = [self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size() - 1)]
        self.tokens = [unspell(piece) for piece in pieces]
        # A pre-token that is a token itself gets that id, even where merging would not lead to it.
        self.whole = {piece: i for i, (piece, ids) in enumerate(zip(pieces, self._merge(pieces))) if ids != [i]}
        self.known: dict[str, bytes] = {}

    def _merge(self, spelled: list[str]) -> list[list[int]]:
        return self.processor.encode(spelled, out_type=int, num_threads=1)

    def _learn(self, words: list[str]) -> None:
        spelled = [spell(word.encode()) for word in words]
        for word, letters, ids in zip(words, spelled, self._merge(spelled)):
            self.known[word] = np.array([self.whole[letters]] if letters in self.whole else ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Ids as little-endian 32-bit integers."""
        words, parts = (m.group() for m in self.split.finditer(text)), []
        while some := list(itertools.islice(words, TOGETHER)):
            if len(self.known) > CACHED_TOKENS:
                self.known.clear()
            new = list(set(some).difference(self.known))
            self._learn(new)
            parts.append(b"".join(map(self.known.__getitem__, some)))
            for word in new:
                if len(word) > CACHED_LENGTH:
                    del self.known[word]
        return b"".join(parts)

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the tokens stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _per_row(model, split_pattern: str, method: str):
    """An Arrow function that applies a method of :class:`ByteBPE` to each value; nulls count as empty."""
    @F.arrow_udf("binary")
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        apply = getattr(ByteBPE(model.value, split_pattern), method)
        empty = "" if method == "encode" else b""
        for column in columns:
            yield pa.array((apply(value.as_py() or empty) for value in column), pa.binary())
    return run


def encode_texts(docs: DataFrame, ranks_path: str, split_pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``docs`` with ``token_ids``: the ids of ``text`` as little-endian unsigned 32-bit integers.

    Whole texts are encoded, and strings of special tokens are ordinary text.
    Null and empty texts have no ids.  Rows are independent, so repeated ones get
    equal ids; a column already named ``token_ids`` is replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(sentencepiece_model(read_ranks(ranks_path)))
    return docs.withColumn("token_ids", _per_row(model, split_pattern, "encode")("text"))


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded`` with ``decoded``: the bytes that its ``token_ids`` stand for; none for null."""
    model = encoded.sparkSession.sparkContext.broadcast(sentencepiece_model(read_ranks(ranks_path)))
    return encoded.withColumn("decoded", _per_row(model, SPLIT_PATTERN, "decode")("token_ids"))


def tokenized_documents(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Encode all ``documents`` and decode them again: token counts and hashes of ids and decoded text.

    ``ranks_path`` defaults to a file in the folder that ``TOKENIZER_DIR`` names.
    """
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return decode_ids(encode_texts(docs, ranks_path), ranks_path).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
