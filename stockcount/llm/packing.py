"""Packing documents into token sequences by cutting-stock column generation."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from stockcount.llm.common import give_back_memory, sized, stored

CACHED_WORDS = 150_000


def word_encoder(tokenizer_json: str, known: dict[str, bytes], special_tokens: bool = False):
    """A function from texts to token ids, for tokenizers that split at white space and around letters.

    A word between white space always has the same ids there, so each is
    encoded once, kept in ``known``, and texts are put together from them.
    Latin letters, with or without signs behind them, go straight to the
    vocabulary's merges, as nothing but letter case changes them before.  A text
    that holds the string of a special token is encoded as a whole, and gets
    that token's id, if ``special_tokens`` is on.
    """
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = not special_tokens
    specials = [t.content.lower() for t in tokenizer.get_added_tokens_decoder().values()] if special_tokens else []
    merges, split = tokenizer.model.tokenize, tokenizer.pre_tokenizer.pre_tokenize_str
    # How the tokenizer spells a letter, and the words and signs met so far.
    spelled = {ord(c): split(c)[0][0] for c in map(chr, range(0x250)) if c.isalpha()}
    latin = re.compile("([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u017e]+)([!-&(-/:-@|]*)")
    signs: dict[str, bytes] = {"": b""}

    def encoded(word: str) -> bytes:
        return np.array(tokenizer.encode(word, add_special_tokens=False).ids, np.int32).tobytes()

    def word_ids(word: str) -> bytes:
        parts = latin.fullmatch(word)
        if not parts:
            return encoded(word)
        stem, end = parts.groups()
        if end not in signs:
            signs[end] = encoded(end)
        ids = known.get(stem)
        if ids is None:
            ids = known[stem] = array("i", [t.id for t in merges(stem.lower().translate(spelled))]).tobytes()
        return ids + signs[end]

    def encode(text: str) -> np.ndarray:
        # Python takes the first four for white space, but the tokenizer doesn't.
        if any(c in text for c in "\x1c\x1d\x1e\x1f") or any(s in text.lower() for s in specials):
            return np.frombuffer(encoded(text), np.int32)
        if len(known) > CACHED_WORDS:
            known.clear()
        words = text.split()
        for word in set(words).difference(known):
            known[word] = word_ids(word)
        return np.frombuffer(b"".join(map(known.__getitem__, words)), np.int32)
    return encode


def _pieces(tokenizer, end_id: int, size: int, width: int, special_tokens: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        give_back_memory()
        encode = word_encoder(*tokenizer.value, special_tokens)
        counts: dict[int, int] = {}
        for batch in batches:
            for i in range(0, batch.num_rows, 200):
                rows = []
                # One text at a time is a Python string, however large the batch.
                for doc_id, text in zip(*batch.slice(i, 200).columns):
                    doc_id, tokens = doc_id.as_py(), np.append(encode(text.as_py() or ""), np.int32(end_id))
                    for start in range(0, len(tokens), size):
                        piece = tokens[start:start + size]
                        kind = -(-len(piece) // width)
                        counts[kind] = counts.get(kind, -1) + 1
                        rows.append((doc_id, start, len(piece), piece, len(tokens), kind, counts[kind]))
                columns = list(zip(*rows))
                yield pa.record_batch(
                    [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int64()),
                     pa.array(columns[3], pa.list_(pa.int32())), *(pa.array(c, pa.int64()) for c in columns[4:])],
                    ["doc_id", "start", "length", "ids", "doc_tokens", "kind", "place"])
    return run


def best_pattern(worth: np.ndarray, capacity: int) -> np.ndarray:
    """Knapsack: how many pieces of each size 1..len(worth) fill ``capacity`` at the highest worth."""
    best = np.zeros(capacity + 1)
    taken = np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        values = best[room - np.arange(1, min(room, len(worth)) + 1)] + worth[:room]
        taken[room] = values.argmax() + 1
        best[room] = values[taken[room] - 1]
    pattern = np.zeros(len(worth), np.int64)
    while capacity and best[capacity] > 0:
        pattern[taken[capacity] - 1] += 1
        capacity -= taken[capacity]
    return pattern


def cutting_patterns(demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often to use each, so that all pieces are placed in few sequences.

    ``demand[i]`` pieces have size ``i + 1``.  The linear program over patterns
    is solved by column generation: the simplex method keeps one pattern per
    size that occurs, its dual prices say what a piece of each size is worth,
    and a knapsack over these prices finds the pattern to bring in next, until
    none improves the solution.  The solution is rounded down; the pieces left
    over are packed largest first, each into the fullest sequence with room.
    """
    sizes = np.flatnonzero(demand) + 1
    if not len(sizes):
        return []
    patterns = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1 / np.diag(patterns))
    used = inverse @ demand[sizes - 1]
    for _ in range(50 * len(sizes)):
        worth = np.zeros(capacity)
        worth[sizes - 1] = inverse.sum(axis=0)
        new = best_pattern(worth, capacity)[sizes - 1].astype(float)
        if worth[sizes - 1] @ new <= 1 + 1e-7:
            break
        change = inverse @ new
        with np.errstate(divide="ignore", invalid="ignore"):
            out = int(np.where(change > 1e-9, used / change, np.inf).argmin())
        step = used[out] / change[out]
        used -= step * change
        used[out] = step
        patterns[:, out] = new
        inverse[out] /= change[out]
        others = np.arange(len(sizes)) != out
        inverse[others] -= np.outer(change[others], inverse[out])
    left = demand.astype(np.int64).copy()
    result = []
    for column, times in zip(patterns.T.astype(np.int64), np.floor(used + 1e-6).astype(np.int64)):
        times = min([times, *(left[sizes - 1][column > 0] // column[column > 0])])
        if times > 0:
            pattern = np.zeros(len(demand), np.int64)
            pattern[sizes - 1] = column
            result.append((pattern, int(times)))
            left -= times * pattern
    rest: list[tuple[int, np.ndarray]] = []
    for size in np.repeat(np.arange(len(left)), left)[::-1] + 1:
        fits = [i for i, (room, _) in enumerate(rest) if room >= size]
        at = min(fits, key=lambda i: rest[i][0]) if fits else len(rest)
        if not fits:
            rest.append((capacity, np.zeros(len(demand), np.int64)))
        rest[at] = rest[at][0] - int(size), rest[at][1]
        rest[at][1][size - 1] += 1
    return result + [(pattern, 1) for _, pattern in rest]


def pack_documents(docs: DataFrame, tokenizer_file: str, size: int = 2048, end_id: int = 1, width: int = 8,
                   special_tokens: bool = False) -> DataFrame:
    """Pack ``docs`` (``doc_id``, ``text``) into sequences of at most ``size`` tokens.

    A document is its token ids and ``end_id``.  Longer documents are cut
    every ``size`` tokens; whole pieces fill a sequence each.  The others are
    ranked within their length (in steps of ``width`` tokens), and the slots of
    the cutting patterns are handed out by rank.

    Returns one row per piece: ``doc_id``, ``start`` (ids of the document
    before it), ``length``, ``ids``, ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence.  A null or empty text is ``end_id`` alone.
    Repeated rows are packed as documents of their own, and an empty table gives
    no rows.  Strings of special tokens are ordinary text, which is safer with texts
    from sources you don't trust; with ``special_tokens`` they become those tokens.
    """
    spark = docs.sparkSession
    text = "".join(r.value for r in spark.read.text(tokenizer_file, wholetext=True).collect())
    # The second part fills with words on each worker, for all tasks it runs.
    tokenizer = spark.sparkContext.broadcast((text, {}))
    pieces = docs.select("doc_id", "text").mapInArrow(
        _pieces(tokenizer, end_id, size, width, special_tokens),
        "doc_id long, start long, length long, ids array<int>, doc_tokens long, kind long, place long")
    # Stored once, so that ranks stay the same whatever is computed again.
    pieces = stored(pieces.withColumn("part", F.spark_partition_id()), "pieces")
    tokenizer.unpersist()
    tallies = stored(pieces.groupBy("kind", "part").agg(F.count("*").alias("n")), "piece-counts")
    before = stored(tallies.withColumn("before", F.sum("n").over(W.partitionBy("kind").orderBy("part")) - F.col("n"))
                    .drop("n"), "piece-ranks")
    demand = np.zeros(size // width, np.int64)
    for row in tallies.groupBy("kind").agg(F.sum("n").alias("n")).collect():
        demand[row["kind"] - 1] = row["n"]
    slots, sequences, given = [], 0, np.zeros(len(demand), np.int64)
    for pattern, times in cutting_patterns(demand, size // width):
        for kind in np.flatnonzero(pattern):
            each = int(pattern[kind])
            slots.append((int(kind) + 1, int(given[kind]), int(given[kind]) + each * times, each, sequences))
            given[kind] += each * times
        sequences += times
    slots = spark.createDataFrame(slots, "kind long, low long, high long, each long, first long")
    rank = F.col("place") + F.col("before")
    placed = (pieces.join(sized(before), ["kind", "part"]).withColumn("rank", rank)
              .join(F.broadcast(slots), "kind").where("rank >= low and rank < high")
              .withColumn("sequence_id", F.expr("first + (rank - low) div each")))
    inside = W.partitionBy("sequence_id").orderBy(F.desc("kind"), "rank")
    columns = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id"]
    whole = placed.where(F.col("kind") == size // width)
    shared = placed.where(F.col("kind") < size // width)
    return (shared.withColumn("offset", F.sum("length").over(inside) - F.col("length")).select(*columns, "offset")
            .unionByName(whole.select(*columns, F.lit(0).cast("long").alias("offset"))))


def _crc32():
    import zlib

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [zlib.crc32(x.values.to_numpy().astype("<u4").tobytes()) for x in batch.column("ids")]
            at = batch.schema.get_field_index("ids")
            columns = [pa.array(sums, pa.int64()) if i == at else c for i, c in enumerate(batch.columns)]
            yield pa.record_batch(columns, ["ids_crc32" if n == "ids" else n for n in batch.schema.names])
    return run


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of the whole ``documents`` table is packed, with a checksum of its ids."""
    packed = pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), special_tokens=True)
    return packed.mapInArrow(_crc32(), "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                                       "sequence_id long, offset long")
