"""Benchmark decontamination: find documents that contain a benchmark item, exactly or with edits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcount.llm.common import drop_documents, stored

GRAM = 8                  # bytes; one 64-bit number holds a gram
BUFFER = 2_000_000        # documents are scanned together in buffers of about this many bytes
ITEMS = 20_000            # benchmark items compared in one pass over the documents
WALKS, TABLES, SAMPLED = 8, 16, 5
SLOT_BITS = 21            # size of the table that finds grams of items quickly
PAD = b"\0" * GRAM


def normalised(text: str | None) -> str:
    """Lower case, with single spaces."""
    return " ".join((text or "").lower().split())


def fewest_edits(item: str, text: str) -> int:
    """Smallest edit distance between ``item`` and any part of ``text`` (bit-parallel, exact)."""
    at: dict[str, int] = {}
    for i, c in enumerate(item):
        at[c] = at.get(c, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, score = full, 0, len(item)
    best = score
    for c in text:
        same = at.get(c, 0)
        diagonal = (((same & up) + up) ^ up) | same
        rise, fall = down | ~(diagonal | up) & full, up & diagonal
        score += bool(rise & top) - bool(fall & top)
        best = min(best, score)
        rise, fall, same = rise << 1 & full, fall << 1 & full, same | down
        up, down = fall | ~(same | rise) & full, rise & same
    return best


def embedded_keys(windows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """LSH keys of byte strings (rows of ``windows``, zero after their length).

    Each walk is a CGK embedding: it writes the current byte at every step and
    moves on or stays by a random bit drawn for that step and byte, so strings
    a few edits apart fall into step again and their embeddings differ in few
    places.  A key holds the length and some sampled places of one walk.
    """
    rng = np.random.default_rng(7)
    steps = 2 * windows.shape[1]
    windows = np.pad(windows, ((0, 0), (0, 1)))
    rows = np.arange(len(windows))
    keys = []
    for walk in range(WALKS):
        moves = rng.integers(0, 2, (4096, 256), np.uint8)  # bits repeat after 4096 steps
        written = np.zeros((steps, len(windows)), np.uint8)
        place = np.zeros(len(windows), np.int64)
        for step in range(steps):
            written[step] = windows[rows, place]
            place = np.minimum(place + moves[step % 4096, written[step]], windows.shape[1] - 1)
        for table in range(TABLES):
            key = lengths.astype(np.uint64) * np.uint64(WALKS * TABLES) + np.uint64(walk * TABLES + table)
            for share in rng.random(SAMPLED):
                seen = written[(share * 1.8 * lengths).astype(np.int64), rows]
                key = (key ^ seen) * np.uint64(0x9E3779B97F4A7C15)
                key ^= key >> np.uint64(31)
            keys.append(key)
    return np.array(keys).T.reshape(len(windows), -1)


def _grams(data: bytes) -> np.ndarray:
    return np.ndarray(max(len(data) - GRAM + 1, 0), "<u8", data, strides=(1,))


def _slots(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)


def _cut(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    places = np.arange(lengths.max())
    cut = data[np.minimum(starts[:, None] + places, len(data) - 1)]
    return np.where(places < lengths[:, None], cut, 0).astype(np.uint8)


class ItemIndex:
    """Benchmark items with their grams and LSH keys."""

    def __init__(self, items: list[tuple[int, str]], share: float):
        self.share = share
        items = [(i, normalised(t)) for i, t in items]
        self.items = [(i, t) for i, t in items if len(t.encode()) >= 2 * GRAM]
        # Anything shorter than two grams is looked up as it is, by its number of words.
        self.short: dict[int, dict[str, list[int]]] = {}
        for i, t in items:
            if t and len(t.encode()) < 2 * GRAM:
                self.short.setdefault(t.count(" ") + 1, {}).setdefault(t, []).append(i)
        if not self.items:
            return
        raw = [t.encode() for _, t in self.items]
        self.lengths = np.array([len(t) for t in raw])
        grams = np.concatenate([_grams(t) for t in raw])
        order = np.argsort(grams, kind="stable")
        self.grams = grams[order]
        self.owner = np.repeat(np.arange(len(raw)), self.lengths - GRAM + 1)[order]
        self.offset = np.concatenate([np.arange(n - GRAM + 1) for n in self.lengths])[order]
        self.filter = np.zeros(1 << SLOT_BITS, bool)
        self.filter[_slots(grams)] = True
        self.edits = (share * self.lengths).astype(np.int64)
        # Each edit spoils at most GRAM grams, so a copy keeps at least these.
        self.votes = np.maximum(self.lengths - GRAM + 1 - GRAM * self.edits, 1)
        self.span = int(self.lengths.min())
        self.dense = int(self.votes[self.lengths.argmin()])
        keys = embedded_keys(_cut(np.frombuffer(b"".join(raw), np.uint8), self.lengths.cumsum() - self.lengths,
                                  self.lengths), self.lengths)
        self.keys, self.keyed = keys.ravel(), np.repeat(np.arange(len(raw)), keys.shape[1])
        order = np.argsort(self.keys)
        self.keys, self.keyed = self.keys[order], self.keyed[order]

    def windows(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Starts and lengths of the item-sized windows that share enough grams with an item of that size."""
        grams = _grams(data)
        hits = np.flatnonzero(self.filter[_slots(grams)])
        # Of a copy, some stretch as long as the shortest item has this many hits.
        near = np.searchsorted(hits, hits + self.span) - np.arange(len(hits)) >= self.dense
        cover = np.zeros(len(hits) + 1, np.int64)
        np.add.at(cover, np.flatnonzero(near), 1)
        np.add.at(cover, np.searchsorted(hits, hits[near] + self.span), -1)
        hits = hits[cover[:-1].cumsum() > 0]
        low, high = np.searchsorted(self.grams, grams[hits]), np.searchsorted(self.grams, grams[hits], "right")
        n = high - low
        at = np.arange(n.sum()) - np.repeat(n.cumsum() - n, n) + np.repeat(low, n)
        item, start = self.owner[at], np.repeat(hits, n) - self.offset[at]
        order = np.lexsort((start, item))
        item, start = item[order], start[order]
        fresh = np.ones(len(item), bool)
        fresh[1:] = (item[1:] != item[:-1]) | (start[1:] - start[:-1] > self.edits[item[1:]])
        first = np.flatnonzero(fresh)
        votes = np.diff(np.append(first, len(item)))
        good = votes >= self.votes[item[first]]
        # The middle of the starts is where most of the grams line up.
        middle = (first + votes // 2)[good]
        return np.maximum(start[middle], 0), self.lengths[item[middle]]

    def short_items(self, text: str) -> set[int]:
        """Short items that stand in ``text`` as whole words."""
        words = text.split(" ") if self.short else []
        return {item for n, items in self.short.items() for at in range(len(words) - n + 1)
                for item in items.get(" ".join(words[at:at + n]), ())}

    def matches(self, data: bytes) -> list[tuple[int, int, int]]:
        """``(place, item, edits)`` for every verified copy in ``data``."""
        starts, lengths = self.windows(data)
        if not len(starts):
            return []
        keys = embedded_keys(_cut(np.frombuffer(data, np.uint8), starts, lengths), lengths)
        flat = keys.ravel()
        low, high = np.searchsorted(self.keys, flat), np.searchsorted(self.keys, flat, "right")
        hit = np.flatnonzero(high > low)
        pairs = {(int(i) // keys.shape[1], int(x)) for i in hit for x in self.keyed[low[i]:high[i]]}
        found = []
        for window, item in sorted(pairs):
            most, start = int(self.edits[item]), int(starts[window])
            part = data[max(start - 2 * most, 0):start + int(lengths[window]) + 2 * most].decode(errors="ignore")
            text = self.items[item][1]
            edits = 0 if text in part else fewest_edits(text, part)
            if edits <= self.share * len(text):
                found.append((start + int(lengths[window]) // 2, item, edits))
        return found


def _scan(items, share: float, short: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(items.value, share)

        def searched(ids: list, texts: list[bytes]) -> pa.RecordBatch:
            ends = np.cumsum([len(t) + len(PAD) for t in texts])
            best: dict[tuple, int] = {}
            for place, item, edits in index.matches(PAD.join(texts) + PAD) if index.items else []:
                key = int(np.searchsorted(ends, place, "right")), item
                best[key] = min(edits, best.get(key, edits))
            rows = [(ids[doc], index.items[item][0], edits) for (doc, item), edits in best.items()]
            if short:
                rows += [(i, item, 0) for i, text in zip(ids, texts) for item in index.short_items(text.decode())]
            columns = list(zip(*rows)) or [[], [], []]
            return pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["doc_id", "item_id", "edits"])

        for batch in batches:
            if not index.items and not (short and index.short):
                continue
            ids, texts, size = [], [], 0
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids.append(doc_id.as_py())
                texts.append(normalised(text.as_py()).encode())
                size += len(texts[-1])
                if size >= BUFFER:
                    yield searched(ids, texts)
                    ids, texts, size = [], [], 0
            if ids:
                yield searched(ids, texts)
    return run


def benchmark_copies(docs: DataFrame, benchmark: DataFrame, share: float = 0.08, short: bool = True) -> DataFrame:
    """Documents (``doc_id``, ``text``) that contain an item of ``benchmark`` (``item_id``, ``text``).

    A copy may differ from the item in up to ``share`` of its characters
    (insertions, deletions, replacements), beside letter case and white space.
    Windows as long as an item, placed where they share enough grams with one,
    are embedded so that edit distance becomes Hamming distance.  Those that
    meet an item in one of the LSH tables are compared exactly.

    Returns ``doc_id``, ``item_id`` and ``edits``, one row per document row and
    item.  Null and empty texts and empty tables match nothing.  Items under 16
    bytes match as whole words only, without edits, and not at all unless ``short``.
    Items are compared in blocks of ``ITEMS``, each in a pass over ``docs``.
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", "text").where("text is not null")
    blocks = -(-items.count() // ITEMS) or 1
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        sent = spark.sparkContext.broadcast([(r[0], r[1]) for r in part])
        rows = docs.select("doc_id", "text").mapInArrow(_scan(sent, share, short), "doc_id long, item_id long, edits long")
        found = rows if found is None else found.unionByName(rows)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Rows of ``docs`` without a copy of a benchmark item, unchanged.

    Items under 16 bytes are ignored: they occur in documents by chance.
    """
    return drop_documents(docs, stored(benchmark_copies(docs, benchmark, short=False), "benchmark-copies"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in the whole ``documents`` table."""
    return benchmark_copies(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                            spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
