"""Document log-likelihood under a gated recurrent language model trained on the corpus."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcount.llm.common import stored
from stockcount.session import run_dir

HIDDEN, CLASSES, MEMBERS = 16, 32, 32
VOCABULARY = CLASSES * MEMBERS     # the model's outputs: any other word, the end, and the most frequent words
FREQUENT = 65_536                  # words whose counts every task holds; the others' are joined
WINDOW, STREAMS = 16, 512          # steps of truncated backpropagation, documents trained side by side
SHARE = 1_000_000                  # training tokens a task reads before weights are averaged
KNOWN = 400_000                    # words a task remembers
END = 0                            # the rank of the end token among frequent words
OTHER = 1                          # the model's output for words outside its vocabulary


def held_out(doc_id: int | None) -> bool:
    """Whether a document takes no part in training: a seventh of all, by a checksum of its id."""
    return zlib.crc32(("" if doc_id is None else str(doc_id)).encode()) % 7 == 2


def word_key(word: bytes) -> int:
    """A word's 62-bit hash, above any rank of a frequent word."""
    return xxhash.xxh64_intdigest(word) >> 2 | 1 << 62


def _counts(train: Callable[[int | None], bool]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table(seen: Counter, docs: int) -> pa.RecordBatch:
            keys = [END, *map(word_key, seen)]
            return pa.record_batch([pa.array(keys, pa.int64()), pa.array([docs, *seen.values()], pa.int64())],
                                   ["word", "n"])

        seen, docs = Counter(), 0
        for batch in batches:
            for doc_id, text in zip(*batch.columns):
                if train(doc_id.as_py()):
                    seen.update((text.as_py() or "").encode().lower().split())
                    docs += 1
                    if len(seen) > KNOWN:
                        yield table(seen, docs)
                        seen, docs = Counter(), 0
        yield table(seen, docs)
    return run


def initial_weights(frequent: np.ndarray, total: int) -> dict[str, np.ndarray]:
    """Small random weights, with output biases that give every word its corpus frequency."""
    rng = np.random.default_rng(5)
    share = np.zeros(VOCABULARY)
    head = frequent[:VOCABULARY - 1]
    share[0], share[2:len(head) + 1] = head[0], head[1:]
    share[OTHER] = total - head.sum()
    share = ((share + 0.5) / (share + 0.5).sum()).reshape(CLASSES, MEMBERS)
    small = lambda *shape: rng.normal(0, 0.1, shape)
    return {k: v.astype(np.float32) for k, v in {
        "x": small(VOCABULARY, 3 * HIDDEN), "u": small(HIDDEN, 3 * HIDDEN),
        "c": small(HIDDEN, CLASSES), "cb": np.log(share.sum(axis=1)),
        "m": small(CLASSES, HIDDEN, MEMBERS), "mb": np.log(share / share.sum(axis=1, keepdims=True)),
    }.items()}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


def run_window(w: dict, state: np.ndarray, inputs: np.ndarray, targets: np.ndarray, active: np.ndarray,
               learn: bool) -> tuple[np.ndarray, np.ndarray, dict]:
    """One window of steps for many documents.

    ``inputs`` and ``targets`` are (steps, documents); at each step the first
    ``active[step]`` documents still run.  Returns the state after the window,
    each document's natural log probability, and gradients if ``learn``.
    """
    h, steps, saved = state.copy(), len(inputs), []
    for t in range(steps):
        n = active[t]
        before = h[:n].copy()
        x, g = w["x"][inputs[t, :n]], before @ w["u"]
        gates = _sigmoid(x[:, :2 * HIDDEN] + g[:, :2 * HIDDEN])
        z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(x[:, 2 * HIDDEN:] + r * g[:, 2 * HIDDEN:])
        h[:n] = new + z * (before - new)
        saved.append((before, z, r, new, g[:, 2 * HIDDEN:], h[:n].copy()))
    outputs = np.concatenate([s[5] for s in saved])
    wanted = np.concatenate([targets[t, :active[t]] for t in range(steps)])
    kind, member = wanted // MEMBERS, wanted % MEMBERS
    class_log = _log_softmax(outputs @ w["c"] + w["cb"])
    rows = np.arange(len(wanted))
    logs = class_log[rows, kind]
    order = np.argsort(kind, kind="stable")
    bounds = np.searchsorted(kind[order], np.arange(CLASSES + 1))
    grads = {k: np.zeros_like(v) for k, v in w.items()} if learn else {}
    back = None
    if learn:
        error = np.exp(class_log)
        error[rows, kind] -= 1
        grads["c"], grads["cb"] = outputs.T @ error, error.sum(axis=0)
        back = error @ w["c"].T
    for c in range(CLASSES):
        at = order[bounds[c]:bounds[c + 1]]
        if not len(at):
            continue
        inner = _log_softmax(outputs[at] @ w["m"][c] + w["mb"][c])
        logs[at] += inner[np.arange(len(at)), member[at]]
        if learn:
            error = np.exp(inner)
            error[np.arange(len(at)), member[at]] -= 1
            grads["m"][c], grads["mb"][c] = outputs[at].T @ error, error.sum(axis=0)
            back[at] += error @ w["m"][c].T
    scores = np.zeros(len(state))
    ends = np.cumsum(active[:steps])
    for t in range(steps):
        scores[:active[t]] += logs[ends[t] - active[t]:ends[t]]
    if learn:
        later = np.zeros_like(state)
        dx = np.empty((ends[-1], 3 * HIDDEN), state.dtype)
        dg = np.empty_like(dx)
        for t in reversed(range(steps)):
            n = active[t]
            before, z, r, new, gn, _ = saved[t]
            at = slice(ends[t] - n, ends[t])
            dh = later[:n] + back[at]
            dn = dh * (1 - z) * (1 - new * new)
            dx[at, :HIDDEN] = dh * (before - new) * z * (1 - z)
            dx[at, HIDDEN:2 * HIDDEN] = dn * gn * r * (1 - r)
            dx[at, 2 * HIDDEN:] = dn
            dg[at] = dx[at]
            dg[at, 2 * HIDDEN:] *= r
            later[:n] = dh * z + dg[at] @ w["u"].T
        grads["u"] = np.concatenate([s[0] for s in saved]).T @ dg
        read = np.concatenate([inputs[t, :active[t]] for t in range(steps)])
        order = np.argsort(read, kind="stable")
        words, first = np.unique(read[order], return_index=True)
        grads["x"][words] = np.add.reduceat(dx[order], first)
    return h, scores, grads


def run_documents(w: dict, docs: list[np.ndarray], learn: Callable[[dict, int], None] | None = None) -> np.ndarray:
    """Natural log probability of each document (outputs ending with the end token).

    Documents run side by side, longest first, and each keeps its state from
    window to window, whatever its length.
    """
    order = sorted(range(len(docs)), key=lambda i: -len(docs[i]))
    lengths = np.array([len(docs[i]) for i in order])
    state, scores = np.zeros((len(docs), HIDDEN), w["u"].dtype), np.zeros(len(docs))
    last = np.zeros(len(docs), np.int64)  # every document starts as if one had just ended
    for start in range(0, int(lengths.max(initial=0)), WINDOW):
        steps = min(WINDOW, int(lengths[0]) - start)
        n = int((lengths > start).sum())
        targets = np.zeros((steps, n), np.int64)
        for j in range(n):
            part = docs[order[j]][start:start + steps]
            targets[:len(part), j] = part
        inputs = np.vstack([last[None, :n], targets[:-1]])
        active = (lengths[None, :n] > start + np.arange(steps)[:, None]).sum(axis=1)
        state[:n], logs, grads = run_window(w, state[:n], inputs, targets, active, learn is not None)
        scores[:n] += logs
        last[:n] = targets[-1]
        if learn:
            learn(grads, int(active.sum()))
    result = np.zeros(len(docs))
    result[order] = scores
    return result


def _ranked(ranks: dict[int, int], known: dict[bytes, int]) -> Callable[[str | None], np.ndarray]:
    """A function from a text to its tokens: ranks of frequent words, keys of the others, and the end."""
    def tokens(text: str | None) -> np.ndarray:
        words = (text or "").encode().lower().split()
        if len(known) > KNOWN:
            known.clear()
        for word in set(words).difference(known):
            key = word_key(word)
            known[word] = ranks.get(key, key)
        return np.append(np.fromiter(map(known.__getitem__, words), np.int64, len(words)), END)
    return tokens


def _outputs(tokens: np.ndarray) -> np.ndarray:
    # Output 0 is the end, 1 any other word, and rank i is output i + 1.
    return np.where(tokens == END, 0, np.where(tokens < VOCABULARY - 1, tokens + 1, OTHER))


def _train(sent, model, train: Callable[[int | None], bool], rate: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, _, known = sent.value
        w, squares = ({k: v.copy() for k, v in part.items()} for part in model.value)
        tokens, seen = _ranked(ranks, known), 0

        def learn(grads: dict, n: int) -> None:
            for k, g in grads.items():
                g /= WINDOW * STREAMS  # so that a few long documents alone move little
                squares[k] += g * g
                w[k] -= rate * g / np.sqrt(squares[k])

        for batch in batches:
            docs = [_outputs(tokens(t.as_py())) for i, t in zip(*batch.columns) if train(i.as_py())]
            docs.sort(key=len)
            for i in range(0, len(docs), STREAMS):
                run_documents(w, docs[i:i + STREAMS], learn)
            seen += sum(map(len, docs))
        if seen:
            flat = np.concatenate([v.ravel() for part in (w, squares) for v in part.values()]).astype(np.float64)
            yield pa.record_batch([pa.array(np.arange(len(flat))), pa.array(flat * seen),
                                   pa.array(np.full(len(flat), seen))], ["place", "value", "weight"])
    return run


def _trained(docs: DataFrame, sent, weights: dict, total: int, train: Callable[[int | None], bool], rate: float) -> dict:
    """``weights`` after training on all documents that ``train`` accepts, which have ``total`` tokens.

    The documents are dealt into rounds, and those of a round to tasks that
    read about ``SHARE`` tokens each.  Every round starts from the average of
    the last one's tasks, with its step sizes.  Rounds and tasks both grow with
    the root of the tokens, however the documents were partitioned.
    """
    spark, rounds = docs.sparkSession, max(1, math.ceil(math.sqrt(total / SHARE)))
    tasks = max(1, math.ceil(total / SHARE / rounds))
    path = run_dir(spark, "training-rounds")
    dealt = docs.withColumn("round", F.pmod(F.monotonically_increasing_id(), F.lit(rounds)).cast("int"))
    dealt.write.partitionBy("round").parquet(path)
    dealt = spark.read.schema(dealt.schema).parquet(path)
    state = weights, {k: np.full_like(v, 1e-4) for k, v in weights.items()}
    for i in range(rounds):
        model = spark.sparkContext.broadcast(state)
        share = dealt.where(F.col("round") == i).select(*docs.columns).repartition(tasks)
        places = share.mapInArrow(_train(sent, model, train, rate), "place long, value double, weight long")
        places = places.groupBy("place").agg((F.sum("value") / F.sum("weight")).alias("value")).toPandas()
        model.unpersist()
        if len(places):
            flat, at, state = places.sort_values("place")["value"].to_numpy(np.float32), 0, ({}, {})
            for part in state:
                for k, v in weights.items():
                    part[k] = flat[at:at + v.size].reshape(v.shape)
                    at += v.size
    return state[0]


def _score(sent, model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (ranks, frequent, known), w = sent.value, model.value
        tokens, logs = _ranked(ranks, known), np.log10(frequent + 1.0)
        for batch in batches:
            docs = [tokens(t.as_py()) for t in batch.column(1)]
            scores = run_documents(w, [_outputs(d) for d in docs]) / np.log(10)
            often = [d[d < FREQUENT] for d in docs]
            columns = [
                batch.column(0), pa.array([held_out(i.as_py()) for i in batch.column(0)]),
                pa.array([len(d) for d in docs], pa.int64()), pa.array([len(d) for d in often], pa.int64()),
                pa.array([float(logs[d].sum()) for d in often], pa.float64()), pa.array(scores),
                pa.array([int((d >= VOCABULARY - 1).sum()) for d in docs], pa.int64()),
                pa.array([float(logs[d[d >= VOCABULARY - 1]].sum()) for d in often], pa.float64()),
                pa.array([d[d >= FREQUENT] for d in docs], pa.list_(pa.int64()))]
            yield pa.record_batch(columns, ["doc_id", "held_out", "n_tokens", "known", "counts", "model",
                                            "others", "other_counts", "rare"])
    return run


def score_documents(docs: DataFrame, train: Callable[[int | None], bool] = lambda i: not held_out(i),
                    rate: float = 0.05) -> DataFrame:
    """Log10 probability of every row of ``docs`` (``doc_id``, ``text``), learned from the rows ``train`` accepts.

    Words are counted over all training documents.  A gated recurrent network
    then reads all of them, in rounds after which the tasks' weights are
    averaged; more text means more rounds.  Its output is a word class,
    then a word of the class; a word outside its vocabulary is the output
    "other" times the word's smoothed share of the other words.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (add-one unigram model) and
    ``score`` (the network), one row per input row.  A null or empty text is
    the end token alone.
    """
    spark, docs = docs.sparkSession, docs.select("doc_id", "text")
    counts = stored(docs.mapInArrow(_counts(train), "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
                    .where("n > 0"), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.orderBy(F.col("word") != END, F.desc("n"), "word").limit(FREQUENT).toPandas()
    ranks = {int(k): i for i, k in enumerate(top["word"]) if k != END}
    frequent = np.zeros(FREQUENT, np.int64)
    if total:
        frequent[:len(top)] = top["n"]
    weights = initial_weights(frequent[:max(len(top), 1)], total)
    sent = spark.sparkContext.broadcast((ranks, frequent, {}))
    model = spark.sparkContext.broadcast(_trained(docs, sent, weights, total, train, rate))
    scored = stored(docs.mapInArrow(
        _score(sent, model), "doc_id long, held_out boolean, n_tokens long, known long, counts double, model double, "
                      "others long, other_counts double, rare array<long>").withColumn("row", F.monotonically_increasing_id()),
        "model-scores")
    sent.unpersist()
    model.unpersist()
    rare = (scored.select("row", F.explode("rare").alias("word")).join(counts, "word").groupBy("row")
            .agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_counts")))
    in_model = frequent[:VOCABULARY - 1]
    others = float(total - in_model.sum() + distinct - (in_model > 0).sum() + 1)
    extra = F.coalesce("rare_counts", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", F.when(F.lit(total > 0), F.col("known") + F.coalesce("rare_known", F.lit(0))).otherwise(0).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("counts") + extra - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (F.col("model") + F.col("other_counts") + extra - F.col("others") * float(np.log10(others))).alias("score"))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-likelihood of every document of the whole ``documents`` table."""
    return score_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
