"""Chat formatting with loss masks, for any template, by rendering one turn more at a time."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turns = list[tuple[str, str]]
PROBE = "\ue000"  # a private-use character, which no template or escape treats specially


def escape(text: str) -> str:
    """Put a backslash before every character that can be part of a control string."""
    return re.sub(r"([\\<>])", r"\\\1", text)


def unescape(text: str) -> str:
    return re.sub(r"\\([\\<>])", r"\1", text)


def tagged_template(turns: Turns) -> str:
    """Each turn as ``<turn role>text</turn>`` on its own line."""
    return "".join(f"<turn {escape(role)}>{escape(text)}</turn>\n" for role, text in turns)


def read_tagged(formatted: str) -> Turns:
    """The turns of a text that :func:`tagged_template` made."""
    part = r"((?:\\.|[^\\<>])*)"
    return [(unescape(role), unescape(text))
            for role, text in re.findall(f"<turn {part}>{part}</turn>\n", formatted, re.DOTALL)]


def turn_spans(turns: Turns, template: Callable[[Turns], str]) -> tuple[str, list[tuple[int, int]] | None, int | None]:
    """Render ``turns`` and locate each turn's text in the result.

    The template is only called, never looked into.  It renders one turn more
    at a time; what is new at the end is that turn.  Rendering the turn with a
    single probe character as its text shows what the template puts around it.

    Returns the formatted text, the spans, and the number of the first turn
    that changes what was rendered before it.  Such a template has no spans:
    a text could be masked that the model never sees like this.
    """
    before, spans = template([]), []
    for i, (role, _) in enumerate(turns):
        now = template(turns[:i + 1])
        probe = template([*turns[:i], (role, PROBE)])
        at = probe.find(PROBE, len(before))
        if not now.startswith(before) or not probe.startswith(before) or at < 0:
            return template(turns), None, i
        spans.append((at, len(now) - (len(probe) - at - len(PROBE))))
        before = now
    return before, spans, None


def _format(template: Callable[[Turns], str], learned: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, masks, rewrites = [], [], []
            for turns in batch.column(1).to_pylist():
                turns = [(t["role"] or "", t["text"] or "") for t in turns]
                text, spans, rewrite = turn_spans(turns, template)
                texts.append(text)
                rewrites.append(rewrite)
                masks.append(None if spans is None else [
                    {"start": a, "end": b} for (role, _), (a, b) in zip(turns, spans) if role == learned])
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.string()), pa.array(masks, kind),
                                   pa.array(rewrites, pa.int32())], ["conv_id", "formatted", "loss", "rewritten_at"])
    return run


def format_conversations(turns: DataFrame, template: Callable[[Turns], str] = tagged_template,
                         learned: str = "assistant") -> DataFrame:
    """Format each conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) with ``template``.

    Turns are ordered by ``turn``, null first; equal numbers by role and text.
    Null roles and texts are empty, and repeated rows are repeated turns.

    Returns ``conv_id``, ``formatted``, ``loss`` (``start`` and ``end`` of every
    text of the role ``learned``, to train on) and ``rewritten_at``, the first
    turn at which the template changed earlier output, if it does; ``loss`` is
    null then.
    """
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))),
                          lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    # array_sort puts null fields first within structs.
    return turns.groupBy("conv_id").agg(ordered.alias("turns")).mapInArrow(
        _format(template, learned),
        "conv_id long, formatted string, loss array<struct<start:int,end:int>>, rewritten_at int")


def _digest():
    import hashlib

    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, text, loss, _ in zip(*(c.to_pylist() for c in batch.columns)):
                turns = read_tagged(text)
                learned = "".join(unescape(text[s["start"]:s["end"]]) for s in loss)
                rows.append({"conv_id": conv_id, "n_turns": len(turns),
                             "turns_sha256": digest("".join(f"{role}\n{said}\n" for role, said in turns)),
                             "loss_chars": len(learned), "loss_sha256": digest(learned), "formatted_chars": len(text)})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]))
    return run


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns`` with the tagged template and sum up what can be read back from the result."""
    return format_conversations(turns).mapInArrow(
        _digest(), "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                   "formatted_chars long")
