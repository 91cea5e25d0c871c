"""Conversations as training text, with the span of every turn found from outside the template.

The template is a black box that renders a list of turns. Rendering one more
turn each time and comparing neighbouring outputs shows where each turn lies. If
an output does not begin with the one before it, the template rewrites history;
the texts are then located in the full output, by changing one at a time.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from itertools import accumulate, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

_BATCH_CHARS = 1 << 20
_TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)
_FORMATTED = "conv_id long, formatted string, rewrites_history boolean, turns array<struct<role:string,start:long,end:long,text_start:long,text_end:long>>"
_SPAN = pa.struct([("role", pa.string()), *((name, pa.int64()) for name in ("start", "end", "text_start", "text_end"))])


def escaped(text: str) -> str:
    """``text`` without control strings; ``unescaped`` gives it back."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescaped(text: str) -> str:
    return re.sub(r"\\([\\|n])", lambda m: "\n" if m[1] == "n" else m[1], text)


def marked_turns(turns: list[Turn]) -> str:
    """The default template: each turn between start and end marks, headed by its role."""
    return "".join(f"<|im_start|>{escaped(role).replace('\n', '\\n')}\n{escaped(text)}<|im_end|>\n" for role, text in turns)


def read_turns(formatted: str) -> list[Turn]:
    """The turns that ``marked_turns`` rendered."""
    return [(unescaped(role), unescaped(text)) for role, text in _TURN.findall(formatted)]


@dataclass
class Rendered:
    text: str
    rewrites_history: bool
    #: Start and end of each turn, then of its text; None where the output doesn't show it.
    spans: list[tuple[int | None, int | None, int | None, int | None]]


def _shared(a: str, b: str, start: int = 0) -> int:
    """Length of the common beginning of two strings that agree up to ``start``."""
    low, high = start, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def _text_span(template: Template, turns: list[Turn], k: int, shown: str, start: int) -> tuple[int | None, int | None]:
    """Where turn ``k``'s text lies in ``shown``: between what stays the same when it changes."""
    one, other = (template([*turns[:k], (turns[k][0], probe), *turns[k + 1 :]]) for probe in "01")
    head = _shared(one, other, start)
    if head == len(one):
        return None, None
    return head, len(shown) - (len(one) - head - 1)


def located(template: Template, turns: list[Turn]) -> Rendered:
    """Render ``turns`` and find every turn's span. The cost grows with the square of a conversation's turns."""
    before, spans = "", []
    for k in range(len(turns)):
        shown = template(turns[: k + 1])
        if not shown.startswith(before):
            full = template(turns)
            texts = [_text_span(template, turns, j, full, 0) for j in range(len(turns))]
            return Rendered(full, True, [(None, None, *text) for text in texts])
        spans.append((len(before), len(shown), *_text_span(template, turns[: k + 1], k, shown, len(before))))
        before = shown
    return Rendered(before, False, spans)


def _formatted(conversations: list[tuple[int | None, list[Turn], Rendered]]) -> pa.RecordBatch:
    ids, turns, rendered = zip(*conversations, strict=True)
    spans = [[(role, *span) for (role, _), span in zip(said, r.spans, strict=True)] for said, r in zip(turns, rendered, strict=True)]
    flat = zip(*(span for found in spans for span in found), strict=True)
    ends = pa.array(accumulate(map(len, spans), initial=0), pa.int32())
    return pa.RecordBatch.from_arrays(
        [
            pa.array(ids, pa.int64()), pa.array([r.text for r in rendered]), pa.array([r.rewrites_history for r in rendered]),
            pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([pa.array(values, field.type) for values, field in zip(flat, _SPAN, strict=True)], fields=list(_SPAN))),
        ],
        ["conv_id", "formatted", "rewrites_history", "turns"],
    )


def _conversations(batches: Iterator[pa.RecordBatch], template: Template) -> Iterator[pa.RecordBatch]:
    """One row per conversation, whose rows follow each other; results leave in batches of about a million characters."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
    done, size = [], 0
    for conv_id, said in groupby(rows, key=itemgetter(0)):
        turns = [(role or "", text or "") for _, role, text in said]
        done.append((conv_id, turns, located(template, turns)))
        size += len(done[-1][2].text)
        if size >= _BATCH_CHARS:
            yield _formatted(done)
            done, size = [], 0
    if done:
        yield _formatted(done)


def format_conversations(rows: DataFrame, template: Template = marked_turns) -> DataFrame:
    """``conv_id, formatted, rewrites_history, turns`` from rows of ``conv_id, turn, role, text``.

    Turns come in order of ``turn`` (NULL last), equal ones by role and text.
    Repeated rows are turns of their own; NULL roles and texts are empty; rows
    without a conversation form one. ``turns`` has the spans of turns and of
    their texts in code points. Other columns are ignored.
    """
    ordered = rows.select(F.col("conv_id").cast("long"), "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(partial(_conversations, template=template), _FORMATTED)


def _digests(formatted: Column, turns: Column) -> Column:
    """Digests of all turns, and of the assistant's texts, as read from the formatted text."""

    @arrow_udf("struct<n_turns:long,turns_sha256:string,loss_chars:long,loss_sha256:string>")
    def read(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
            shown = read_turns(text)
            learned = "".join(unescaped(text[t["text_start"] : t["text_end"]]) for t in found if t["role"] == "assistant")
            whole = "".join(f"{role}\n{content}\n" for role, content in shown)
            out.append({"n_turns": len(shown), "turns_sha256": sha256(whole.encode()).hexdigest(), "loss_chars": len(learned), "loss_sha256": sha256(learned.encode()).hexdigest()})
        return pa.array(out, pa.struct([("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string())]))

    return read(formatted, turns)


def conversation_digests(rows: DataFrame) -> DataFrame:
    """A check of the formatted conversations: digests of what they say and of what a model would learn from."""
    found = format_conversations(rows).withColumn("read", _digests(F.col("formatted"), F.col("turns")))
    return found.select("conv_id", "read.*", F.char_length("formatted").cast("long").alias("formatted_chars"))
