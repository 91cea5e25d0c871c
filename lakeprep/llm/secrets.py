"""Secrets in texts: single tokens, and weak candidates that only count together.

An access identifier, a bare random-looking string and an endpoint say little
alone. Within one scope of text they complete each other, so the scan joins
their intervals and reports the weak ones only where the other parts are near.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from lakeprep.sources.tables import read_input

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
#: Weak parts: long runs of key characters with a digit and letters, user names and addresses of services.
_BARE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[a-z+/_=-]*[A-Z0-9])[A-Za-z0-9+/_=-]{24,}")
_USER = re.compile(r"(?:user(?:name)?|client_id|account)\x20*[:=]\x20*[\"']?([\w.@-]{3,})", re.ASCII | re.IGNORECASE)
_ENDPOINT = re.compile(r"(?:https?|ftp|s3|amqp|redis|mongodb|mysql|postgres(?:ql)?)://[^\s\"'<>]+", re.ASCII | re.IGNORECASE)
KINDS = ("assign", "access", "hex", "secret", "identifier", "endpoint")
_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
Span = tuple[str, int, int]


def strong_spans(text: str) -> list[Span]:
    """Spans that are reported wherever they stand: assigned secrets, access keys, long hex runs."""
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 12]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 18]
    return found + [("hex", *m.span()) for m in _HEX.finditer(text)]


def near(spans: list[Span], others: list[Span], scope: int) -> list[Span]:
    """Interval join: those of ``spans`` with one of ``others`` at most ``scope`` characters away."""
    by_end = sorted(others, key=lambda s: s[2])
    ends = [end for _, _, end in by_end]
    earliest = list(accumulate((start for _, start, _ in reversed(by_end)), min))[::-1]
    kept = []
    for span in spans:
        at = bisect_left(ends, span[1] - scope)
        if at < len(ends) and earliest[at] <= span[2] + scope:
            kept.append(span)
    return kept


def linked_spans(text: str, strong: list[Span], scope: int) -> list[Span]:
    """Weak parts of a credential: a bare secret near an identifier, and what belongs to it.

    An identifier is an access key or a user name. Every user name and endpoint
    near a secret that is reported, assigned or bare, is part of its credential.
    """
    bare = [("secret", *m.span()) for m in _BARE.finditer(text)]
    inside = set(near(bare, strong, -1))
    bare = [s for s in bare if s not in inside]
    keys = [s for s in strong if s[0] == "access"]
    assigned = [s for s in strong if s[0] == "assign"]
    if not bare and not assigned:
        return []
    users = [("identifier", *m.span()) for m in _USER.finditer(text)]
    secrets = near(bare, keys + users, scope)
    known = secrets + assigned
    if not known:
        return []
    endpoints = [("endpoint", *m.span()) for m in _ENDPOINT.finditer(text)]
    return secrets + near(users, known, scope) + near(endpoints, known, scope)


def all_spans(text: str, scope: int) -> list[Span]:
    """Strong and linked spans by start, then kind."""
    strong = strong_spans(text)
    return sorted(strong + linked_spans(text, strong, scope), key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def secret_spans(text: Column | str, scope: int = 400) -> Column:
    """All spans of a text as ``array<struct<kind, start, end>>``, by start, then kind.

    Positions count code points; ``end`` is exclusive. NULL and empty texts give
    an empty list. Spans may overlap, since each kind is searched by itself.
    """

    @arrow_udf("array<struct<kind:string,start:long,end:long>>")
    def find(texts: pa.Array) -> pa.Array:
        found = (all_spans(value.as_py() or "", scope) for value in texts)
        return pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in spans] for spans in found], pa.list_(_SPAN))

    return find(text)


def redacted(text: Column | str, scope: int = 400, mark: str = "[secret]") -> Column:
    """``text`` with every stretch that ``secret_spans`` reports replaced by ``mark``; NULL stays NULL."""

    def covered(content: str) -> str:
        parts, upto = [], 0
        for _, start, end in all_spans(content, scope):
            if start >= upto:
                parts += [content[upto:start], mark]
            upto = max(upto, end)
        return "".join([*parts, content[upto:]])

    @arrow_udf("string")
    def cover(texts: pa.Array) -> pa.Array:
        return pa.array((None if value.as_py() is None else covered(value.as_py()) for value in texts), pa.string())

    return cover(text)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of secrets in every document, with counts and a digest of the three strong kinds."""
    docs = read_input(spark, data_dir, "documents")
    found, strong = F.col("found"), KINDS[:3]
    count = lambda kind: F.size(F.filter(found, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return docs.select("doc_id", secret_spans("text").alias("found")).select(
        "doc_id", *map(count, strong), F.sha2(_joined(F.filter(found, lambda s: s.kind.isin(*strong))), 256).alias("base_sha256"), _joined(found).alias("spans"),
    )
