"""The chunker: examples, laws, an independent brute-force splitter, and the Spark job."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeprep.operators.chunking import chunk_documents, chunk_text

SIZE, OVERLAP = 500, 80


def brute_force_chunks(text, size, overlap):
    """Straight transcription of the chunking rules, written independently of the library.

    Split at the first separator present (it starts the following piece); pack
    pieces shorter than ``size`` while the chunk stays within ``size``; split a
    longer piece again with only the later separators; a new chunk starts with
    the longest run of final pieces of the closed chunk totalling at most
    ``overlap`` that leaves room for the next piece.
    """
    seps = ["\n\n", "\n", " ", ""]

    def split(t, seps):
        idx = next(i for i, s in enumerate(seps) if s == "" or s in t)
        sep, rest = seps[idx], seps[idx + 1:]
        if sep:
            parts = re.split("(" + re.escape(sep) + ")", t)
            pieces = [parts[0]] + [parts[i] + parts[i + 1] for i in range(1, len(parts) - 1, 2)]
        else:
            pieces = list(t)
        pieces = [p for p in pieces if p]
        out, group = [], []
        for p in pieces:
            if len(p) < size:
                group.append(p)
            else:
                out += pack(group)
                group = []
                out += split(p, rest) if rest else [p]
        return out + pack(group)

    def pack(pieces):
        chunks, cur = [], []
        for p in pieces:
            if cur and sum(map(len, cur)) + len(p) > size:
                chunks.append("".join(cur))
                best = []
                for k in range(len(cur) + 1):
                    tail = cur[len(cur) - k:] if k else []
                    if sum(map(len, tail)) <= overlap and sum(map(len, tail)) + len(p) <= size:
                        best = tail
                cur = list(best)
            cur.append(p)
        if cur:
            chunks.append("".join(cur))
        return chunks

    return [c.strip() for c in split(text, seps) if c.strip()]


def test_examples():
    assert [len(c) for c in chunk_text("x" * 1000)] == [500, 500, 160]
    assert chunk_text("x" * 500) == ["x" * 500]
    assert chunk_text(None) == [] and chunk_text("") == [] and chunk_text(" \n\t　") == []
    assert chunk_text("  hello world  ") == ["hello world"]


def test_overlap_bounds():
    words = " ".join(f"w{i:03d}" for i in range(400))
    chunks = chunk_text(words)
    assert all(1 <= len(c) <= SIZE for c in chunks)
    for a, b in zip(chunks, chunks[1:]):
        shared = max((k for k in range(0, min(len(a), len(b)) + 1) if a.endswith(b[:k])), default=0)
        assert shared <= OVERLAP


def test_bad_parameters():
    for size, overlap in [(10, 10), (10, -1), (0, 0)]:
        with pytest.raises(ValueError):
            chunk_text("abc", size, overlap)


alphabet = st.sampled_from(list("ab c\n\n\nxyz  \t") + [" ", "é"])


def _covered(text, chunks):
    """Chunks can be placed in order, at non-decreasing positions, leaving no non-space text uncovered."""
    from functools import lru_cache

    def blank(a, b):
        return text[a:b].strip() == ""

    @lru_cache(maxsize=None)
    def place(k, prev, upto):
        if k == len(chunks):
            return blank(upto, len(text))
        c = chunks[k]
        i = text.find(c, max(prev, 0))
        while i >= 0:
            if i > upto and not blank(upto, i):
                return False
            if place(k + 1, i, max(upto, i + len(c))):
                return True
            i = text.find(c, i + 1)
        return False

    return place(0, -1, 0)


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet, max_size=400), st.integers(5, 60), st.integers(0, 40))
def test_laws_and_brute_force(text, size, overlap):
    overlap = overlap % size
    chunks = chunk_text(text, size, overlap)
    assert chunks == brute_force_chunks(text, size, overlap)
    assert all(1 <= len(c) <= size and c == c.strip() for c in chunks)
    assert _covered(text, chunks)


def test_spark_job_matches_python_and_ignores_partitioning(spark):
    docs = [
        ("a.pdf", "x" * 1000),
        ("b.pdf", "para one.\n\npara two is here.\n" * 60),
        ("c.pdf", None),
        ("d.pdf", "   "),
        ("e.pdf", "short text"),
    ]
    df = spark.createDataFrame(docs, "source STRING, text STRING")
    expected = sorted((i, s, c) for s, t in docs for i, c in enumerate(chunk_text(t)))
    for n in (1, 3):
        got = sorted(tuple(r) for r in chunk_documents(df.repartition(n)).collect())
        assert got == expected
    out = chunk_documents(df)
    assert [f.simpleString() for f in out.schema.fields] == ["chunk_id:bigint", "source:string", "text:string"]


def expected_ingestion(data_dir):
    """Brute-force ingestion of the landed files table, in plain Python."""
    import pyarrow.parquet as pq

    files = pq.read_table(f"{data_dir}/pdf_files.parquet", columns=["path", "pages"]).to_pylist()
    folder = "/lake/raw/pdfs/"
    listed = [f for f in files if f["path"].startswith(folder) and "/" not in f["path"][len(folder):]
              and f["path"].endswith(".pdf") and len(f["path"]) > len(folder)]
    readable = [(f["path"].rsplit("/", 1)[-1], "\n".join(p or "" for p in f["pages"]))
                for f in listed if f["pages"] is not None]
    docs = [(s, t.strip()) for s, t in readable if t.strip()]
    chunks = sorted((i, s, c) for s, t in docs for i, c in enumerate(brute_force_chunks(t, SIZE, OVERLAP)))
    return len(files), len(listed), len(readable), len(docs), chunks


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingestion_jobs_match_brute_force(spark, data_root, folder):
    from lakeprep.jobs import document_jobs

    data_dir = f"{data_root}/{folder}"
    n_files, n_listed, n_readable, n_docs, chunks = expected_ingestion(data_dir)
    got = sorted(tuple(r) for r in document_jobs.chunk_documents(spark, data_dir).collect())
    assert got == chunks
    stages = dict(tuple(r) for r in document_jobs.ingest_reconcile_counts(spark, data_dir).collect())
    assert stages == {"files": n_files, "listed": n_listed, "readable": n_readable,
                      "documents": max(n_docs, 1), "chunks": len(chunks) if n_docs else 1}
    per_source = {}
    for _, s, c in chunks:
        n, total, longest = per_source.get(s, (0, 0, 0))
        per_source[s] = (n + 1, total + len(c), max(longest, len(c)))
    summary = {r.source: (r.chunk_count, r.total_chars, r.max_length)
               for r in document_jobs.ingested_chunks_per_source(spark, data_dir).collect()}
    assert summary == per_source
