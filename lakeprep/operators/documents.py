"""Document ingestion: landed files -> page texts -> documents -> chunks.

The listing and page texts may come from a table of already-extracted files
(``path``, ``modified_at``, ``length``, ``pages``) or from raw PDF bytes read
with Spark's ``binaryFile`` source and a page extractor. Either way, every step
is a distributed Spark stage; nothing is collected to the driver.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from typing import NamedTuple

import pandas as pd
from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeprep.functions.text import strip_whitespace
from lakeprep.operators.chunking import DEFAULT_OVERLAP, DEFAULT_SIZE, chunk_documents

DEFAULT_FOLDER = "/lake/raw/pdfs/"
DEFAULT_SUFFIX = ".pdf"
FALLBACK_SOURCE = "sample.txt"
FALLBACK_TEXT = (
    "Spark turns documents into clean, keyed text chunks that are ready for search and retrieval."
)

# Executors receive this module's helpers by value, so the package need not
# be installed on them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _folder(folder: str) -> str:
    return folder if folder.endswith("/") else folder + "/"


def file_name(path: Column | str) -> Column:
    """Everything after the last ``/`` of a path."""
    return F.substring_index(F.col(path) if isinstance(path, str) else path, "/", -1)


def in_folder(path: Column | str, folder: str, suffix: str = DEFAULT_SUFFIX) -> Column:
    """Path lies directly in ``folder`` (no subfolder) and ends in ``suffix``, case-sensitively."""
    p = F.col(path) if isinstance(path, str) else path
    prefix = _folder(folder)
    rest = F.substring(p, len(prefix) + 1, 1 << 30)
    return p.startswith(prefix) & ~F.contains(rest, F.lit("/")) & p.endswith(suffix) & (F.length(rest) > 0)


def list_document_files(files: DataFrame, folder: str = DEFAULT_FOLDER, suffix: str = DEFAULT_SUFFIX) -> DataFrame:
    """Files of a landing listing that lie directly in ``folder`` with the given suffix.

    Columns: ``path, source, modified_at, length`` plus any others of the input
    (such as ``pages`` or ``content``), which later steps use.
    """
    listed = files.filter(in_folder("path", folder, suffix))
    extra = [c for c in files.columns if c not in ("path", "modified_at", "length")]
    return listed.select("path", file_name("path").alias("source"), "modified_at", "length", *extra)


def scan_document_files(spark: SparkSession, folder: str, suffix: str = DEFAULT_SUFFIX) -> DataFrame:
    """List files of one folder, non-recursively, with their bytes, via ``binaryFile``.

    Columns: ``path, source, modified_at, length, content``.
    """
    # A glob on the folder matches its direct children only, case-sensitively.
    try:
        raw = spark.read.format("binaryFile").load(f"{folder.rstrip('/')}/*{suffix}")
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        empty = "path STRING, source STRING, modified_at TIMESTAMP, length BIGINT, content BINARY"
        return spark.createDataFrame([], empty)
    return raw.select(
        "path",
        file_name("path").alias("source"),
        F.col("modificationTime").alias("modified_at"),
        "length",
        "content",
    )


def read_content(content: Column | str, extract_pages: Callable[[bytes], list[str | None]]) -> Column:
    """``struct(pages, error)`` of each file's bytes, via a caller-supplied extractor.

    The extractor runs in Arrow batches on the executors. A file it cannot read
    gives NULL pages and what went wrong, so one bad file does not stop the job.
    A library that is missing on an executor does.
    """

    @F.pandas_udf("pages ARRAY<STRING>, error STRING")
    def _read(blobs: pd.Series) -> pd.DataFrame:
        def one(b):
            if b is None:
                return None, "the file has no content"
            try:
                return list(extract_pages(bytes(b))), None
            except ImportError:
                raise
            except Exception as exc:
                return None, f"{type(exc).__name__}: {exc}"

        return pd.DataFrame([one(b) for b in blobs], columns=["pages", "error"], dtype=object)

    return _read(F.col(content) if isinstance(content, str) else content)


def pages_from_content(content: Column | str, extract_pages: Callable[[bytes], list[str | None]]) -> Column:
    """Page texts of each file's bytes, NULL for a file that the extractor cannot read."""
    return read_content(content, extract_pages)["pages"]


def read_error(files: DataFrame) -> Column:
    """Why a file has no pages: the extractor's error if the listing holds it in a column ``error``."""
    missing = F.lit("the extractor returned no pages")
    return F.coalesce(F.nullif("error", F.lit("")), missing) if "error" in files.columns else missing


def pypdf_pages(data: bytes) -> list[str | None]:
    """Page texts of a PDF with the optional ``pypdf`` package."""
    import io

    from pypdf import PdfReader

    return [page.extract_text() for page in PdfReader(io.BytesIO(data)).pages]


class Extracted(NamedTuple):
    documents: DataFrame
    unreadable: DataFrame


def join_pages(pages: Column | str) -> Column:
    """Pages joined by one line break, a NULL page counting as empty text."""
    p = F.col(pages) if isinstance(pages, str) else pages
    return F.array_join(F.transform(p, lambda x: F.coalesce(x, F.lit(""))), "\n")


def extract_text(listed: DataFrame) -> Extracted:
    """One ``(source, text)`` per readable file; unreadable files (NULL pages) go to a side output with their error."""
    docs = listed.filter(F.col("pages").isNotNull()).select("source", join_pages("pages").alias("text"))
    bad = listed.filter(F.col("pages").isNull()).select("path", read_error(listed).alias("error"))
    return Extracted(docs, bad)


def assemble_documents(
    documents: DataFrame,
    fallback_text: str | None = FALLBACK_TEXT,
    fallback_source: str = FALLBACK_SOURCE,
) -> DataFrame:
    """Strip texts and drop blank documents.

    With a ``fallback_text``, one fallback document is supplied only when no
    document remains. The test for emptiness is an uncorrelated ``EXISTS``
    subquery, evaluated once and lazily with the rest of the plan.
    """
    stripped = documents.select("source", strip_whitespace("text").alias("text"))
    kept = stripped.filter(F.length("text") > 0)
    if fallback_text is None:
        return kept
    spark = documents.sparkSession
    fallback = spark.createDataFrame([(fallback_source, fallback_text)], "source STRING, text STRING")
    return kept.unionByName(fallback.where(~kept.exists()))


class Ingested(NamedTuple):
    listed: DataFrame
    readable: DataFrame
    unreadable: DataFrame
    documents: DataFrame
    chunks: DataFrame


def prepare_documents(
    files: DataFrame,
    folder: str = DEFAULT_FOLDER,
    size: int = DEFAULT_SIZE,
    overlap: int = DEFAULT_OVERLAP,
    fallback_text: str | None = FALLBACK_TEXT,
) -> Ingested:
    """List, extract, strip and chunk landed files; every stage stays a lazy DataFrame."""
    listed = list_document_files(files, folder)
    extracted = extract_text(listed)
    documents = assemble_documents(extracted.documents, fallback_text)
    chunks = chunk_documents(documents, size, overlap)
    return Ingested(listed, extracted.documents, extracted.unreadable, documents, chunks)


def ingest_report(files: DataFrame, folder: str = DEFAULT_FOLDER, size: int = DEFAULT_SIZE, overlap: int = DEFAULT_OVERLAP) -> DataFrame:
    """What became of each landed file: ``path, outcome, page_count, blank_pages, chunk_count, error``.

    The outcome is ``skipped`` (not a document of the folder), ``unreadable``
    (see ``error``), ``no_text`` or ``loaded``. Only the chunks' number per file
    is joined to the files, not their texts.
    """
    text = strip_whitespace(join_pages("pages"))
    outcome = (
        F.when(~in_folder("path", folder), "skipped").when(F.col("pages").isNull(), "unreadable")
        .when(F.length(text) == 0, "no_text").otherwise("loaded")
    )
    judged = files.withColumn("outcome", outcome)
    loaded = judged.filter("outcome = 'loaded'").select(F.col("path").alias("source"), text.alias("text"))
    chunks = chunk_documents(loaded, size, overlap).groupBy(F.col("source").alias("path")).agg(F.count(F.lit(1)).alias("chunks"))
    read = F.col("outcome").isin("no_text", "loaded")
    blank = F.filter("pages", lambda page: F.length(strip_whitespace(F.coalesce(page, F.lit("")))) == 0)
    facts = judged.select(
        "path", "outcome",
        F.when(read, F.size("pages")).cast("bigint").alias("page_count"),
        F.when(read, F.size(blank)).cast("bigint").alias("blank_pages"),
        F.when(F.col("outcome") == "unreadable", read_error(files)).alias("error"),
    )
    return facts.join(chunks, "path", "left").select("path", "outcome", "page_count", "blank_pages", F.coalesce("chunks", F.lit(0)).alias("chunk_count"), "error")
