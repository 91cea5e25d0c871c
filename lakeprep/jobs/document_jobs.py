"""Document ingestion jobs over landed files (``pdf_files``: path, times, size, page texts).

The table holds what a PDF page extractor returns for each landed file, so the
jobs start from page texts; ``lakeprep.operators.documents`` also reads raw
PDF bytes with ``binaryFile`` and an extractor for the same steps.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib import import_module
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.functions.text import strip_whitespace
from lakeprep.jobs.common import sql_whitespace_chars, table, warehouse
from lakeprep.operators import chunks as chunk_ops
from lakeprep.operators import documents as doc_ops
from lakeprep.operators import quality
from lakeprep.operators.chunking import chunk_documents as chunk_texts
from lakeprep.plans.datasets import materialize
from lakeprep.sinks.changes import BUCKET, bucket_of
from lakeprep.sinks.warehouse import Warehouse

FILES = "pdf_files"
CHUNK_TABLE = "pdf_chunks"
UNREADABLE_TABLE = "unreadable_pdf_files"
PAGES_TABLE = "extracted_pdf_pages"
FOLDER = doc_ops.DEFAULT_FOLDER
STAGES = ("files", "listed", "readable", "documents", "chunks")


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, FILES)


def scan_document_files(spark: SparkSession, data_dir: str, folder: str = FOLDER) -> DataFrame:
    """PDF files lying directly in the ingestion folder, each with its file name as source."""
    listed = doc_ops.list_document_files(_files(spark, data_dir), folder)
    return listed.select("path", "source", "modified_at", "length")


# Files directly in the folder whose name ends in '.pdf' (case-sensitive).
LISTED_FILES_SQL = """
SELECT * FROM pdf_files
WHERE starts_with(path, '/lake/raw/pdfs/')
  AND position('/' IN substring(path, length('/lake/raw/pdfs/') + 1)) = 0
  AND ends_with(path, '.pdf') AND length(path) > length('/lake/raw/pdfs/')
"""

SCAN_DOCUMENT_FILES_SQL = f"""
SELECT path, regexp_extract(path, '[^/]*$') AS source, modified_at, length FROM ({LISTED_FILES_SQL})
"""


def extract_pdf_text(spark: SparkSession, data_dir: str, folder: str = FOLDER) -> DataFrame:
    """One document text per readable listed file: its pages joined by line breaks.

    The paths of unreadable files are published as ``unreadable_pdf_files``.
    """
    extracted = doc_ops.extract_text(doc_ops.list_document_files(_files(spark, data_dir), folder))
    materialize(warehouse(spark, "extract_pdf_text"), extracted.unreadable, UNREADABLE_TABLE, flow="extract_pdf_text")
    return extracted.documents


EXTRACT_PDF_TEXT_SQL = f"""
SELECT regexp_extract(path, '[^/]*$') AS source,
       array_to_string(list_transform(pages, lambda p: coalesce(p, '')), chr(10)) AS text
FROM ({LISTED_FILES_SQL}) WHERE pages IS NOT NULL
"""


def assemble_documents(spark: SparkSession, data_dir: str, folder: str = FOLDER) -> DataFrame:
    """Stripped, non-blank documents; one fallback document only if none remains."""
    listed = doc_ops.list_document_files(_files(spark, data_dir), folder)
    return doc_ops.assemble_documents(doc_ops.extract_text(listed).documents)


ASSEMBLE_DOCUMENTS_SQL = f"""
WITH docs AS (
  SELECT source, trim(text, {sql_whitespace_chars()}) AS text FROM ({EXTRACT_PDF_TEXT_SQL})
)
SELECT source, text FROM docs WHERE length(text) > 0
"""


def chunk_documents(spark: SparkSession, data_dir: str, folder: str = FOLDER) -> DataFrame:
    """Overlapping chunks of at most 500 characters of every document, numbered per document."""
    return doc_ops.prepare_documents(_files(spark, data_dir), folder).chunks


class Ingestion(NamedTuple):
    chunks: DataFrame
    unreadable: DataFrame
    stages: doc_ops.Ingested


def ingest_documents(
    wh: Warehouse,
    files: DataFrame,
    folder: str = FOLDER,
    size: int = 500,
    overlap: int = 80,
    chunk_table: str = CHUNK_TABLE,
    unreadable_table: str = UNREADABLE_TABLE,
) -> Ingestion:
    """List, extract, strip and chunk landed files, then publish the chunks (replacing them).

    Unreadable files are published as a side table instead of stopping the job.
    """
    stages = doc_ops.prepare_documents(files, folder, size, overlap)
    materialize(wh, stages.chunks, chunk_table, flow="ingest_documents")
    materialize(wh, stages.unreadable, unreadable_table, flow="ingest_documents")
    return Ingestion(wh.table(chunk_table), wh.table(unreadable_table), stages)


def sync_documents(
    wh: Warehouse,
    files: DataFrame,
    run: int,
    name: str = "synced_pdf_chunks",
    unreadable_table: str = UNREADABLE_TABLE,
    folder: str = FOLDER,
    buckets: int = 16,
) -> None:
    """Bring a chunk table in step with the files that lie in the folder now.

    Documents are compared by a hash of their stripped text. Only new and changed
    ones are chunked again, as loaded by ``run``; chunks of deleted files and
    of earlier texts go. Buckets of documents without a change keep their
    files. Unreadable files are listed in a side table.
    """
    extracted = doc_ops.extract_text(doc_ops.list_document_files(files, folder))
    materialize(wh, extracted.unreadable, unreadable_table, flow="sync_documents")
    known = ["source", "text_hash"]
    documents = doc_ops.assemble_documents(extracted.documents, fallback_text=None).withColumn("text_hash", F.sha2("text", 256))

    def chunked(rows: DataFrame) -> DataFrame:
        chunks = chunk_texts(rows.select("source", "text")).join(rows.select(*known), "source")
        return chunks.withColumns({"loaded_run": F.lit(run), BUCKET: bucket_of("source", buckets=buckets)})

    if not wh.exists(name):
        wh.append(chunked(documents), name, partition_by=(BUCKET,), flow="sync_documents")
        return
    loaded = wh.table(name).select(*known).distinct()
    changed = documents.join(loaded, known, "left_anti")
    differing = changed.select("source").union(loaded.join(documents, known, "left_anti").select("source"))
    touched = [tuple(r) for r in differing.select(bucket_of("source", buckets=buckets).alias(BUCKET)).distinct().collect()]
    if touched:
        kept = wh.table(name).filter(F.col(BUCKET).isin([b for b, in touched])).join(documents.select(*known), known, "left_semi")
        wh.replace_partitions(kept.unionByName(chunked(changed)), name, touched, flow="sync_documents", operation="sync")


def ingest_pdf_folder(
    wh: Warehouse,
    folder: str,
    extract_pages: Callable[[bytes], list[str | None]] = doc_ops.pypdf_pages,
    size: int = 500,
    overlap: int = 80,
) -> Ingestion:
    """Ingest the ``*.pdf`` files lying directly in ``folder`` from their bytes.

    Files are listed and read by Spark's ``binaryFile`` source, pages are
    extracted on the executors by ``extract_pages`` (a file it cannot read goes
    to the unreadable side table with its error) and stored as table
    ``extracted_pdf_pages``, so that each file is read once. The rest is the
    same as for a table of extracted pages.
    """
    spark = wh.spark
    if extract_pages is doc_ops.pypdf_pages:
        import_module("pypdf")  # a missing library is an error of the job, not of the files
    listed = doc_ops.scan_document_files(spark, folder)
    read = listed.select("path", "modified_at", "length", doc_ops.read_content("content", extract_pages).alias("read"))
    files = wh.table(wh.overwrite(read.select("path", "modified_at", "length", "read.*"), PAGES_TABLE))
    return ingest_documents(wh, files, folder=_as_listed_prefix(listed, folder), size=size, overlap=overlap)


def _as_listed_prefix(listed: DataFrame, folder: str) -> str:
    """The folder as Spark spells it in listed paths (with its scheme), ending in '/'."""
    first = listed.select("path").first()
    if first is None:
        return folder
    return first["path"].rsplit("/", 1)[0] + "/"


def ingest_pdf_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole ingestion of the landing folder into table ``pdf_chunks``, read back by name."""
    wh = warehouse(spark, "ingest_pdf_documents")
    return ingest_documents(wh, _files(spark, data_dir)).chunks


def ingest_reconcile_counts(spark: SparkSession, data_dir: str, folder: str = FOLDER) -> DataFrame:
    """Row counts of each ingestion stage, from landed files to chunks."""
    files = _files(spark, data_dir)
    listed = doc_ops.in_folder("path", folder)
    readable = listed & F.col("pages").isNotNull()
    document = readable & (F.length(strip_whitespace(doc_ops.join_pages("pages"))) > 0)
    before_chunking = quality.stage_counts_one_pass(
        files, [("files", None), ("listed", listed), ("readable", readable), ("documents", document)]
    )
    # With no document left, assembly supplies its one fallback document.
    before_chunking = before_chunking.withColumn(
        "row_count",
        F.when((F.col("stage") == "documents") & (F.col("row_count") == 0), F.lit(1).cast("bigint"))
        .otherwise(F.col("row_count")),
    )
    chunks = doc_ops.prepare_documents(files, folder).chunks
    return quality.stage_counts(spark, [("chunks", chunks)]).unionByName(before_chunking).orderBy(
        F.array_position(F.array(*(F.lit(s) for s in STAGES)), F.col("stage"))
    )


def ingested_chunks_per_source(spark: SparkSession, data_dir: str, folder: str = FOLDER) -> DataFrame:
    """Chunks per ingested document with their total and longest length."""
    chunks = chunk_documents(spark, data_dir, folder)
    length = F.length("text")
    return chunks.groupBy("source").agg(
        F.count(F.lit(1)).alias("chunk_count"),
        F.sum(length).cast("bigint").alias("total_chars"),
        F.max(length).cast("int").alias("max_length"),
    )


def ingested_keyword_search(spark: SparkSession, data_dir: str, keyword: str = "spark") -> DataFrame:
    """Freshly ingested chunks of 20 or more characters that mention ``keyword``, ignoring case."""
    chunks = chunk_documents(spark, data_dir)
    return chunk_ops.keyword_search(chunk_ops.rag_ready_chunks(chunks), keyword)


def document_ingest_report(spark: SparkSession, data_dir: str, folder: str = FOLDER) -> DataFrame:
    """What became of every landed file, with its pages, chunks and, if it could not be read, the reason."""
    return doc_ops.ingest_report(_files(spark, data_dir), folder)
