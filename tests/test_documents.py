"""Document ingestion: listing, page joins, stripping, fallback, binary files, publishing."""

import os

from pyspark.sql import functions as F

from lakeprep.jobs.document_jobs import ingest_documents
from lakeprep.operators import documents as docs
from lakeprep.session import local_path
from lakeprep.sinks.warehouse import Warehouse

FILES_SCHEMA = "path STRING, modified_at TIMESTAMP, length BIGINT, pages ARRAY<STRING>"


def files_df(spark, rows):
    return spark.createDataFrame([(p, None, 1, pages) for p, pages in rows], FILES_SCHEMA)


def test_listing_is_flat_and_case_sensitive(spark):
    paths = [
        "/lake/raw/pdfs/a b é.pdf", "/lake/raw/pdfs/B.PDF", "/lake/raw/pdfs/c.pdf.tmp",
        "/lake/raw/pdfs/archive/d.pdf", "/lake/raw/scans/e.pdf", "/lake/raw/pdfs/f.txt", "/lake/raw/pdfs/.pdf",
    ]
    listed = docs.list_document_files(files_df(spark, [(p, ["x"]) for p in paths]))
    assert sorted((r.path, r.source) for r in listed.collect()) == [
        ("/lake/raw/pdfs/.pdf", ".pdf"), ("/lake/raw/pdfs/a b é.pdf", "a b é.pdf")
    ]


def test_pages_join_and_unreadable_side_output(spark):
    rows = [("/lake/raw/pdfs/a.pdf", ["a", None, "b"]), ("/lake/raw/pdfs/b.pdf", [None]),
            ("/lake/raw/pdfs/c.pdf", []), ("/lake/raw/pdfs/d.pdf", None)]
    out = docs.extract_text(docs.list_document_files(files_df(spark, rows)))
    assert sorted(tuple(r) for r in out.documents.collect()) == [("a.pdf", "a\n\nb"), ("b.pdf", ""), ("c.pdf", "")]
    assert [r.path for r in out.unreadable.collect()] == ["/lake/raw/pdfs/d.pdf"]


def test_assemble_strips_and_falls_back_only_when_empty(spark):
    d = spark.createDataFrame([("a", "　 text \n"), ("b", " \t ")], "source STRING, text STRING")
    assert [tuple(r) for r in docs.assemble_documents(d).collect()] == [("a", "text")]
    blank = d.filter(F.col("source") == "b")
    assert [r.source for r in docs.assemble_documents(blank).collect()] == ["sample.txt"]
    assert docs.assemble_documents(blank, fallback_text=None).count() == 0


def test_binary_files_with_an_extractor(spark, scratch):
    folder = local_path(scratch) + "/pdfs"
    os.makedirs(folder + "/archive")
    for name, body in [("one.pdf", b"page one\x0cpage two"), ("bad.pdf", b"\xff broken"),
                       ("skip.PDF", b"x"), ("archive/old.pdf", b"y")]:
        with open(f"{folder}/{name}", "wb") as fh:
            fh.write(body)

    def pages(data):  # stand-in extractor for the test: pages split at form feeds
        return data.decode("utf-8").split("\x0c")

    listed = docs.scan_document_files(spark, folder)
    with_pages = listed.withColumn("pages", docs.pages_from_content("content", pages)).drop("content")
    out = docs.extract_text(with_pages)
    assert [tuple(r) for r in out.documents.collect()] == [("one.pdf", "page one\npage two")]
    assert [os.path.basename(r.path) for r in out.unreadable.collect()] == ["bad.pdf"]


def test_ingestion_rerun_replaces_the_table(spark, scratch):
    wh = Warehouse(spark, scratch, schema="doc_test", new=True)
    files = files_df(spark, [("/lake/raw/pdfs/a.pdf", ["x" * 1000]), ("/lake/raw/pdfs/z.pdf", None)])
    for _ in range(2):
        result = ingest_documents(wh, files)
    assert sorted((r.chunk_id, r.source, len(r.text)) for r in result.chunks.collect()) == [
        (0, "a.pdf", 500), (1, "a.pdf", 500), (2, "a.pdf", 160)
    ]
    assert [r.path for r in result.unreadable.collect()] == ["/lake/raw/pdfs/z.pdf"]


def test_folder_of_pdf_files_is_ingested_from_bytes(spark, scratch):
    from lakeprep.jobs.document_jobs import ingest_pdf_folder

    folder = local_path(scratch) + "/landing"
    os.makedirs(folder + "/archive")
    pages_of = {"a.pdf": "x" * 1000, "b.pdf": "short one\x0csecond page", "c.pdf": "\x00", "d.txt": "no"}
    for name, body in pages_of.items():
        with open(f"{folder}/{name}", "w", encoding="utf-8") as fh:
            fh.write(body)

    def pages(data):  # stand-in extractor for the test; a NUL byte plays an unreadable file
        if b"\x00" in data:
            raise ValueError("unreadable")
        return data.decode("utf-8").split("\x0c")

    wh = Warehouse(spark, scratch + "/wh", schema="doc_test", new=True)
    result = ingest_pdf_folder(wh, folder, pages)
    got = sorted((r.chunk_id, r.source, r.text[:9]) for r in result.chunks.collect())
    assert got == [(0, "a.pdf", "x" * 9), (0, "b.pdf", "short one"), (1, "a.pdf", "x" * 9), (2, "a.pdf", "x" * 9)]
    assert [(os.path.basename(r.path), r.error) for r in result.unreadable.collect()] == [("c.pdf", "ValueError: unreadable")]


def test_folder_without_pdfs_gives_the_fallback_document(spark, scratch):
    from lakeprep.jobs.document_jobs import ingest_pdf_folder

    folder = local_path(scratch) + "/empty"
    os.makedirs(folder)
    with open(f"{folder}/notes.txt", "w", encoding="utf-8") as fh:
        fh.write("not a pdf")
    wh = Warehouse(spark, scratch + "/wh", schema="doc_test", new=True)
    result = ingest_pdf_folder(wh, folder, lambda data: [data.decode()])
    assert [(r.chunk_id, r.source) for r in result.chunks.collect()] == [(0, "sample.txt")]
    assert result.unreadable.count() == 0


def test_report_accounts_for_every_landed_file(spark):
    files = spark.createDataFrame([
        ("/lake/raw/pdfs/a.pdf", ["x" * 1000, None, " 　"], None),
        ("/lake/raw/pdfs/blank.pdf", ["\n", ""], None),
        ("/lake/raw/pdfs/none.pdf", [], None),
        ("/lake/raw/pdfs/broken.pdf", None, "PdfReadError: no trailer"),
        ("/lake/raw/pdfs/silent.pdf", None, ""),
        ("/lake/raw/pdfs/archive/a.pdf", None, "not asked for"),
    ], "path STRING, pages ARRAY<STRING>, error STRING")
    assert {r.path.removeprefix("/lake/raw/pdfs/"): tuple(r)[1:] for r in docs.ingest_report(files).collect()} == {
        "a.pdf": ("loaded", 3, 2, 3, None),
        "blank.pdf": ("no_text", 2, 2, 0, None),
        "none.pdf": ("no_text", 0, 0, 0, None),
        "broken.pdf": ("unreadable", None, None, 0, "PdfReadError: no trailer"),
        "silent.pdf": ("unreadable", None, None, 0, "the extractor returned no pages"),
        "archive/a.pdf": ("skipped", None, None, 0, None),
    }


def test_report_agrees_with_the_chunks_of_all_files(spark, data_root):
    from lakeprep.jobs import document_jobs

    for size in ("sf0.001", "odd"):
        report = document_jobs.document_ingest_report(spark, f"{data_root}/{size}").collect()
        chunks = {r.source: r["count"] for r in document_jobs.chunk_documents(spark, f"{data_root}/{size}").groupBy("source").count().collect()}
        assert {r.path.rsplit("/", 1)[1]: r.chunk_count for r in report if r.outcome == "loaded"} == chunks
        assert all(bool(r.error) == (r.outcome == "unreadable") for r in report)
        assert len(report) == spark.read.parquet(f"{data_root}/{size}/pdf_files.parquet").count()
