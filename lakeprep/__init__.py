"""lakeprep: lakehouse ETL and document preparation on Spark.

Materialized views, batch and streaming flows into catalog tables, document
ingestion into clean, keyed, searchable text chunks, nested-JSON flattening,
catalog functions and data-quality checks, all as DataFrame, SQL and
Structured Streaming jobs.
"""

__version__ = "0.1.0"
