"""Reading stored tables by catalog name, by folder, or from a data folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """A registered table by its one-, two- or three-part name."""
    return spark.table(name)


def scan_path(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """A table's files read directly by folder and format, without the catalog.

    Partition folders (``col=value``) become columns with their values.
    """
    return spark.read.format(fmt).options(**options).load(path)


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a data folder that holds one ``<name>.parquet`` per table."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
