"""Readers for the standard input tables, each stored as ``<name>.parquet`` in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgermill.sources.extract import ExtractLayout, parse_extract
from ledgermill.sources.landing import find_archives
from ledgermill.sources.mapping import CodeMapping, read_mapping


def path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table without transforming it."""
    return spark.read.parquet(path(data_dir, name))


def staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the filings staged by previous runs, each with a ``filing_id`` and a ``delivered_at`` timestamp."""
    return read(spark, data_dir, "staged_filings")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the standalone XML filings: ``document_id``, ``member_name``, ``delivered_at`` and ``xml_text``."""
    return read(spark, data_dir, "filing_documents")


def read_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the packed landing table, which has one row per file."""
    return read(spark, data_dir, "delivery_files")


def read_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivery archives from the landing table."""
    return find_archives(spark, "/", packed=read_landing(spark, data_dir))


def mapping(spark: SparkSession, data_dir: str) -> CodeMapping:
    """Read and validate the code mapping."""
    return read_mapping(spark, path(data_dir, "code_mapping"))


def read_extract_layout(spark: SparkSession, data_dir: str) -> ExtractLayout:
    """Read and validate the extract header."""
    return ExtractLayout.from_table(read(spark, data_dir, "extract_header"))


def extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the extract lines and parse them into typed columns."""
    return parse_extract(
        read(spark, data_dir, "extract_lines"), read_extract_layout(spark, data_dir)
    )


def read_both_sources(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the staged filings and the parsed extract."""
    return staging(spark, data_dir), extract(spark, data_dir)
