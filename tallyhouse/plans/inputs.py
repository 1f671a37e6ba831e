"""Shared helpers for reading plan inputs from a dataset."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tallyhouse.functions.dates import Period
from tallyhouse.ledger.books import LedgerViews
from tallyhouse.sources.archive import ExtractArchive
from tallyhouse.sources.dataset import read_table, read_tables
from tallyhouse.sources.extracts import ValidatedLines, ExtractSpec
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.tables import ACCOUNTS, EXTRACT_LINES, POSTINGS, RATES, SNAPSHOT, Table


def open_books(spark: SparkSession, data_dir: str, period: Period) -> LedgerViews:
    """Return a period's marts as lazy DataFrames over the dataset's detail tables."""
    return LedgerViews(
        *read_tables(spark, data_dir, POSTINGS, SNAPSHOT, ACCOUNTS, RATES), period
    )


def open_delivery_archive(
    spark: SparkSession, data_dir: str, *extracts: ExtractSpec
) -> ExtractArchive:
    """Open the dataset's archived delivery for the given extracts."""
    return ExtractArchive(read_table(spark, data_dir, EXTRACT_LINES), extracts)


def read_checked_lines(
    spark: SparkSession, data_dir: str, extract: ExtractSpec
) -> ValidatedLines:
    """Read one archived extract, cast it to its schema and validate its lines."""
    return open_delivery_archive(spark, data_dir, extract).checked(extract)


def unpack_delivery(
    warehouse: Warehouse, *extracts: ExtractSpec, archive: Table = EXTRACT_LINES
) -> str:
    """Unpack archived files into the warehouse's inbox for that archive and return its path."""
    inbox_dir = f"{warehouse.root}/inbox/{archive.name}"
    ExtractArchive(warehouse.read(archive), extracts).unpack(inbox_dir)
    return inbox_dir
