"""Named queries that inspect landed files without loading them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from settlebook.sources import archives
from settlebook.sources.landing import read_landed_archives, read_landed_workbooks


def scan_zipped_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the required CSV files from each archive and flag corrupt or incomplete archives."""
    return archives.scan_zipped_reports(read_landed_archives(spark, folder))


def audit_report_headers(spark: SparkSession, folder: str) -> DataFrame:
    """List the header layouts of the marketplace's reports and any missing required columns."""
    return archives.audit_report_headers(read_landed_archives(spark, folder))
