"""Readers and writers for Parquet inputs, workbooks, zipped reports, snapshots and the wide report."""
