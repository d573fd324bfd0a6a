"""Vendor mapping audits over a folder of tables: headers, suggestions, gates and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitegrid.operators import mapping
from sitegrid.tables import tables


def normalize_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Stage A and stage B forms of every vendor header."""
    return mapping.normalize_headers(tables(spark, folder).vendor_files)


def suggest_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Suggested header per file and catalogue field, with contested flags."""
    t = tables(spark, folder)
    return mapping.suggest_mapping(t.vendor_files, t.field_aliases)


def check_required_fields(spark: SparkSession, folder: str, auto: tuple[str, ...] = ()) -> DataFrame:
    """Required fields each file leaves unmapped; any row blocks cleaning of that file."""
    t = tables(spark, folder)
    return mapping.check_required_fields(t.vendor_files, t.field_aliases, auto)


def column_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: present, missing and extra columns against the profile stage's needs."""
    return mapping.column_coverage(tables(spark, folder).vendor_files)


def mapping_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    """Fields whose confirmed mapping differs from the suggested header."""
    t = tables(spark, folder)
    return mapping.mapping_disagreements(t.vendor_files, t.field_aliases)


def reuploaded_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Sheets a vendor uploaded more than once, and the upload whose output is kept."""
    return mapping.reuploaded_sheets(tables(spark, folder).vendor_files)
