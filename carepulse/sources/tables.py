"""Readers for the input tables.

Every reader selects its columns explicitly so that Parquet scans read only
what the plan needs (column pruning) and so that later filters reach the scan
as pushed predicates.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from carepulse.schema import CORRECTION_COLUMNS, FEED_COLUMNS, RAW_COLUMNS, SUMMARY_COLUMNS


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir`` (one Parquet dataset per table)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, columns=None) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def read_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw versioned encounter rows (``encounters``)."""
    return read_table(spark, data_dir, "encounters", RAW_COLUMNS)


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed extract lines as raw text (``encounter_feed``)."""
    return read_table(spark, data_dir, "encounter_feed", FEED_COLUMNS)


def read_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late correction batches (``encounter_corrections``)."""
    return read_table(spark, data_dir, "encounter_corrections", CORRECTION_COLUMNS)


def read_visit_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precomputed monthly summary rows (``visit_summaries``)."""
    return read_table(spark, data_dir, "visit_summaries", SUMMARY_COLUMNS)
