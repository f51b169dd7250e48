"""Readers for the Parquet tables of a data folder (one ``<name>.parquet`` per table)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = ("spaces", "entities", "usage_events", "usage_responses", "usage_history", "ingest_requests")


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table lazily; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(base_dir, name))


def usage_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "usage_events")


def usage_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "usage_responses")


def usage_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "usage_history")


def spaces(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "spaces")


def entities(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "entities")


def ingest_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "ingest_requests")
