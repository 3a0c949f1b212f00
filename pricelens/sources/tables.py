"""Reading the landed tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("mrf_files", "ref_elements", "item_elements", "ref_fetches", "npi_registry")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table, stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
