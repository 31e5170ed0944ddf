"""Scans of the landed raw files.

Each raw table is one Parquet file or folder named `<table>.parquet` under a
source directory. Reads always apply the declared schema, so a file that
drifts in type fails loudly instead of silently changing mart results, and
Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from .schemas import RAW_TABLES


def raw_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan one raw table with its declared schema."""
    return spark.read.schema(RAW_TABLES[name]).parquet(raw_path(source_dir, name))


def raw_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw(spark, source_dir, "raw_orders")


def raw_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw(spark, source_dir, "raw_order_items")


def raw_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw(spark, source_dir, "raw_customers")


def raw_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw(spark, source_dir, "raw_products")
