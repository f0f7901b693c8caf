"""Readers for the landed Parquet tables (one file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SHOP_TABLES = ("shop_orders", "shop_products", "shop_providers", "shop_customers")
BANK_FEEDS = ("bank_clients", "bank_securities", "security_trades", "bank_transfers")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` landed under folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in names}
