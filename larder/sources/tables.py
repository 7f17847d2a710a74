"""Reading the landed source tables.

Each source entity is one Parquet table named after the entity, stored in a
folder the caller passes.  Reads are lazy, so Catalyst prunes columns and
pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Source entities delivered by database extract.
EXTRACT_TABLES = ("order_header", "order_details", "product", "returned_item", "inventory_levels")
# Source entities delivered as files.
FILE_TABLES = ("retailer", "warehouse", "product_name_lookup", "country", "order_method", "return_reason")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One source table, ``<folder>/<name>.parquet``: a file, or a folder of files at any depth."""
    return spark.read.option("recursiveFileLookup", "true").parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, folder: str, names) -> dict[str, DataFrame]:
    return {name: read_table(spark, folder, name) for name in names}
