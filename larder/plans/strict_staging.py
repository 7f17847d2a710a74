"""Staging with real checks: unique keys, existing parents and valid dates, by a control file.

Each extract is landed as a text snapshot and validated as read back from it.
Tables are staged parents first, and a reference counts only if its parent was
accepted in the same run.  So whatever is staged has a staged parent.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from larder.operators.quality import REASON, tag_rows
from larder.session import run_folder
from larder.sinks.csv_files import write_csv
from larder.sources.config import rules_from_file
from larder.sources.snapshots import read_snapshots
from larder.sources.tables import read_table

RULES_FILE = str(Path(__file__).with_name("strict_rules.csv"))


def staging_order(rules: list[dict]) -> list[str]:
    """The tables of a control file, each after those it refers to."""
    waiting = {table: {r["parent_table"] for r in rules if r["table_name"] == table and r["parent_table"]}
               for table in dict.fromkeys(r["table_name"] for r in rules)}
    order = []
    while waiting:
        ready = [table for table, parents in waiting.items() if not parents - set(order)]
        if not ready:
            raise ValueError(f"tables that refer to each other: {', '.join(waiting)}")
        order += ready
        waiting = {table: parents for table, parents in waiting.items() if table not in ready}
    return order


def strict_reasons(rows: DataFrame, rules: list[dict], parents: dict[str, DataFrame]) -> DataFrame:
    """``rows`` with the reason of the last rule that each fails, or NULL.

    Of the rows that fail nothing else, the last landed one of each unique key stays.
    """
    simple: dict[str, list[str]] = {}
    for rule in rules:
        simple.setdefault(rule["rule_kind"], []).append(rule["column_name"])
    references = [rule for rule in rules if rule["rule_kind"] == "REFERENCE"]
    unique = simple.pop("UNIQUE", [])
    tagged = tag_rows(rows, simple)
    for rule in references:
        column = rule["column_name"]
        known = parents[rule["parent_table"]].select(F.col(column).alias("_parent")).distinct()
        tagged = tagged.join(known, F.col(column) == F.col("_parent"), "left")
        missing = F.col(column).isNotNull() & F.col("_parent").isNull()
        tagged = tagged.withColumn(REASON, F.when(missing, f"FK {column} not found").otherwise(F.col(REASON))).drop("_parent")
    for column in unique:
        sound = F.col(REASON).isNull()
        place = F.row_number().over(Window.partitionBy(column).orderBy(F.desc("data_date")))
        kept = tagged.where(sound).withColumn(REASON, F.when(place > 1, f"PK {column} repeated"))
        tagged = tagged.where(~sound).unionByName(kept)
    return tagged


def strict_staging(spark: SparkSession, folder: str, root: str, rules_file: str = RULES_FILE,
                   landed_at: dt.datetime = dt.datetime(2025, 4, 1)) -> DataFrame:
    """Land, validate and stage the tables of the control file below ``root``; rows by table and outcome.

    ``staged/<TABLE>/accepted=true`` holds the accepted rows, ``accepted=false`` the others with their reason.
    """
    rules, accepted, counts = rules_from_file(rules_file), {}, None
    for table in staging_order(rules):
        extract = read_table(spark, folder, table.lower())
        write_csv(extract, f"{root}/raw/{table}_{landed_at:%Y%m%d%H%M%S}.csv")
        landed = read_snapshots(spark, f"{root}/raw", table, extract.schema)
        path = f"{root}/staged/{table}"
        checked = strict_reasons(landed, [r for r in rules if r["table_name"] == table], accepted).withColumn(
            "accepted", F.col(REASON).isNull())
        checked.write.partitionBy("accepted").parquet(path)
        staged = spark.read.schema(checked.schema).parquet(path)
        accepted[table] = staged.where("accepted")
        outcomes = staged.groupBy(F.lit(table).alias("table_name"), F.coalesce(REASON, F.lit("accepted")).alias("outcome")).agg(
            F.count("*").alias("row_count"))
        counts = outcomes if counts is None else counts.unionByName(outcomes)
    return counts


def strict_staging_run(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the five extracts; how many rows of each table were accepted, or rejected for each reason."""
    return strict_staging(spark, folder, run_folder(spark, "strict_staging_run"))


_SOUND_SQL = """
WITH h AS (SELECT *, CASE WHEN NOT coalesce(regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                       AND try_strptime(order_date, '%Y-%m-%d') IS NOT NULL, false)
                          THEN 'DATE ORDER_DATE invalid/NULL' WHEN nullif(retailer_name, '') IS NULL THEN 'RETAILER_NAME is NULL'
                          WHEN order_number IS NULL THEN 'PK ORDER_NUMBER is NULL' END AS r FROM order_header),
p AS (SELECT *, CASE WHEN introduction_date IS NULL THEN 'DATE INTRODUCTION_DATE invalid/NULL'
                     WHEN product_number IS NULL THEN 'PK PRODUCT_NUMBER is NULL' END AS r FROM product),
d AS (SELECT *, CASE
        WHEN order_number IS NOT NULL AND order_number NOT IN (SELECT order_number FROM h WHERE r IS NULL)
        THEN 'FK ORDER_NUMBER not found'
        WHEN NOT coalesce(unit_sale_price > 0, false) THEN 'UNIT_SALE_PRICE is NULL/<=0'
        WHEN NOT coalesce(unit_price > 0, false) THEN 'UNIT_PRICE is NULL/<=0'
        WHEN NOT coalesce(unit_cost > 0, false) THEN 'UNIT_COST is NULL/<=0'
        WHEN NOT coalesce(quantity > 0, false) THEN 'QUANTITY is NULL/<=0'
        WHEN order_number IS NULL THEN 'FK ORDER_NUMBER is NULL'
        WHEN order_detail_code IS NULL THEN 'PK ORDER_DETAIL_CODE is NULL' END AS r FROM order_details),
b AS (SELECT *, CASE
        WHEN order_detail_code IS NOT NULL AND order_detail_code NOT IN (SELECT order_detail_code FROM d WHERE r IS NULL)
        THEN 'FK ORDER_DETAIL_CODE not found'
        WHEN order_detail_code IS NULL THEN 'FK ORDER_DETAIL_CODE is NULL'
        WHEN return_code IS NULL THEN 'PK RETURN_CODE is NULL' END AS r FROM returned_item),
i AS (SELECT *, CASE
        WHEN product_number IS NOT NULL AND product_number NOT IN (SELECT product_number FROM p WHERE r IS NULL)
        THEN 'FK PRODUCT_NUMBER not found'
        WHEN inventory_year IS NULL THEN 'INVENTORY_YEAR is NULL'
        WHEN product_number IS NULL THEN 'FK PRODUCT_NUMBER is NULL' END AS r FROM inventory_levels)
"""


def _counts_sql(source: str, table: str, key: str | None) -> str:
    if key is None:
        outcome = "coalesce(r, 'accepted')"
    else:
        place = f"row_number() OVER (PARTITION BY r IS NULL, {key} ORDER BY data_date DESC)"
        outcome = f"CASE WHEN r IS NOT NULL THEN r WHEN {place} = 1 THEN 'accepted' ELSE 'PK {key.upper()} repeated' END"
    return (f"SELECT '{table}' AS table_name, outcome, count(*) AS row_count FROM (SELECT {outcome} AS outcome FROM {source}) "
            "GROUP BY 1, 2")


STRICT_STAGING_SQL = _SOUND_SQL + "\nUNION ALL\n".join(_counts_sql(*table) for table in (
    ("h", "ORDER_HEADER", "order_number"), ("p", "PRODUCT", "product_number"), ("d", "ORDER_DETAILS", "order_detail_code"),
    ("b", "RETURNED_ITEM", "return_code"), ("i", "INVENTORY_LEVELS", None)))
