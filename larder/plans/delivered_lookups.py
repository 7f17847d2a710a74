"""Lookup dimensions loaded straight from the delivered text files."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, functions as F

from larder.operators.dedupe import latest_per_key
from larder.plans.dimensions import DAY, TYPES
from larder.plans.loads import LOOKUP_LOADS, Run, Warehouse, run_scd1_load
from larder.session import run_folder
from larder.sinks.publish import read_current
from larder.sources.config import delimiters_from_file
from larder.sources.landing import fields_long, snapshot_ts_of
from larder.sources.tables import read_table

DELIMITER_FILE = str(Path(__file__).with_name("lookup_files.json"))

# Delivered entity: its dimension, the column that names a row there, and header names by dimension column.
ENTITIES = {
    "RETAILER": ("RETAILER", "RETAILER_NAME", {
        "RETAILER_SITE_CODE": "RETAILER_SITE_CODE", "RETAILER_NAME": "RETAILER_NAME",
        "RETAILER_CONTACT_CODE": "RETAILER_CONTACT_CODE"}),
    "WAREHOUSE": ("WAREHOUSE", "CITY", {
        "BRANCH_CODE": "BRANCH_CODE", "ADDRESS": "ADDRESS1", "CITY": "CITY", "POSTAL_CODE": "POSTAL_ZONE",
        "COUNTRY_CODE": "COUNTRY_CODE", "WAREHOUSE_BRANCH_CODE": "WAREHOUSE_BRANCH_CODE"}),
    "PRODUCT_NAME_LOOKUP": ("PRODUCT_NAME", "PRODUCT_NAME", {
        "PRODUCT_NUMBER": "PRODUCT_NUMBER", "PRODUCT_NAME": "PRODUCT_NAME", "PRODUCT_DESCRIPTION": "PRODUCT_DESCRIPTION"}),
}


def delivered_records(fields: DataFrame, columns: dict[str, str]) -> DataFrame:
    """One row per delivered record, with its dimension columns typed and ``landed``, when it came.

    Codes that are no whole numbers become NULL; text is kept as it is.
    """
    wide = fields.groupBy("file_id", "file_name", "record_number").pivot("column_name", list(columns.values())).agg(F.first("value"))

    def typed(target: str, source: str):
        if TYPES[target] == "string":
            return F.col(source).alias(target)
        code = F.trim(source)
        return F.when(code.rlike("^[+-]?[0-9]+$"), code.try_cast(TYPES[target])).alias(target)

    snapshot = snapshot_ts_of(F.col("file_name"))
    return wide.select(F.struct(snapshot.alias("snapshot"), "record_number", "file_id").alias("landed"),
                       F.to_date(snapshot).alias(DAY), *[typed(*pair) for pair in columns.items()])


def load_delivered_lookups(spark: SparkSession, wh: Warehouse, lines: DataFrame, delimiter_file: str = DELIMITER_FILE,
                           run: Run = Run()) -> None:
    """Load and publish the dimensions of all configured files; records without a usable key go to ``set_aside``."""
    delimiters = delimiters_from_file(delimiter_file)
    specs = {name: spec for name, spec, _ in LOOKUP_LOADS}
    for entity in delimiters:
        name, _, columns = ENTITIES[entity]
        spec = specs[name]
        records = delivered_records(fields_long(lines, {entity: delimiters[entity]}), columns)
        keyless = F.col(spec.business_key).isNull()
        records.where(keyless).write.mode("append").parquet(f"{wh.root}/set_aside/{entity}")
        events = latest_per_key(records.where(~keyless), [spec.business_key, DAY], "landed").drop("landed")
        run_scd1_load(spark, wh, spec, name, events, run=run)


def lookups_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of the three dimensions loaded from files, by entity."""
    wh = Warehouse(run_folder(spark, "lookups_from_files"))
    load_delivered_lookups(spark, wh, read_table(spark, folder, "landing_lines"))
    specs, rows = {name: spec for name, spec, _ in LOOKUP_LOADS}, None
    for entity, (name, label, _) in ENTITIES.items():
        dimension = read_current(spark, wh.dim(name))
        if dimension is None:
            continue
        own = dimension.select(
            F.lit(entity).alias("entity"), F.col(specs[name].business_key).alias("business_key"),
            F.col(specs[name].surrogate_key).alias("surrogate_key"), F.col(label).alias("name"), "DATA_DATE", "UPDATE_DATE")
        rows = own if rows is None else rows.unionByName(own)
    if rows is None:
        return spark.createDataFrame([], "entity string, business_key bigint, surrogate_key bigint, name string, DATA_DATE date, UPDATE_DATE date")
    return rows
