"""Configuration inputs: the delimiter list of delivered files and the rule control table.

Both are small tables read with Spark and turned into the plain mappings the
jobs take; they describe the data, they never hold it.
"""

from __future__ import annotations

import csv
import json

from pyspark.sql import DataFrame, SparkSession, functions as F

DELIMITER_SCHEMA = "name string, delimiter string"
CONTROL_SCHEMA = "table_name string, rule_kind string, column_name string, position int"


def read_delimiter_config(spark: SparkSession, path: str) -> dict[str, str]:
    """``{entity: delimiter}`` from a JSON array of ``{name, delimiter}`` records."""
    rows = spark.read.schema(DELIMITER_SCHEMA).json(path, multiLine=True).collect()
    return {r.name: r.delimiter for r in rows if r.name is not None and r.delimiter is not None}


def rules_from_control(control: DataFrame) -> dict[str, dict[str, list[str]]]:
    """The rule catalogue from a control table: table -> rule kind -> columns in position order."""
    rows = (control.select(F.upper("table_name").alias("t"), "rule_kind", F.upper("column_name").alias("c"),
                           F.coalesce("position", F.lit(0)).alias("p"))
            .orderBy("t", "rule_kind", "p").collect())
    rules: dict[str, dict[str, list[str]]] = {}
    for r in rows:
        rules.setdefault(r.t, {}).setdefault(r.rule_kind, []).append(r.c)
    return rules


def read_control_table(spark: SparkSession, path: str) -> dict[str, dict[str, list[str]]]:
    """The rule catalogue from a control CSV with a header."""
    return rules_from_control(spark.read.schema(CONTROL_SCHEMA).option("header", "true").csv(path))


def delimiters_from_file(path: str) -> dict[str, str]:
    """``{entity: delimiter}`` from a configuration file that only the calling program can read."""
    with open(path, encoding="utf-8") as file:
        return {entry["name"]: entry["delimiter"] for entry in json.load(file)}


def rules_from_file(path: str) -> list[dict[str, str]]:
    """The rows of a control file, by table and position, as a list of mappings."""
    with open(path, encoding="utf-8", newline="") as file:
        return sorted(csv.DictReader(file), key=lambda row: (row["table_name"], int(row["position"])))
