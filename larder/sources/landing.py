"""Parsing delivered text files held as one row per physical line.

Files are named ``<ENTITY>_<yyyyMMddHHmmss>.<ext>`` and start with a header
record.  A quoted field may hold a line break, so a record can span lines:
whether a line starts a record depends on every line before it.  Each line's
effect on the "inside quotes" state is computed independently (for both
possible starting states), and a prefix pass over the file's lines, in a
window partitioned by file, combines those effects to find where records
start.  Records, a line or two each, are then assembled and split into
fields.  Only the two per-value helpers run in Python, in Arrow batches.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

from larder.functions import delimited
from larder.operators.joins import lookup_join

# Field delimiter of each delivered entity.
DELIMITERS = {"BRANCH": ",", "WAREHOUSE": "|", "RETAILER": ";", "PRODUCT_NAME_LOOKUP": "\t"}

_NAME = r"^(.*)_([0-9]{14})\.([^.]*)$"


def entity_of(file_name: Column) -> Column:
    """File name without ``_<14 digits>.<extension>``; NULL when it does not follow the pattern."""
    return F.when(file_name.rlike(_NAME), F.regexp_extract(file_name, _NAME, 1))


def snapshot_ts_of(file_name: Column) -> Column:
    return F.when(file_name.rlike(_NAME),
                  F.try_to_timestamp(F.regexp_extract(file_name, _NAME, 2), F.lit("yyyyMMddHHmmss")))


def extension_of(file_name: Column) -> Column:
    return F.lower(F.substring_index(file_name, ".", -1))


def delimiter_of(entity: Column, delimiters: dict) -> Column:
    pairs = []
    for k, v in delimiters.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.element_at(F.create_map(*pairs), entity)


@pandas_udf(StructType([StructField("out_end", BooleanType()), StructField("in_end", BooleanType())]))
def _line_effect(line: pd.Series, delim: pd.Series) -> pd.DataFrame:
    out_end = [delimited.ends_inside_quotes(t, d, False) for t, d in zip(line, delim)]
    in_end = [delimited.ends_inside_quotes(t, d, True) for t, d in zip(line, delim)]
    return pd.DataFrame({"out_end": out_end, "in_end": in_end})


@pandas_udf(ArrayType(StringType()))
def _split(text: pd.Series, delim: pd.Series) -> pd.Series:
    return pd.Series([delimited.split_record(t, d) for t, d in zip(text, delim)])


def tagged_lines(lines: DataFrame, delimiters: dict = DELIMITERS) -> DataFrame:
    """Lines of files with a known delimiter, with entity, delimiter and record number."""
    base = (lines.select("file_id", "file_name", "line_number", "line")
            .withColumn("entity", entity_of(F.col("file_name")))
            .withColumn("delim", delimiter_of(F.col("entity"), delimiters))
            .where(F.col("delim").isNotNull()))
    by_file = Window.partitionBy("file_id").orderBy("line_number")
    # A line delivered twice under the same number is one line.
    base = (base.withColumn("_repeat", F.coalesce(F.lag("line_number").over(by_file) == F.col("line_number"),
                                                  F.lit(False)))
            .where(~F.col("_repeat")).drop("_repeat"))
    eff = base.withColumn("_e", _line_effect(F.col("line"), F.col("delim")))
    # Each line maps "inside quotes at its start" to "inside quotes at its
    # end": a constant map, the identity or a swap.  The state at a line's
    # start is the last constant before it, flipped once per swap since.
    const = F.col("_e.out_end") == F.col("_e.in_end")
    swap = ~const & F.col("_e.out_end")
    eff = eff.select("*", const.alias("_const"), swap.alias("_swap"))
    upto = by_file.rowsBetween(Window.unboundedPreceding, 0)
    before = by_file.rowsBetween(Window.unboundedPreceding, -1)
    eff = eff.withColumn("_swaps", F.sum(F.col("_swap").cast("int")).over(upto))
    last_const_val = F.last(F.when(F.col("_const"), F.col("_e.out_end")), ignorenulls=True).over(before)
    last_const_swaps = F.last(F.when(F.col("_const"), F.col("_swaps")), ignorenulls=True).over(before)
    swaps_before = F.coalesce(F.sum(F.col("_swap").cast("int")).over(before), F.lit(0))
    flips = (swaps_before - F.coalesce(last_const_swaps, F.lit(0))) % 2 == 1
    inside = F.coalesce(last_const_val, F.lit(False)) != flips
    eff = eff.withColumn("_starts", ~inside)
    eff = eff.withColumn("record_id", F.sum(F.col("_starts").cast("int")).over(upto))
    return eff.select("file_id", "file_name", "entity", "delim", "line_number", "line", "record_id")


def records(lines: DataFrame, delimiters: dict = DELIMITERS) -> DataFrame:
    """One row per record (header included, ``record_id`` 1) with its fields."""
    tagged = tagged_lines(lines, delimiters)
    grouped = tagged.groupBy("file_id", "file_name", "entity", "delim", "record_id").agg(
        F.sort_array(F.collect_list(F.struct("line_number", "line"))).alias("_lines"))
    text = F.concat_ws("\n", F.transform(F.col("_lines"), lambda x: x["line"]))
    return grouped.select("file_id", "file_name", "entity", "delim", "record_id",
                          _split(text, F.col("delim")).alias("fields"))


def fields_long(lines: DataFrame, delimiters: dict = DELIMITERS) -> DataFrame:
    """One row per data record and header column: file, record number, column name, value."""
    return named_fields(records(lines, delimiters))


def named_fields(recs: DataFrame) -> DataFrame:
    """The fields of parsed ``records`` under their names; see ``fields_long``."""
    headers = recs.where(F.col("record_id") == 1).select("file_id", F.col("fields").alias("_header"))
    data = recs.where(F.col("record_id") > 1)
    joined = lookup_join(data, headers, "file_id", "inner")
    exploded = joined.select("file_id", "file_name", "entity", (F.col("record_id") - 1).cast("int")
                             .alias("record_number"), "fields",
                             F.posexplode("_header").alias("_pos", "column_name"))
    return exploded.select("file_id", "file_name", "entity", "record_number", "column_name",
                           F.try_element_at(F.col("fields"), F.col("_pos") + 1).alias("value"))
