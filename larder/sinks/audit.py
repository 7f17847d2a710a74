"""The load audit log: one appended row per load outcome.

The table holds the union of the columns the loads report: job, load date,
real start and end times, inserted and updated counts, status, error message
and the run context (run id, pipeline, table).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

AUDIT_SCHEMA = ("JOB_NAME string, LOAD_DATE date, START_TIME timestamp, END_TIME timestamp, "
                "ROWS_INSERTED bigint, ROWS_UPDATED bigint, STATUS string, ERROR_MESSAGE string, "
                "RUN_ID string, PIPELINE_NAME string, TABLE_NAME string")
AUDIT_COLUMNS = [f.split(" ")[0] for f in AUDIT_SCHEMA.split(", ")]


def now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def table_name(dimension: str) -> str:
    """The name under which the audit log lists a dimension."""
    lookups = ("COUNTRY", "RETURN_REASON", "ORDER_METHOD", "RETAILER", "WAREHOUSE", "PRODUCT_NAME")
    return f"TBL_DIM_{dimension}" + ("_LKP" if dimension in lookups else "")


def append_rows(spark: SparkSession, path: str, rows: list[dict]) -> None:
    """Append audit rows, given by column; columns left out are NULL."""
    if rows:
        values = [tuple(row.get(column) for column in AUDIT_COLUMNS) for row in rows]
        spark.createDataFrame(values, AUDIT_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def append_failure(spark: SparkSession, path: str, job_name: str, load_date, started: dt.datetime,
                   message: str, run_id: str = "", pipeline: str = "", table: str = "") -> None:
    """Append one FAILED row with zero counts and the error message."""
    append_rows(spark, path, [dict(zip(AUDIT_COLUMNS, (
        job_name, load_date, started, now(), 0, 0, "FAILED", message or "load failed", run_id, pipeline, table)))])


def read_audit(spark: SparkSession, path: str) -> DataFrame:
    from larder.sinks.publish import path_exists
    if not path_exists(spark, path):
        return spark.createDataFrame([], AUDIT_SCHEMA)
    try:
        return spark.read.schema(AUDIT_SCHEMA).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], AUDIT_SCHEMA)
