"""What was known at the end of each landing day or month, worked out for all of them at once.

An order line's state depends on its own newest row, on that of its order's
header and on that of the branch's warehouse row.  Each of them holds from the
period in which it landed until the next one of its key lands.  Where these
spans meet lies one state of the joined line, so the work grows with the rows
that landed, not with rows times periods.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from larder.functions.dates import month_start, strict_trimmed_date
from larder.operators.dedupe import latest_per_key
from larder.operators.joins import lookup_join
from larder.operators.scd2 import DAY, scd2_apply
from larder.plans import dimensions as dims
from larder.plans.loads import Warehouse
from larder.plans.reports import MONEY
from larder.plans.validation import accepted_rows
from larder.session import run_folder
from larder.sinks import audit
from larder.sinks.publish import publish, read_current
from larder.sources.tables import read_table

SINCE, UNTIL = "_since", "_until"
LINE_KEY = ("order_detail_code", "order_number")
HISTORY_JOB = "load_complete_order_history"


def spans(rows: DataFrame, keys: tuple[str, ...], period: Column, cluster_by: tuple[str, ...] | None = None) -> DataFrame:
    """The newest row of each key and landing period, and the periods from which and up to which it holds.

    ``UNTIL`` is the first period in which it no longer holds, NULL for the newest row.
    ``cluster_by`` places the rows for a later join, as in ``latest_per_key``.
    """
    newest = latest_per_key(rows.withColumn(SINCE, period), [*keys, SINCE], cluster_by=cluster_by)
    return newest.withColumn(UNTIL, F.lead(SINCE).over(Window.partitionBy(*keys).orderBy(SINCE)))


def line_spans(spark: SparkSession, folder: str, period: Column) -> DataFrame:
    """Order lines with their order's header, for every span in which neither changed."""
    lines = spans(accepted_rows(spark, folder, "order_details"), LINE_KEY, period, ("order_number",)).drop("source_id", "data_date")
    headers = spans(accepted_rows(spark, folder, "order_header"), ("order_number",), period, ("order_number",)).select(
        "order_number", strict_trimmed_date(F.col("order_date")).alias("order_date"), "order_close_date", "branch_code",
        F.col(SINCE).alias("_h_since"), F.col(UNTIL).alias("_h_until"))
    both = lines.join(headers, "order_number").withColumns(
        {SINCE: F.greatest(SINCE, "_h_since"), UNTIL: F.least(UNTIL, "_h_until")}).drop("_h_since", "_h_until")
    return both.where(F.col(UNTIL).isNull() | (F.col(SINCE) < F.col(UNTIL)))


def revenue_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and revenue of every order month as known at each month's end, and what changed since the month before.

    A line's span adds to its order month when it begins and takes away when it
    ends; running totals over these few sums give every month's state.
    """
    landing_month = month_start(F.to_date("data_date"))
    revenue = (F.col("quantity") * F.col("unit_sale_price")).cast(MONEY)
    held = line_spans(spark, folder, landing_month).where("order_date is not null").select(
        month_start(F.col("order_date")).alias("order_month"), revenue.alias("revenue"), SINCE, UNTIL)
    steps = F.array(F.struct(F.col(SINCE).alias("report_month"), F.lit(1).alias("sign")),
                    F.struct(F.col(UNTIL).alias("report_month"), F.lit(-1).alias("sign")))
    moved = held.select("order_month", "revenue", F.inline(steps)).where("report_month is not null").groupBy(
        "report_month", "order_month").agg(F.sum("sign").alias("lines"),
                                           F.sum((F.col("sign") * F.col("revenue")).cast(MONEY)).alias("change"))
    landed = read_table(spark, folder, "order_details").select("data_date").unionByName(
        read_table(spark, folder, "order_header").select("data_date"))
    every = moved.groupBy("order_month").agg(F.min("report_month").alias("first")).withColumn(
        "last", landed.agg(F.max(landing_month)).scalar()).select(
        "order_month", F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("report_month"))
    so_far = Window.partitionBy("order_month").orderBy("report_month")
    states = every.join(moved, ["report_month", "order_month"], "left").select(
        "report_month", "order_month", F.coalesce(F.sum("lines").over(so_far), F.lit(0)).alias("lines"),
        F.coalesce(F.sum("change").over(so_far), F.lit(0)).cast(MONEY).alias("revenue"),
        F.coalesce("change", F.lit(0)).cast(MONEY).alias("change"))
    before = F.lag("lines", 1, 0).over(so_far)
    return states.withColumn("before", before).where("lines > 0 or before > 0").drop("before")


def complete_order_events(spark: SparkSession, folder: str) -> DataFrame:
    """One event per line key and day on which the line, its header or its warehouse took another state."""
    day = F.to_date("data_date")
    held = line_spans(spark, folder, day)
    known = spans(read_table(spark, folder, "warehouse"), ("branch_code",), day).select(
        F.col("branch_code").alias("_branch"), F.col(SINCE).alias("_w_since"), F.col(UNTIL).alias("_w_until"),
        F.col("warehouse_branch_code").cast("string").alias("WAREHOUSE_BRANCH_CODE"),
        F.col("country_code").cast("string").alias("COUNTRY_CODE"), F.col("city").alias("WAREHOUSE_CITY"))
    # Before its first row lands, a branch has no warehouse values.
    unknown = known.groupBy("_branch").agg(F.min("_w_since").alias("_w_until"))
    meets = ((F.col("branch_code") == F.col("_branch"))
             & (F.col("_w_since").isNull() | F.col(UNTIL).isNull() | (F.col("_w_since") < F.col(UNTIL)))
             & (F.col("_w_until").isNull() | (F.col(SINCE) < F.col("_w_until"))))
    joined = lookup_join(held, known.unionByName(unknown, allowMissingColumns=True), meets, "left")
    same = ("order_detail_code", "order_number", "ship_date", "quantity", "unit_cost", "unit_price", "unit_sale_price",
            "order_date", "order_close_date")
    return joined.select(F.greatest(SINCE, "_w_since").alias(DAY), F.col("branch_code").cast("string").alias("BRANCH_CODE"),
                         "WAREHOUSE_BRANCH_CODE", "COUNTRY_CODE", "WAREHOUSE_CITY", *[F.col(c).alias(c.upper()) for c in same])


def load_complete_history(spark: SparkSession, wh: Warehouse, folder: str) -> None:
    """Publish the order dimension as daily loads of the whole order source leave it, with an audit row per load.

    Each load compares every line, so all active rows bear the last load's day,
    and a load updates as many rows as there were lines before it.
    """
    started, root, table = audit.now(), wh.dim("ORDER"), audit.table_name("ORDER")
    try:
        landed = [read_table(spark, folder, name).select(F.to_date("data_date").alias(DAY)).distinct()
                  for name in ("order_details", "order_header", "warehouse")]
        days = sorted(row[DAY] for row in landed[0].union(landed[1]).union(landed[2]).distinct().collect())
        last = days[-1] if days else None
        history, _ = scd2_apply(dims.empty_order_dim(spark), complete_order_events(spark, folder), dims.ORDER,
                                split_untouched=False)
        compared = history.withColumn("UPDATE_DATE", F.coalesce("END_EFFECTIVE_DATE", F.lit(last).cast("date")))
        publish(dims.ordered(compared, "ORDER", dims.ORDER.columns), root, last, HISTORY_JOB)
    except Exception as error:
        audit.append_failure(spark, wh.audit, HISTORY_JOB, None, started, str(error), table=table)
        raise
    begun = {row.BEGIN_EFFECTIVE_DATE: row for row in read_current(spark, root).groupBy("BEGIN_EFFECTIVE_DATE").agg(
        F.count("*").alias("versions"), F.count_if(F.col("VERSION_NUM") == 1).alias("lines")).collect()}
    rows, known, ended = [], 0, audit.now()
    for day in days:
        rows.append({"JOB_NAME": HISTORY_JOB, "LOAD_DATE": day, "START_TIME": started, "END_TIME": ended,
                     "ROWS_INSERTED": begun[day].versions if day in begun else 0, "ROWS_UPDATED": known,
                     "STATUS": "SUCCESS", "TABLE_NAME": table})
        known += begun[day].lines if day in begun else 0
    audit.append_rows(spark, wh.audit, rows)


def complete_order_history(spark: SparkSession, folder: str) -> DataFrame:
    """The order dimension when closings, late headers and warehouse changes enter it on the day they land."""
    wh = Warehouse(run_folder(spark, "complete_order_history"))
    load_complete_history(spark, wh, folder)
    return read_current(spark, wh.dim("ORDER"))
