"""One consistent release of the dimensions and facts that the dashboards read."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from larder.plans import dimensions as dims, jobs
from larder.plans.facts import latest_returns, link_returns
from larder.plans.orders import current_lines
from larder.session import run_folder
from larder.sinks.releases import read_release, release_tables

# The dimension that each key column of the facts refers to.
DIMENSION_OF = {"ORDER_KEY": "dim_order", "PRODUCT_KEY": "dim_product", "RETAILER_KEY": "dim_retailer",
                "WAREHOUSE_KEY": "dim_warehouse", "METHOD_KEY": "dim_order_method", "RETURN_REASON_KEY": "dim_return_reason"}
FACTS = ("sales_fact", "returns_fact")


def release_reporting_layer(spark: SparkSession, root: str, folder: str) -> int:
    """Build all dimensions, then the facts from the dimensions as written, and release them together."""
    def products(done):
        return dims.replay_scd1(spark, dims.PRODUCT, dims.product_events(spark, folder, done["dim_product_name"]), "PRODUCT")[0]

    def sales(done):
        return jobs.link_sales(current_lines(spark, folder), done["dim_order"], done["dim_product"], done["dim_retailer"],
                               done["dim_warehouse"], done["dim_order_method"])

    return release_tables(spark, root, {
        "dim_country": lambda done: jobs.load_dim_country(spark, folder),
        "dim_return_reason": lambda done: jobs.load_dim_return_reason(spark, folder),
        "dim_order_method": lambda done: jobs.load_dim_order_method(spark, folder),
        "dim_retailer": lambda done: jobs.load_dim_retailer(spark, folder),
        "dim_warehouse": lambda done: jobs.load_dim_warehouse(spark, folder),
        "dim_product_name": lambda done: jobs.load_dim_product_name(spark, folder),
        "dim_product": products,
        "dim_order": lambda done: jobs.order_dimension(spark, folder),
        "sales_fact": sales,
        "returns_fact": lambda done: link_returns(latest_returns(spark, folder), done["sales_fact"], done["dim_return_reason"]),
    })


def key_links(fact: DataFrame, key: str, dimension: DataFrame) -> DataFrame:
    """One row: how many rows of ``fact`` its column ``key`` links to ``dimension``, and how many rows there are unused.

    The fact is counted by key first, so a key that many rows share meets its dimension row once.
    """
    used = fact.groupBy(key).agg(F.count("*").alias("rows"))
    both = used.join(dimension.select(key, F.lit(True).alias("known")), key, "full")
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("rows"))), F.lit(0))
    known = F.col("known").isNotNull()
    return both.agg(total(F.lit(True)).alias("fact_rows"), total(known).alias("linked_rows"),
                    total(F.col(key).isNull()).alias("unlinked_rows"), F.count("known").alias("dimension_rows"),
                    F.count_if(known & F.col("rows").isNull()).alias("unused_rows"))


def release_links(tables: dict[str, DataFrame]) -> DataFrame:
    """How well the facts of a release link to its dimensions, by fact and key column."""
    return reduce(DataFrame.unionByName, [
        key_links(tables[fact], key, tables[DIMENSION_OF[key]]).select(
            F.lit(fact).alias("fact"), F.lit(key).alias("key_column"), "*")
        for fact in FACTS for key in tables[fact].columns if key.endswith("_KEY")])


def publish_reporting_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Release the reporting layer and report its links, as read back."""
    root = run_folder(spark, "reporting_layer")
    release_reporting_layer(spark, root, folder)
    return release_links(read_release(spark, root))
