"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from larder.session import run_folder


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling run has written itself."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def linked_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node that has a link.

    ``links`` has two columns of comparable nodes.  Alternating star steps
    connect each node's neighbours to the smallest of them until all links lead
    to their component's smallest node, in about as many rounds as the logarithm
    of the longest path.  Every step is written to the shared folder, and removed
    once the next round no longer reads it.
    """
    spark, steps = links.sparkSession, []
    folder = run_folder(spark, "components")

    def stored(rows: DataFrame) -> DataFrame:
        steps.append(f"{folder}/{len(steps)}")
        rows.write.parquet(steps[-1])
        return spark.read.parquet(steps[-1])

    a, b = links.columns
    stars = stored(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).where("node > low").distinct())
    seen = None
    while True:
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first()
        if state == seen:
            return stars.select("node", F.col("low").alias("component")).unionByName(
                stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
        seen = state
        both = stars.unionByName(stars.select(F.col("low").alias("node"), F.col("node").alias("low")))
        smallest = both.groupBy("node").agg(F.least(F.min("low"), F.col("node")).alias("least"))
        higher = stored(both.join(smallest, "node").where("low > node").select(
            F.col("low").alias("node"), F.col("least").alias("low")).distinct())
        smallest = higher.groupBy("node").agg(F.min("low").alias("least"))
        lower = higher.join(smallest, "node").where("low > least").select(
            F.col("low").alias("node"), F.col("least").alias("low"))
        stars = stored(lower.unionByName(smallest.withColumnRenamed("least", "low")).distinct())
        for step in steps[-3:-1]:
            remove_folder(spark, step)
