"""Following parent links to their roots with pointer jumping.

Each round joins every unresolved node with the node it points to and jumps
over it, so a chain of length n resolves in about log2(n) rounds, each one
distributed join.  A node is a root when its parent is itself.  A chain that
reaches a NULL parent or a missing node fails; a loop is detected when the
distance walked exceeds the number of nodes.  Every round is checkpointed to
the shared checkpoint folder, so the plan does not grow with the rounds and a
lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

RUN, ROOT, FAIL = "run", "root", "fail"


def resolve_roots(nodes: DataFrame, node: str, parent: str, max_rounds: int = 64) -> DataFrame:
    """``node``, ``root`` and ``depth`` (links followed) per node; NULL root and depth on failure.

    ``nodes`` must hold one row per non-NULL ``node``.
    """
    spark = nodes.sparkSession
    from larder.session import checkpoint_root
    checkpoint_root(spark)
    total = nodes.count()
    state = nodes.select(
        F.col(node).alias("_n"),
        F.when(F.col(parent) == F.col(node), F.lit(ROOT))
        .when(F.col(parent).isNull(), F.lit(FAIL)).otherwise(F.lit(RUN)).alias("_st"),
        F.when(F.col(parent) == F.col(node), F.col(node)).alias("_root"),
        F.when(F.col(parent) == F.col(node), F.lit(0)).otherwise(F.lit(1)).cast("bigint").alias("_d"),
        F.col(parent).alias("_p"),
    ).checkpoint()
    for _ in range(max_rounds):
        if state.where(F.col("_st") == RUN).limit(1).count() == 0:
            break
        target = state.select(F.col("_n").alias("_p"), F.col("_st").alias("_tst"), F.col("_root").alias("_troot"),
                              F.col("_d").alias("_td"), F.col("_p").alias("_tp"))
        running = state.where(F.col("_st") == RUN).join(target, "_p", "left")
        d = F.col("_d") + F.col("_td")
        stepped = running.select(
            "_n",
            F.when(F.col("_tst").isNull() | (F.col("_tst") == FAIL), F.lit(FAIL))
            .when(F.col("_tst") == ROOT, F.lit(ROOT))
            .when(d > total, F.lit(FAIL)).otherwise(F.lit(RUN)).alias("_st"),
            F.when(F.col("_tst") == ROOT, F.col("_troot")).alias("_root"),
            F.when(F.col("_tst").isin(ROOT, RUN), d).otherwise(F.col("_d")).alias("_d"),
            F.when(F.col("_tst") == RUN, F.col("_tp")).otherwise(F.col("_p")).alias("_p"))
        state = state.where(F.col("_st") != RUN).unionByName(stepped).checkpoint()
    else:
        raise RuntimeError(f"parent links are still open after {max_rounds} rounds")
    ok = F.col("_st") == ROOT
    return state.select(F.col("_n").alias(node), F.when(ok, F.col("_root")).alias("root"),
                        F.when(ok, F.col("_d")).cast("int").alias("depth"))
