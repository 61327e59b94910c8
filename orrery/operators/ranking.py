"""Exact positions of rows in an order, computed without sending a whole group
(or the whole table) to one task.

One sort range-partitions the rows by group and order value, so a group holding
a third of all rows is spread over many tasks.  Rows are counted per group and
partition, and the running counts tell where each partition starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orrery.session import checkpoint_dir


def sorted_index(df: DataFrame, order_cols: list[str], out_col: str = "index",
                 group_cols: list[str] | None = None) -> DataFrame:
    """Add a dense 0-based index in the order of ``order_cols`` (which must be a
    total order) over the whole table, or within each group.

    Nulls sort first, and rows whose group is null form a group.  The sorted rows are
    checkpointed, because a second sort could cut the ranges elsewhere.
    """
    checkpoint_dir(df.sparkSession)
    groups = list(group_cols or [])
    ordered = (df.orderBy(*groups, *order_cols)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id())
               .checkpoint())
    counts = ordered.groupBy("_pid", *groups).agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select(
        F.col("_pid").alias("_at"), *[F.col(g).alias(f"_group_{g}") for g in groups],
        (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    same = F.col("_pid") == F.col("_at")
    for g in groups:
        same = same & F.col(g).eqNullSafe(F.col(f"_group_{g}"))
    # without groups there is one row per partition, which is always small
    return (ordered.join(shifts if groups else F.broadcast(shifts), same)
            .select(*df.columns, (F.col("_mid") + F.col("_shift")).cast("bigint").alias(out_col)))
