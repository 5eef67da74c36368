"""Ranks, tiles and running totals over a whole table without one-task windows.

A window with an ``ORDER BY`` but no ``PARTITION BY`` runs in a single task.
Instead the rows are range-partitioned on the sort key, each range is numbered
or summed by its own task, and every range adds the total of the ranges before
it (one row per range, a bounded broadcast).  The range-partitioned frame is
checkpointed, because range bounds are sampled and must be the same for the
local pass and the per-range totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopledger.session import checkpoint_dir


def prefix_sum(df: DataFrame, order: list[Column], weight: Column | None = None,
               out: str = "_prefix", total: str | None = None,
               partitions: int | None = None) -> DataFrame:
    """Add ``out``: the running sum of ``weight`` (default 1 per row) over the
    total order ``order``, the current row included.  ``order`` must make rows
    unique for the result to be deterministic.  With ``total`` the grand total
    is added too."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    w = F.lit(1).cast("bigint") if weight is None else weight
    n_ranges = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.withColumn("_weight", w)
              .repartitionByRange(n_ranges, *order)
              .withColumn("_range", F.spark_partition_id())
              .checkpoint(eager=True))
    upto = (Window.partitionBy("_range").orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.withColumn("_local", F.sum("_weight").over(upto))
    per_range = ranged.groupBy("_range").agg(F.sum("_weight").alias("_range_total"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(
        "_range",
        F.coalesce(F.sum("_range_total").over(before), F.lit(0)).alias("_offset"),
        F.sum("_range_total").over(Window.partitionBy()).alias("_grand"))
    result = (local.join(F.broadcast(offsets), "_range")
              .withColumn(out, F.col("_offset") + F.col("_local")))
    if total:
        result = result.withColumnRenamed("_grand", total)
    return result.drop("_weight", "_range", "_local", "_offset", "_grand")


def ntile(df: DataFrame, order: list[Column], buckets: int, out: str) -> DataFrame:
    """``NTILE(buckets)`` over the total order ``order``: tiles whose sizes
    differ by at most one, larger tiles first."""
    ranked = prefix_sum(df, order, None, "_pos", "_n")
    i = F.col("_pos") - 1
    n = F.col("_n")
    q = (n - n % buckets) / buckets
    r = n % buckets
    big = r * (q + 1)
    small_q = F.when(q > 0, q)
    tile = (F.when(i < big, F.floor(i / (q + 1)) + 1)
            .otherwise(r + F.floor((i - big) / small_q) + 1))
    return ranked.withColumn(out, tile.cast("int")).drop("_pos", "_n")


def rank_desc(df: DataFrame, value: str, out: str) -> DataFrame:
    """``RANK() OVER (ORDER BY value DESC)``: 1 plus the number of rows with a
    larger value.  Rows are counted per distinct value first."""
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_count"))
    ranked = prefix_sum(counts, [F.col(value).desc_nulls_last()], F.col("_count"), "_upto")
    ranks = ranked.select(F.col(value).alias("_value"),
                          (F.col("_upto") - F.col("_count") + 1).alias(out))
    return (df.join(ranks, df[value].eqNullSafe(ranks["_value"]))
            .drop("_value"))


def running_total_desc(df: DataFrame, value: str, out: str, total: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all rows whose value is at least
    this row's (a ``RANGE`` frame, so equal values share a result), and
    ``total``, the sum over all rows."""
    sums = df.groupBy(value).agg(F.sum(value).alias("_sum"))
    ranked = prefix_sum(sums, [F.col(value).desc_nulls_last()], F.col("_sum"), "_upto", "_all")
    cum = ranked.select(F.col(value).alias("_value"), F.col("_upto").alias(out),
                        F.col("_all").alias(total))
    return df.join(cum, df[value].eqNullSafe(cum["_value"])).drop("_value")
