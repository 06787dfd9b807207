"""Exact row positions without putting a whole group into one task.

Row positions drive row indexes, chunk numbers, id assignment and the
stratified split.  A plain ``row_number()`` over a window partitioned by the
group would send a hot group (one huge file, one class label) to a single
task, so both helpers here split the work first and add prefix sums of small
per-piece counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from restock.session import keep_shuffles_fine, stage

BLOCK_ROWS = 1 << 16
_LOCAL_BITS = 33   # monotonically_increasing_id keeps the row number in the low 33 bits


def rank_within(df: DataFrame, group_cols: list[str], order_col: str, out_col: str,
                block_rows: int = BLOCK_ROWS) -> DataFrame:
    """0-based position of each row within its group, by a numeric key unique in the group.

    Rows are ranked inside (group, key // block_rows) pieces, each bounded by
    ``block_rows`` keys; piece offsets are prefix sums over the small table of
    piece counts, which is joined back on the same keys the ranking shuffled by.
    """
    blk = F.floor(F.col(order_col) / F.lit(block_rows)).cast("long")
    t = df.withColumn("_blk", blk)
    w = Window.partitionBy(*group_cols, "_blk").orderBy(order_col)
    t = t.withColumn("_rk", F.row_number().over(w))
    counts = t.groupBy(*group_cols, "_blk").agg(F.max("_rk").alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group_cols, "_blk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    out = t.join(offsets, [*group_cols, "_blk"])
    return out.withColumn(out_col, (F.col("_off") + F.col("_rk") - 1).cast("long")).drop("_blk", "_rk", "_off")


def global_positions(df: DataFrame, order_cols: list[str | Column], out_col: str,
                     num_partitions: int | None = None, seed: int = 42) -> DataFrame:
    """0-based position of every row in the total order of ``order_cols``.

    Rows are range-partitioned by the order columns plus a seeded random
    tie-breaker, so even a key shared by a third of all rows (a group of
    identical copies) is spread over several ranges.  Within a range the
    sorted row number comes from ``monotonically_increasing_id``; range
    offsets are a prefix sum over one count per range.  Rows equal in all
    order columns are interchangeable, so which of them gets which of their
    consecutive positions does not change the result.

    The range bounds come from sampling, and two evaluations of the same plan
    may sample differently, so the numbered rows are written once as a stage
    table and both the counts and the rows are read from that copy.  This
    also keeps positions stable when an executor is lost.
    """
    ranges = [num_partitions] if num_partitions else []
    if not ranges:
        keep_shuffles_fine(df.sparkSession)          # as many ranges as the input needs
    cols = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    t = df.withColumn("_tie", F.rand(seed))
    t = t.repartitionByRange(*ranges, *cols, F.col("_tie")).sortWithinPartitions(*cols, F.col("_tie"))
    t = t.withColumn("_mid", F.monotonically_increasing_id())
    t = t.withColumn("_part", F.shiftright("_mid", _LOCAL_BITS)) \
         .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))) \
         .drop("_mid")
    t = stage(t, "positions")
    # One row per range partition: bounded by the partition count, safe to broadcast.
    counts = t.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    out = t.join(F.broadcast(offsets), "_part")
    return out.withColumn(out_col, (F.col("_off") + F.col("_local")).cast("long")) \
              .drop("_tie", "_part", "_local", "_off")
