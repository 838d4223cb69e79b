"""Ordered scans within groups that may be too large for one task.

A window ``partitionBy(group).orderBy(...)`` sends a whole group to one task.
When one run or one host can hold a third of a log, that task becomes the job.
These helpers range-partition rows by (group, order) instead, so a hot group
is split into consecutive blocks across many tasks, scan each block locally,
and fix up block boundaries from a small per-block summary table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlkit.session import checkpoint_dir


def _blocks(df: DataFrame, group: list[str], order: list[str], n_blocks: int | None) -> DataFrame:
    """Rows tagged with the consecutive block they fall in, materialised once.

    Range bounds come from a random sample, so two evaluations could cut the
    blocks differently; the block scan uses the rows twice (local scan and
    block summary), so they are checkpointed to the shared checkpoint folder.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = n_blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocked = df.repartitionByRange(n, *[F.col(c) for c in group + order]).withColumn(
        "_block", F.spark_partition_id()
    )
    return blocked.checkpoint(eager=True)


def with_running_max_before(
    df: DataFrame, group: list[str], order: list[str], value: str, out: str, n_blocks: int | None = None
) -> DataFrame:
    """Add ``out``: the greatest ``value`` among earlier rows of the same group (null for the first)."""
    blocked = _blocks(df, group, order, n_blocks)
    local = Window.partitionBy(*group, "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    blocked = blocked.withColumn("_local_max", F.max(value).over(local))
    per_block = blocked.groupBy(*group, "_block").agg(F.max(value).alias("_block_max"))
    earlier = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.withColumn("_carry", F.max("_block_max").over(earlier)).drop("_block_max")
    return (
        blocked.join(carry, group + ["_block"], "left")
        .withColumn(out, F.greatest("_local_max", "_carry"))
        .drop("_local_max", "_carry", "_block")
    )


def with_previous_row(
    df: DataFrame, group: list[str], order: list[str], values: list[str], n_blocks: int | None = None
) -> DataFrame:
    """Add ``prev_<v>`` for each value: that column in the previous row of the group by ``order``."""
    blocked = _blocks(df, group, order, n_blocks)
    local = Window.partitionBy(*group, "_block").orderBy(*order)
    for v in values:
        blocked = blocked.withColumn(f"_lag_{v}", F.lag(v).over(local))
    last = F.max_by(F.struct(*values), F.struct(*order))
    per_block = blocked.groupBy(*group, "_block").agg(last.alias("_last"))
    earlier = Window.partitionBy(*group).orderBy("_block")
    carry = per_block.withColumn("_carry", F.lag("_last").over(earlier)).drop("_last")
    first_in_block = F.row_number().over(local) == 1
    out = blocked.join(carry, group + ["_block"], "left").withColumn("_first", first_in_block)
    for v in values:
        out = out.withColumn(
            f"prev_{v}", F.when(F.col("_first"), F.col("_carry")[v]).otherwise(F.col(f"_lag_{v}"))
        ).drop(f"_lag_{v}")
    return out.drop("_carry", "_first", "_block")


def with_row_number(df: DataFrame, group: list[str], order: list[str], out: str, n_blocks: int | None = None) -> DataFrame:
    """Add ``out``: the 1-based position of each row in its group by ``order``.

    Equal to ``row_number()`` over ``partitionBy(group).orderBy(order)`` when
    ``order`` breaks all ties, but a hot group is numbered by many tasks: each
    block numbers its rows locally and adds the row count of the group's
    earlier blocks.
    """
    blocked = _blocks(df, group, order, n_blocks)
    local = Window.partitionBy(*group, "_block").orderBy(*order)
    blocked = blocked.withColumn("_local_rn", F.row_number().over(local))
    per_block = blocked.groupBy(*group, "_block").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.withColumn("_carry", F.coalesce(F.sum("_rows").over(earlier), F.lit(0))).drop("_rows")
    return (
        blocked.join(carry, group + ["_block"], "left")
        .withColumn(out, (F.col("_local_rn") + F.col("_carry")).cast("long"))
        .drop("_local_rn", "_carry", "_block")
    )


def with_running_sum_before(
    df: DataFrame, group: list[str], order: list[str], value: str, out: str, row_id: str | None = None,
    n_blocks: int | None = None,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over earlier rows of the group; ``order`` must break all ties.

    ``row_id`` names a column for ids that are unique over all rows and break
    the ties left. They are given to rows that are already stored, so a
    repeated task gives the same ones.
    """
    blocked = _blocks(df, group, order, n_blocks)
    if row_id:
        blocked, order = blocked.withColumn(row_id, F.monotonically_increasing_id()), [*order, row_id]
    zero = F.lit(0).cast("long")
    local = Window.partitionBy(*group, "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    blocked = blocked.withColumn("_local_sum", F.coalesce(F.sum(value).over(local), zero))
    per_block = blocked.groupBy(*group, "_block").agg(F.sum(value).alias("_block_sum"))
    earlier = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.withColumn("_carry", F.coalesce(F.sum("_block_sum").over(earlier), zero)).drop("_block_sum")
    return (
        blocked.join(carry, group + ["_block"], "left")
        .withColumn(out, F.col("_local_sum") + F.col("_carry"))
        .drop("_local_sum", "_carry", "_block")
    )
