"""Running totals over tables of any size, without a window over all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def slices(spark) -> int:
    """How many even parts to cut an ordering into: one per shuffle partition."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def hash_slice(key: str, n: int) -> Column:
    """The part of an even range split that a 64-bit hash falls into."""
    return F.floor(F.shiftrightunsigned(F.col(key), 33) * n / F.lit(float(1 << 31))).cast("int")


def running_total(df: DataFrame, part: Column, order: Sequence[str], value: str, group: str | None = None) -> DataFrame:
    """Add ``before``, the sum of ``value`` over the rows that come earlier, and
    ``total``, the sum over all rows; both within ``group`` where it is given.

    ``part`` cuts the ordering into ranges that follow ``order``. Sums per range
    are added up first, so each window holds one range of one group and a group
    with most of the rows is spread over all tasks. A null group is a group.
    """
    keys = [group] if group else []
    df = df.withColumn("slice", part)
    sums = df.groupBy(*keys, "slice").agg(F.sum(value).alias("slice_sum"))
    over = Window.partitionBy(*keys)
    upto = over.orderBy("slice").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = sums.select(F.col("slice").alias("slice_"), *[F.col(k).alias(f"{k}_") for k in keys],
                       (F.sum("slice_sum").over(upto) - F.col("slice_sum")).alias("earlier"),
                       F.sum("slice_sum").over(over).alias("total"))
    same = F.col("slice") == F.col("slice_")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"{k}_"))
    within = Window.partitionBy(*keys, "slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (df.join(sums, same)
            .withColumn("before", F.col("earlier") + F.sum(value).over(within) - F.col(value))
            .drop("slice", "slice_", "slice_sum", "earlier", *[f"{k}_" for k in keys]))
