"""Generic relational operators: latest row per key, value counts, frequency
encoding, as-of lookup and small-table attachment.

Per-key reductions are written as grouped aggregates (``max`` over a struct
whose leading fields are the ordering) rather than ``row_number`` windows:
an aggregate is partially evaluated in every map task, so a key that holds a
third of all rows is reduced before the shuffle instead of landing whole in
one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.sources.store import stored


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """The whole row with the greatest ``order`` tuple per key (ties broken by
    later ``order`` columns, which should end in a unique column)."""
    keys, order = list(keys), list(order)
    payload = [c for c in cols if c not in keys]
    best = F.max(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                          *[F.col(c) for c in payload if c not in order],
                          *[F.col(c).alias(f"_v_{c}") for c in payload if c in order]))
    agg = df.groupBy(*keys).agg(best.alias("_b"))
    out = []
    for c in cols:
        if c in keys:
            out.append(F.col(c))
        elif c in order:
            out.append(F.col(f"_b._o{order.index(c)}").alias(c))
        else:
            out.append(F.col(f"_b.{c}").alias(c))
    return agg.select(*out)


def with_blocks(rows: DataFrame, blocks: Mapping[str, DataFrame], key: str) -> DataFrame:
    """``rows`` with the columns of all ``blocks``, each prefixed by its block's name; NULL where a block lacks the key.

    Blocks have a row per key, so they grow with the table. Spark judges them by their compressed files
    and would gather many of them on the driver at once. Merge joins keep them on the executors, where
    most are already grouped by the key.
    """
    for name, block in blocks.items():
        named = block.select(key, *[F.col(f"`{c}`").alias(f"{name}_{c}") for c in block.columns if c != key])
        rows = rows.join(named.hint("merge"), key, "left")
    return rows


def positions(df: DataFrame, order: Sequence[str | Column], name: str = "position") -> DataFrame:
    """Number all rows from 0 in ``order``, which must tell any two rows apart.

    Rows are cut into ranges, numbered within their range and moved up by the sizes of the
    ranges before it, so no task holds them all.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order]
    # The cuts are drawn from a sample, so they are stored before anything is counted.
    ranges = stored(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    sizes = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    # One row per range, so this window and the broadcast stay small.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return ranges.withColumn(name, within - 1).join(F.broadcast(offsets), "_range").withColumn(
        name, F.col(name) + F.col("_before")).drop("_range", "_before")


def value_counts(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Frequency of each non-NULL value of each field, with a 1-based rank by
    count descending, ties by value ascending.

    The counts come from one pass over ``df`` (``stack`` makes one row per
    field and value, then a partially aggregated ``groupBy``). The ranking
    window runs over the distinct values of a field only.
    """
    parts = ", ".join(f"'{f}', CAST(`{f}` AS STRING)" for f in fields)
    long = df.select(F.expr(f"stack({len(fields)}, {parts}) AS (field, value)")).filter(F.col("value").isNotNull())
    counts = long.groupBy("field", "value").agg(F.count(F.lit(1)).alias("cnt"))
    w = Window.partitionBy("field").orderBy(F.col("cnt").desc(), F.col("value"))
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def frequency_encode(df: DataFrame, cols: Sequence[str], suffix: str = "_count") -> DataFrame:
    """Attach to each row how many rows share its value of each column (NULL stays NULL).

    Each count table has one row per distinct value. Adaptive execution
    broadcasts it when its measured size is small and otherwise falls back to
    a sort-merge join whose skewed partitions it splits.
    """
    out = df
    for c in cols:
        counts = df.filter(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias(f"{c}{suffix}"))
        out = out.join(counts, c, "left")
    return out


def last_before(left: DataFrame, key: str, bound: str, events: DataFrame, time: str, value: str,
                strict: bool = True) -> DataFrame:
    """For each ``left`` row, the ``events`` row of the same key with the greatest
    ``time`` before ``bound`` (strictly before by default); ties go to the
    greatest ``value``. Adds ``prior_time`` and ``prior_<value>``, NULL when
    there is none.

    Events are first reduced to one row per (key, time) with a partial
    aggregate, then joined to the one-row-per-key ``left`` side and reduced
    again; skewed keys are split by adaptive skew-join handling.
    """
    ev = events.groupBy(key, time).agg(F.max(value).alias(value))
    cond = F.col(time) < F.col(bound) if strict else F.col(time) <= F.col(bound)
    j = left.select(key, bound).join(ev, key, "inner").filter(cond)
    best = j.groupBy(key).agg(F.max(F.struct(F.col(time), F.col(value))).alias("_b"))
    return left.join(best, key, "left").select(
        *[F.col(c) for c in left.columns],
        F.col("_b").getField(time).alias("prior_time"),
        F.col("_b").getField(value).alias(f"prior_{value}"),
    )


def first_value(df: DataFrame) -> dict:
    """The single row of a one-row aggregate, as a dict (bounded by construction)."""
    row = df.first()
    return row.asDict() if row is not None else {}


def null_safe_ne(c: Column | str, value) -> Column:
    """``c != value`` where NULL counts as different, so NULL rows survive a filter."""
    c = F.col(c) if isinstance(c, str) else c
    return ~c.eqNullSafe(F.lit(value))
