"""Skew-safe ordered sequences.

Many features need each row's rank inside its entity (``pos``), the entity
size (``n``) and the previous row's values (``lag``). A plain
``Window.partitionBy(key)`` sends every row of one entity to one task, so a
single heavy entity (one user with a third of all events) becomes one task
holding a third of the data.

``ordered`` avoids that. It first counts rows per key with a partial
(map-side) aggregate. Keys with more than ``rows_per_task`` rows are *hot*;
there are at most ``total_rows / rows_per_task`` of them, so that small
table is safe to broadcast. Each hot key's rows are split into contiguous
buckets at quantiles of its ordering column, so that bursts and stray values
leave the buckets even; every other key keeps bucket 0. The window
then runs per ``(key, bucket)`` and a small per-bucket table (one row per
bucket, windowed per key) supplies the offset of each bucket and the last
row of the bucket before it. Joining that table back on ``(key, bucket)``
reuses the window's partitioning, so the rows themselves cross the network
once.

The result keeps the ``_bucket`` column; ``attach`` uses it to add per-key
values (such as a user's last event time) to every row without a skewed
join on the bare key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows one task may hold for a single key before the key is split.
DEFAULT_ROWS_PER_TASK = 2_000_000


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


#: Quantiles taken of each hot key; its buckets are cut at some of them.
QUANTILES = 1000


def _bucketed(df: DataFrame, keys: list[str], spread: str, rows_per_task: int) -> DataFrame:
    """Add ``_bucket``: contiguous ranges of ``spread`` for hot keys, 0 for all others.

    Rows with equal ``spread`` share a bucket.
    """
    # At most total_rows / rows_per_task keys pass this filter, so the
    # broadcasts below are bounded by construction.
    hot = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_cnt")).filter(F.col("_cnt") > rows_per_task)
    levels = F.array(*[F.lit((i + 1) / QUANTILES) for i in range(QUANTILES)])
    quantiles = df.select(*keys, spread).join(F.broadcast(hot), keys).groupBy(*keys).agg(
        F.ceil(F.max("_cnt") * 2 / rows_per_task).alias("_nb"), F.percentile_approx(spread, levels, 10 * QUANTILES).alias("_q"))
    cuts = quantiles.select(*keys, F.transform(
        F.sequence(F.lit(1).cast("long"), F.col("_nb") - 1),
        lambda i: F.element_at("_q", F.ceil(i * QUANTILES / F.col("_nb")).cast("int"))).alias("_cuts"))
    below = F.size(F.filter("_cuts", lambda c: c < F.col(spread)))
    return df.join(F.broadcast(cuts), keys, "left").withColumn(
        "_bucket", F.when(F.col("_cuts").isNull(), 0).otherwise(below).cast("long")).drop("_cuts")


def ordered(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    spread: str,
    lags: Sequence[str] = (),
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
    pos: str = "pos",
    n: str = "n",
) -> DataFrame:
    """Add ``pos`` (1-based rank in ``order`` within ``keys``), ``n`` (rows per
    key) and ``prev_<c>`` for every column in ``lags`` (NULL on the first row).

    ``spread`` is a numeric column, normally the first ordering column, used
    to cut hot keys into contiguous buckets. Rows tied on every ``order``
    column must be interchangeable (for example exact copies), because their
    relative order is not defined.
    """
    keys = list(keys)
    order = list(order)
    lags = list(lags)
    tagged = _bucketed(df, keys, spread, rows_per_task)
    w = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    local = tagged.withColumn("_lpos", F.row_number().over(w))
    for c in lags:
        local = local.withColumn(f"_lag_{c}", F.lag(c).over(w))

    # Per-bucket size and last row come from the rows before the window: a
    # partial aggregate, so only one small row per bucket and task is shuffled
    # and the event rows themselves cross the network once.
    last_fields = [F.col(c) for c in dict.fromkeys(order + lags)]
    per_bucket = tagged.groupBy(*keys, "_bucket").agg(
        F.count(F.lit(1)).alias("_bcnt"),
        F.max(F.struct(*last_fields)).alias("_blast"),
    )
    wb = Window.partitionBy(*keys).orderBy("_bucket")
    offsets = per_bucket.select(
        *keys,
        "_bucket",
        (F.sum("_bcnt").over(wb) - F.col("_bcnt")).alias("_off"),
        F.lag("_blast").over(wb).alias("_prev"),
        F.sum("_bcnt").over(Window.partitionBy(*keys)).alias(n),
    )
    out = local.join(offsets, [*keys, "_bucket"], "inner").withColumn(
        pos, F.col("_off") + F.col("_lpos")
    )
    for c in lags:
        out = out.withColumn(
            f"prev_{c}",
            F.when(F.col("_lpos") == 1, F.col("_prev").getField(c)).otherwise(F.col(f"_lag_{c}")),
        )
    return out.drop("_lpos", "_off", "_prev", *[f"_lag_{c}" for c in lags])


def attach(seq: DataFrame, values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join per-key ``values`` onto the rows of an ``ordered`` result.

    The values go first onto the small table of ``(key, bucket)`` pairs and
    then onto the rows by ``(key, bucket)``, which matches the rows' existing
    partitioning: no skewed join on a hot key.
    """
    keys = list(keys)
    buckets = seq.select(*keys, "_bucket").distinct()
    spread_values = buckets.join(values, keys, "left")
    return seq.join(spread_values, [*keys, "_bucket"], "left")


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    spread: str,
    values: Sequence[str],
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
    latest: Sequence[str] = (),
) -> DataFrame:
    """Add ``cum_<v>``: the sum of ``v`` over rows of the same key strictly before
    each row in ``order`` (rows must be unique in ``keys + order``), and for each
    ``v`` of ``latest`` the greatest value before it as ``last_<v>``.

    Hot keys are cut into contiguous ``spread`` ranges exactly as in
    :func:`ordered`; each bucket sums locally and a per-bucket table adds the
    totals of the buckets before it, so no task holds a whole hot key.
    """
    keys, order = list(keys), list(order)
    parts = {**{f"cum_{v}": (F.sum, v) for v in values}, **{f"last_{v}": (F.max, v) for v in latest}}
    tagged = _bucketed(df, keys, spread, rows_per_task)
    w = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = tagged.withColumns({f"_in_{name}": f(v).over(w) for name, (f, v) in parts.items()})
    totals = tagged.groupBy(*keys, "_bucket").agg(*[f(v).alias(f"_all_{name}") for name, (f, v) in parts.items()])
    wb = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_bucket", *[f(f"_all_{name}").over(wb).alias(f"_off_{name}") for name, (f, _) in parts.items()])
    out = local.join(offsets, [*keys, "_bucket"], "inner").withColumns({
        name: F.coalesce(f"_off_{name}", F.lit(0)) + F.coalesce(f"_in_{name}", F.lit(0)) if f is F.sum
        else F.greatest(f"_off_{name}", f"_in_{name}") for name, (f, _) in parts.items()})
    return out.drop("_bucket", *[f"{p}_{name}" for p in ("_in", "_off") for name in parts])


def group_median(df: DataFrame, keys: Sequence[str], value: str, name: str, rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """The median of ``value`` per key (mean of the middle two), from counts of equal values.

    No task holds all values of a key. Keys that are NULL or have no value are left out.
    """
    keys = list(keys)
    counts = df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_k"))
    below = running_total(counts, keys, [value], value, ["_k"], rows_per_task)
    sizes = counts.groupBy(*keys).agg(F.sum("_k").alias("_n"))
    at = lambda place: F.max(F.when((F.col("cum__k") <= place) & (place < F.col("cum__k") + F.col("_k")), F.col(value)))
    return below.join(sizes, keys).groupBy(*keys).agg(
        ((at(F.floor((F.col("_n") - 1) / 2)) + at(F.floor(F.col("_n") / 2))) / 2).alias(name))
