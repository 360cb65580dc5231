"""Categorical encoders and scalers with explicit fit and transform steps.

Fitted state is a dictionary with one row per distinct value (or one row of
column moments), never the data itself. Dictionaries are numbered
range by range and attached with a join that adaptive execution turns into a
broadcast when the measured dictionary is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.operators.relational import positions


def fit_sorted_codes(df: DataFrame, col: str, clean: Column | None = None) -> DataFrame:
    """Dictionary ``(value, code)``: 0-based rank of each distinct non-NULL
    value in ascending (code-point) order."""
    v = clean if clean is not None else F.col(col)
    distinct = df.select(v.alias("value")).filter(F.col("value").isNotNull()).distinct()
    return positions(distinct, ["value"], "code").withColumn("code", F.col("code").cast("int"))


def first_seen_codes(df: DataFrame, col: str, order: Sequence[str]) -> DataFrame:
    """Dictionary ``(value, code)``: distinct values, NULL included, numbered from 0 by the first row
    in ``order`` that holds them. Later rows never change the codes of earlier ones."""
    first = df.groupBy(F.col(col).alias("value")).agg(F.min(F.struct(*order)).alias("first"))
    return positions(first, ["first"], "code").select("value", F.col("code").cast("int").alias("code"))


def apply_codes(df: DataFrame, value: Column, codes: DataFrame, name: str, missing: int = -1) -> DataFrame:
    """Attach the code of ``value``; NULL or unseen values get ``missing``."""
    tagged = df.withColumn("_value", value)
    joined = tagged.join(codes.withColumnRenamed("value", "_value").withColumnRenamed("code", name), "_value", "left")
    return joined.withColumn(name, F.coalesce(F.col(name), F.lit(missing)).cast("int")).drop("_value")


def _stacked(df: DataFrame, cols: Sequence[str], *keep: str) -> DataFrame:
    """One row per row and column of ``cols``, its value as text."""
    parts = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in cols)
    return df.select(*keep, F.expr(f"stack({len(cols)}, {parts}) AS (col, value)"))


def category_values(df: DataFrame, cols: Sequence[str]) -> dict[str, list]:
    """Distinct non-NULL values of each column, sorted, to name wide columns after."""
    rows = _stacked(df, cols).filter(F.col("value").isNotNull()).distinct().collect()
    out: dict[str, list] = {c: [] for c in cols}
    for r in rows:
        out[r["col"]].append(r["value"])
    return {c: sorted(v) for c, v in out.items()}


def one_hot_long(df: DataFrame, key: str, cols: Sequence[str], null_category: bool = True) -> DataFrame:
    """One row per entity, column and category: ``flag`` is 1 where the row's
    value equals the category. With ``null_category`` a ``'nan'`` category
    flags NULL. The categories stay a table with one row per column, however
    many there are; it is no larger than a single entity's output."""
    long = _stacked(df, cols, key)
    categories = long.groupBy("col").agg(F.collect_set("value").alias("values"))
    if null_category:
        categories = categories.withColumn("values", F.array_append("values", F.lit(None).cast("string")))
    return (long.join(F.broadcast(categories), "col").select(key, "col", "value", F.explode("values").alias("category"))
            .select(key, "col", F.coalesce("category", F.lit("nan")).alias("value"),
                    F.col("value").eqNullSafe(F.col("category")).cast("int").alias("flag")))


def one_hot_wide(df: DataFrame, values: dict[str, list], null_category: bool = True, drop: bool = True) -> DataFrame:
    """One 0/1 column ``col_value`` per category, none dropped; optional ``col_nan``."""
    cols = []
    for c, vals in values.items():
        v = F.col(c).cast("string")
        for val in vals:
            cols.append(F.coalesce((v == F.lit(val)).cast("int"), F.lit(0)).alias(f"{c}_{val}"))
        if null_category:
            cols.append(v.isNull().cast("int").alias(f"{c}_nan"))
    keep = [F.col(c) for c in df.columns if not (drop and c in values)]
    return df.select(*keep, *cols)


def fit_standardize(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """Column mean and population standard deviation (one-row aggregate)."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in cols}


def apply_standardize(df: DataFrame, stats: dict, prefix: str = "z_") -> list[Column]:
    """``(x - mean) / std``; a constant column gives 0 and NULL stays NULL."""
    out = []
    for c, (m, s) in stats.items():
        x = F.col(c).cast("double")
        if m is None:
            out.append(F.lit(None).cast("double").alias(f"{prefix}{c}"))
        elif not s:
            out.append(F.when(x.isNotNull(), F.lit(0.0)).alias(f"{prefix}{c}"))
        else:
            out.append(((x - F.lit(m)) / F.lit(s)).alias(f"{prefix}{c}"))
    return out


def cap_categories(df: DataFrame, col: str, k: int, other: str = "missing") -> tuple[DataFrame, Column]:
    """Keep the ``k`` most frequent values (ties by value ascending), not
    counting ``other``; everything else and NULL become ``other``.

    Returns the kept-value table (at most ``k`` rows, so broadcasting it is
    bounded by the parameter) and the expression to apply after joining it.
    """
    v = F.coalesce(F.col(col), F.lit(other))
    counts = df.select(v.alias("value")).filter(F.col("value") != other).groupBy("value").count()
    top = counts.orderBy(F.col("count").desc(), F.col("value")).limit(k).select("value", F.lit(True).alias("_keep"))
    return top, v


def apply_cap(df: DataFrame, col: str, kept: DataFrame, name: str, other: str = "missing") -> DataFrame:
    v = F.coalesce(F.col(col), F.lit(other))
    tagged = df.withColumn("_v", v)
    j = tagged.join(F.broadcast(kept.withColumnRenamed("value", "_v")), "_v", "left")
    return j.withColumn(name, F.when(F.col("_keep"), F.col("_v")).otherwise(F.lit(other))).drop("_v", "_keep")
