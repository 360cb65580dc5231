"""Metrics over prediction tables, computed as Spark aggregates.

Nothing here collects predictions to the driver: each metric is a grouped
aggregate (confusion counts, moments) or, for the exact ROC AUC, class counts
per distinct score followed by a skew-safe running sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.operators.sequence import running_total


def roc_auc(df: DataFrame, label: str, score: str, grp: str | None = None) -> DataFrame:
    """Exact ROC AUC (ties count half) per ``grp`` and once over all rows (``grp`` NULL).

    Rows with NULL label or score are dropped; NULL when a class is absent.
    """
    d = df.filter(F.col(label).isNotNull() & F.col(score).isNotNull())
    g = F.col(grp) if grp else F.lit(None).cast("int")
    counts = d.groupBy(g.alias("_g"), F.col(score).cast("double").alias("_s")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    overall = counts.groupBy("_s").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg")).select(
        F.lit(None).cast(counts.schema["_g"].dataType).alias("_g"), "_s", "pos", "neg", F.lit(True).alias("_all"))
    parts = overall
    if grp:
        parts = counts.filter(F.col("_g").isNotNull()).withColumn("_all", F.lit(False)).unionByName(overall)
    parts = parts.withColumn("_gk", F.coalesce(F.col("_g").cast("string"), F.lit("")))
    rt = running_total(parts, ["_all", "_gk"], ["_s"], "_s", ["neg"])
    agg = rt.groupBy("_all", "_gk").agg(
        F.first("_g").alias(grp or "grp"),
        F.sum(F.col("pos") * (F.col("cum_neg") + 0.5 * F.col("neg"))).alias("_num"),
        F.sum("pos").alias("_p"), F.sum("neg").alias("_n"))
    return agg.select(F.col(grp or "grp"),
                      F.when((F.col("_p") > 0) & (F.col("_n") > 0),
                             F.col("_num") / (F.col("_p") * F.col("_n"))).alias("auc"))


def classification_metrics(df: DataFrame, label: str, pred: str, prob: str, eps: float = 1e-15) -> DataFrame:
    """Per class: precision, recall, F1 (NULL when undefined); accuracy and log loss over all rows."""
    d = df.filter(F.col(label).isNotNull() & F.col(pred).isNotNull() & F.col(prob).isNotNull())
    y, p = F.col(label), F.col(pred)
    q = F.least(F.greatest(F.col(prob).cast("double"), F.lit(eps)), F.lit(1 - eps))
    aggs = [F.count(F.lit(1)).alias("_n"), F.count_if(y == p).alias("_hit"),
            F.avg(-F.log(F.when(y == 1, q).otherwise(1 - q))).alias("logloss")]
    for c in (0, 1):
        aggs += [F.count_if((y == c) & (p == c)).alias(f"_tp{c}"), F.count_if(p == c).alias(f"_pp{c}"),
                 F.count_if(y == c).alias(f"_ap{c}")]
    a = d.agg(*aggs)
    rows = []
    for c in (0, 1):
        prec = F.try_divide(F.col(f"_tp{c}").cast("double"), F.col(f"_pp{c}").cast("double"))
        rec = F.try_divide(F.col(f"_tp{c}").cast("double"), F.col(f"_ap{c}").cast("double"))
        f1 = F.try_divide(2 * prec * rec, prec + rec)
        rows.append(F.struct(F.lit(c).alias("class"), prec.alias("precision"), rec.alias("recall"), f1.alias("f1"),
                             (F.col("_hit") / F.col("_n")).alias("accuracy"), F.col("logloss")))
    return a.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def weighted_f_score(df: DataFrame, label: str, pred: str, positive: int = 0) -> DataFrame:
    """``100 * 5PR / (2P + 3R)`` with precision and recall of the ``positive`` class."""
    d = df.filter(F.col(label).isNotNull() & F.col(pred).isNotNull())
    y, p = F.col(label), F.col(pred)
    a = d.agg(F.count_if((y == positive) & (p == positive)).alias("tp"), F.count_if(p == positive).alias("pp"),
              F.count_if(y == positive).alias("ap"))
    prec = F.try_divide(F.col("tp").cast("double"), F.col("pp").cast("double"))
    rec = F.try_divide(F.col("tp").cast("double"), F.col("ap").cast("double"))
    return a.select(prec.alias("p"), rec.alias("r")).select(
        "p", "r", F.when(F.col("p") + F.col("r") > 0,
                         100 * 5 * F.col("p") * F.col("r") / (2 * F.col("p") + 3 * F.col("r"))).alias("score"))


def minmax_stretch(df: DataFrame, key: str, score: str) -> DataFrame:
    """``(score - min) / (max - min)``; 0 when max = min; NULL stays NULL."""
    row = df.agg(F.min(score).alias("lo"), F.max(score).alias("hi")).first()
    lo, hi = row["lo"], row["hi"]
    s = F.col(score).cast("double")
    if lo is None or hi == lo:
        scaled = F.when(s.isNotNull(), F.lit(0.0))
    else:
        scaled = (s - F.lit(float(lo))) / F.lit(float(hi - lo))
    return df.select(key, scaled.alias("scaled"))


def flagged(df: DataFrame, key: str, prob: str, threshold: float = 0.5) -> DataFrame:
    """Rows with ``prob < threshold`` and the total number of such rows on each."""
    hit = df.filter(F.col(prob) < threshold).select(key)
    n = hit.count()
    return hit.withColumn("flagged", F.lit(n).cast("long"))


def class_histogram(df: DataFrame, value: str, label: str, bins: int = 10) -> DataFrame:
    """Per class, an equal-width histogram over that class's own [min, max], last bin closed;
    with min = max every value falls in bin 1. Every bin is present (count 0 if empty)."""
    d = df.filter(F.col(value).isNotNull() & F.col(label).isNotNull()).select(
        F.col(label).cast("int").alias("label"), F.col(value).cast("double").alias("v"))
    rng = d.groupBy("label").agg(F.min("v").alias("lo_"), F.max("v").alias("hi_"))
    j = d.join(rng, "label")
    width = (F.col("hi_") - F.col("lo_")) / bins
    b = F.when(F.col("hi_") == F.col("lo_"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("v") - F.col("lo_")) / width) + 1, F.lit(bins))).cast("int")
    counts = j.groupBy("label", b.alias("bin")).agg(F.count(F.lit(1)).alias("cnt"))
    grid = rng.select("label", "lo_", "hi_", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    w = (F.col("hi_") - F.col("lo_")) / bins
    return grid.join(counts, ["label", "bin"], "left").select(
        "label", "bin", (F.col("lo_") + (F.col("bin") - 1) * w).alias("lo"), (F.col("lo_") + F.col("bin") * w).alias("hi"),
        F.coalesce(F.col("cnt"), F.lit(0)).cast("long").alias("cnt"))


def threshold_separation(df: DataFrame, value: str, label: str, alpha: float) -> DataFrame:
    """Share of each class's values above ``alpha`` and the absolute gap between the shares."""
    d = df.filter(F.col(value).isNotNull() & F.col(label).isNotNull())
    above = (F.col(value) > alpha).cast("double")
    a = d.agg(F.avg(F.when(F.col(label) == 0, above)).alias("share_0"),
              F.avg(F.when(F.col(label) == 1, above)).alias("share_1"))
    return a.select("share_0", "share_1", F.abs(F.col("share_0") - F.col("share_1")).alias("gap"))
