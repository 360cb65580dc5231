"""Model training, out-of-fold prediction, search and stacking with Spark MLlib.

Features stay as named double columns until the model boundary, where
:func:`assemble` imputes non-finite values and builds the vector. Every fit
is a distributed MLlib job; the driver only loops over folds, stages and
grid points and holds fitted models, never rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import Estimator
from pyspark.ml.classification import (GBTClassifier, LinearSVC, LogisticRegression, NaiveBayes,
                                       RandomForestClassifier)
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from kiln.functions.maths import finite_or
from kiln.operators.metrics import roc_auc
from kiln.operators.validation import with_folds
from kiln.sources.store import stored

FEATURES = "features"


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Names of numeric (integer, long, float, double, boolean) columns not in ``exclude``."""
    kinds = ("integer", "long", "double", "float", "short", "byte", "boolean")
    return [f.name for f in df.schema.fields if f.dataType.typeName() in kinds and f.name not in exclude]


def assemble(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = (), fill: float = 0.0) -> DataFrame:
    """``keep`` columns plus a ``features`` vector of ``cols`` with NULL, NaN and +-inf replaced by ``fill``
    (MLlib's tree learners reject NaN)."""
    filled = df.select(*keep, *[finite_or(F.col(c).cast("double"), fill).alias(c) for c in cols])
    return VectorAssembler(inputCols=list(cols), outputCol=FEATURES).transform(filled).select(*keep, FEATURES)


def named_vectors(df: DataFrame, key: str, exclude: Sequence[str] = (), keep: Sequence[str] = ()) -> tuple[DataFrame, list[str]]:
    """``key``, ``keep`` and a ``features`` vector of all numeric columns and all entries of map columns,
    with the features' names in vector order.

    Each distinct map key becomes a feature ``<column>=<key>``, sorted by name. Only the names
    are gathered; every row turns its own entries into a sparse vector where it lies.
    """
    columns = numeric_columns(df, (key, *exclude))
    maps = [f.name for f in df.schema.fields if isinstance(f.dataType, MapType)]
    dense = assemble(df, columns, keep=dict.fromkeys([key, *keep]))
    if not maps:
        return dense, columns

    def named(column: str) -> Column:
        return F.transform(F.map_entries(column), lambda e: F.struct(
            F.concat(F.lit(f"{column}="), e["key"].cast("string")).alias("name"), e["value"].cast("double").alias("value")))

    entries = F.concat(*[F.coalesce(named(c), F.array()) for c in maps])
    terms = sorted(r["name"] for r in df.select(F.explode(entries.getField("name")).alias("name")).distinct().collect())
    places = {name: i for i, name in enumerate(terms)}

    def sparse(parts):
        found = sorted((places[p["name"]], p["value"]) for p in parts)
        return Vectors.sparse(len(places), [i for i, _ in found], [v for _, v in found])

    both = assemble(df.withColumn("_sparse", F.udf(sparse, VectorUDT())(entries)), columns, keep=dict.fromkeys([key, *keep, "_sparse"]))
    both = both.withColumnRenamed(FEATURES, "_dense")
    return VectorAssembler(inputCols=["_dense", "_sparse"], outputCol=FEATURES).transform(both).select(*dense.columns), columns + terms


def classifier(kind: str, label: str = "label", seed: int = 7, **params) -> Estimator:
    """A binary classifier by name: gbt, rf, et (random trees without bootstrap), lr, nb, svc."""
    common = {"featuresCol": FEATURES, "labelCol": label}
    if kind == "gbt":
        return GBTClassifier(seed=seed, **{"maxIter": 20, "maxDepth": 4, "stepSize": 0.15, **common, **params})
    if kind == "rf":
        return RandomForestClassifier(seed=seed, **{"numTrees": 40, "maxDepth": 6, **common, **params})
    if kind == "et":
        return RandomForestClassifier(seed=seed, **{"numTrees": 40, "maxDepth": 6, "bootstrap": False,
                                                    "impurity": "entropy", **common, **params})
    if kind == "lr":
        return LogisticRegression(**{"maxIter": 100, "regParam": 0.01, **common, **params})
    if kind == "nb":
        return NaiveBayes(**{"modelType": "gaussian", **common, **params})
    if kind == "svc":
        return LinearSVC(**{"maxIter": 100, "regParam": 0.01, **common, **params})
    raise ValueError(f"unknown classifier {kind}")


def regressor(kind: str, label: str = "label", seed: int = 7, **params) -> Estimator:
    """A regressor by name: gbt, rf, ridge (``alpha`` penalty on summed squared error), huber."""
    common = {"featuresCol": FEATURES, "labelCol": label}
    if kind == "gbt":
        return GBTRegressor(seed=seed, **{"maxIter": 20, "maxDepth": 4, "stepSize": 0.15, **common, **params})
    if kind == "rf":
        return RandomForestRegressor(seed=seed, **{"numTrees": 40, "maxDepth": 6, **common, **params})
    if kind == "ridge":
        return LinearRegression(**{"regParam": 0.01, "elasticNetParam": 0.0, **common, **params})
    if kind == "huber":
        return LinearRegression(**{"loss": "huber", "regParam": 0.01, **common, **params})
    raise ValueError(f"unknown regressor {kind}")


def score_column(pred: DataFrame) -> DataFrame:
    """Probability of class 1 (or the raw margin for models without probabilities) as ``score``."""
    if "probability" in pred.columns:
        return pred.withColumn("score", vector_to_array("probability").getItem(1))
    return pred.withColumn("score", vector_to_array("rawPrediction").getItem(1))


def oof_predict(train: DataFrame, key: str, label: str, folds: DataFrame | None, make: Callable[[], Estimator],
                test: DataFrame | None = None, k: int | None = None,
                parallelism: int = 4) -> tuple[DataFrame, DataFrame]:
    """Out-of-fold predictions for labelled rows and fold-averaged predictions for ``test``.

    ``train`` and ``test`` carry ``key`` and ``features`` (``train`` also ``label``);
    ``folds`` maps ``key`` to ``fold``; without it, both are parts of a stored table
    and ``train`` has its ``fold``. Returns ``(predictions, fold_auc)``:
    predictions are ``(key, kind, pred)`` with kind 'oof' or 'test'; fold_auc has
    one AUC per fold and an overall row (fold NULL).
    """
    data = train.withColumn("label", F.col(label))
    if folds is not None:
        # Every fit reads its rows many times. Stored, they lie in as few files as their size needs,
        # so that small tables don't pay for many tiny tasks.
        data = stored(with_folds(data.select(key, "label", FEATURES), key, folds).hint("rebalance"), "training")
        test = test if test is None else stored(test.select(key, FEATURES).hint("rebalance"), "to_score")
    data, test = data.select(key, "label", FEATURES, "fold"), test if test is None else test.select(key, FEATURES)
    if k is None:
        k = data.agg(F.max("fold")).first()[0] + 1

    def fit_fold(f: int) -> DataFrame:
        est = make()
        model = est.copy({est.labelCol: "label"}).fit(data.filter(F.col("fold") != f))
        rows = data.filter(F.col("fold") == f).drop("fold")
        if test is not None:
            rows = rows.withColumn("kind", F.lit("oof")).unionByName(
                test.withColumn("kind", F.lit("test")), allowMissingColumns=True)
        else:
            rows = rows.withColumn("kind", F.lit("oof"))
        return stored(score_column(model.transform(rows)).select(key, "kind", F.lit(f).alias("fold"), "label", "score"), "fold_scores")

    # Fold fits are independent Spark jobs; submitting them from a few driver
    # threads keeps the cluster busy while each job waits on its stages.
    with ThreadPoolExecutor(max_workers=max(1, min(k, parallelism))) as pool:
        scored = stored(reduce(DataFrame.unionByName, pool.map(fit_fold, range(k))).hint("rebalance"), "scores")
    oof = scored.filter(F.col("kind") == "oof")
    preds = oof.select(key, "kind", F.col("score").alias("pred"))
    if test is not None:
        preds = preds.unionByName(scored.filter(F.col("kind") == "test").groupBy(key, "kind").agg(F.avg("score").alias("pred")))
    return preds, roc_auc(oof, "label", "score", "fold")


def cross_val_scores(per_fold: DataFrame, score: str = "auc") -> DataFrame:
    """Score per fold with the mean over folds and 2 x population standard deviation on every row."""
    folds = per_fold.filter(F.col("fold").isNotNull())
    s = folds.agg(F.avg(score).alias("mean"), (2 * F.stddev_pop(score)).alias("band")).first()
    return folds.select(F.col("fold").cast("int"), F.col(score).alias("score"),
                        F.lit(s["mean"]).alias("mean"), F.lit(s["band"]).alias("band"))


def grid_search(spark: SparkSession, est: Estimator, grid: Mapping[str, Sequence], data: DataFrame,
                label: str, fold_col: str = "fold", metric: str = "areaUnderROC", parallelism: int = 2):
    """Exhaustive cross-validated search over ``grid`` (parameter name to values) using
    the given fold column, then a refit on all rows. Returns ``(best_model, table)``
    where table has one row per grid point: its parameters as text and the mean metric."""
    builder = ParamGridBuilder()
    for name, values in grid.items():
        builder = builder.addGrid(est.getParam(name), list(values))
    maps = builder.build()
    if metric in ("areaUnderROC", "areaUnderPR"):
        ev = BinaryClassificationEvaluator(labelCol=label, metricName=metric)
    else:
        ev = RegressionEvaluator(labelCol=label, metricName=metric)
    cv = CrossValidator(estimator=est, estimatorParamMaps=maps, evaluator=ev, foldCol=fold_col,
                        parallelism=parallelism, seed=7)
    model = cv.fit(data)
    rows = [(", ".join(f"{p.name}={v}" for p, v in sorted(m.items(), key=lambda kv: kv[0].name)), float(s))
            for m, s in zip(maps, model.avgMetrics)]
    table = spark.createDataFrame(rows, "params string, metric double")
    return model.bestModel, table, ev.isLargerBetter()


def staged_search(spark: SparkSession, est: Estimator, stages: Sequence[Mapping[str, Sequence]], data: DataFrame,
                  label: str, fold_col: str = "fold", metric: str = "areaUnderROC") -> DataFrame:
    """Tune one parameter group at a time, fixing the best values before the next stage.
    Returns one row per stage and grid point with the metric and whether it won."""
    fixed: dict[str, object] = {}
    out = []
    for i, stage in enumerate(stages):
        current = est.copy({est.getParam(k): v for k, v in fixed.items()})
        _, table, larger = grid_search(spark, current, stage, data, label, fold_col, metric)
        rows = table.collect()
        best = (max if larger else min)(rows, key=lambda r: r["metric"])
        for part in best["params"].split(", "):
            name, value = part.split("=", 1)
            fixed[name] = type(stage[name][0])(value) if not isinstance(stage[name][0], bool) else value == "True"
        for r in rows:
            out.append((i, r["params"], r["metric"], r["params"] == best["params"]))
    return spark.createDataFrame(out, "stage int, params string, metric double, best boolean")


def importance_table(spark: SparkSession, models: Sequence, cols: Sequence[str], threshold: float = 0.0) -> DataFrame:
    """Per fold and feature, importance scaled so the fold's largest is 100; rows at or
    below ``threshold`` dropped; sorted by fold and importance descending."""
    rows = []
    for f, m in enumerate(models):
        imp = m.featureImportances.toArray()
        top = max(imp) if len(imp) and max(imp) > 0 else 1.0
        rows += [(f, c, float(100.0 * v / top)) for c, v in zip(cols, imp)]
    df = spark.createDataFrame(rows, "fold int, feature string, importance double")
    return df.filter(F.col("importance") > threshold).orderBy("fold", F.col("importance").desc(), "feature")

