"""Bot detection on mouse tracks: the stored per-track feature table, stacked
classifiers over ten stratified folds, flagged tracks, pseudo-labels, learning
curves and the per-class feature diagnostics.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators import metrics, models, validation
from kiln.operators import tracks as T
from kiln.operators.kernels import fourier_features
from kiln.plans.tracks import POINTS_SQL, parsed_tracks
from kiln.session import output_path
from kiln.sources import store
from kiln.sources.tables import read_table

KEY, LABEL = "id", "label"
#: Forests grow all trees at once, one job per level; boosting would need one job per tree, level and fold.
BASES = ("rf", "et", "lr")


def stored_track_features(spark: SparkSession, root: str) -> DataFrame:
    """One wide feature row per well-formed track, stored in the shared folder; malformed
    tracks are written to a quarantine table beside it."""
    base = output_path(spark, "track_features", store.fingerprint(spark, root))

    def build():
        raw = read_table(spark, root, "mouse_tracks", ["id", "trajectory", "aim", "label"])
        parsed = T.parse_tracks(raw)
        T.malformed(parsed).write.mode("overwrite").parquet(f"{base}/quarantine")
        return T.feature_table(T.well_formed(parsed))

    return store.materialize(spark, f"{base}/features", build, columns=[KEY, LABEL])


def track_feature_table(spark, root):
    """The stored wide per-track feature table (one row per well-formed track)."""
    return stored_track_features(spark, root)


def stack(train: DataFrame, test: DataFrame, k: int = 10, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Stack the base models: ``(id, prob)`` of ``test`` and the cross-validated AUC per model.

    Both tables hold ``id`` and a ``features`` vector, ``train`` also its ``label``. The meta-model learns
    from out-of-fold probabilities only.
    """
    folds = store.stored(validation.assign_folds(train, KEY, LABEL, k, seed), "folds")
    level1, aucs = None, []
    overall = lambda auc, name: auc.filter(F.col("fold").isNull()).select(F.lit(name).alias("model"), "auc")
    for name in BASES:
        preds, auc = models.oof_predict(train, KEY, LABEL, folds, lambda n=name: models.classifier(n, LABEL, seed=seed), test=test, k=k)
        aucs.append(overall(auc, name))
        p = preds.select(KEY, "kind", F.col("pred").alias(name))
        level1 = p if level1 is None else level1.join(p, [KEY, "kind"])
    level1 = store.stored(VectorAssembler(inputCols=list(BASES), outputCol=models.FEATURES).transform(level1).hint("rebalance"), "level1")
    meta_train = store.stored(level1.filter(F.col("kind") == "oof").join(train.select(KEY, LABEL), KEY).hint("rebalance"), "level1_labelled")
    meta = lambda: models.classifier("lr", LABEL, regParam=0.01, maxIter=20)
    _, meta_auc = models.oof_predict(meta_train, KEY, LABEL, folds, meta, k=k)
    aucs.append(overall(meta_auc, "stack"))
    scored = meta().fit(meta_train).transform(level1.filter(F.col("kind") == "test"))
    return models.score_column(scored).select(KEY, F.col("score").alias("prob")), reduce(DataFrame.unionByName, aucs)


def stacked_outputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The stacked model's test probabilities and per-model AUC, stored in the shared folder
    and reused as long as the tables stay the same."""
    out = output_path(spark, "bot_detection", store.fingerprint(spark, root))
    if not (store.is_complete(spark, f"{out}/scores") and store.is_complete(spark, f"{out}/cv_auc")):
        feats = stored_track_features(spark, root)
        data = models.assemble(feats, models.numeric_columns(feats, exclude=(KEY, LABEL)), keep=[KEY, LABEL])
        scores, report = stack(data.filter(F.col(LABEL).isNotNull()), data.filter(F.col(LABEL).isNull()))
        scores.write.mode("overwrite").parquet(f"{out}/scores")
        report.write.mode("overwrite").parquet(f"{out}/cv_auc")
    return spark.read.parquet(f"{out}/scores"), spark.read.parquet(f"{out}/cv_auc")


def bot_detection_scoring(spark, root):
    """Probability that each unlabelled well-formed track is human, from a logistic
    meta-model stacked over two kinds of random forests and a logistic regression
    trained on ten stratified folds. The feature table, per-model CV AUC and the
    scores are written to the shared folder."""
    return stacked_outputs(spark, root)[0]


def stacked_classifier(spark, root):
    """Cross-validated AUC of each base classifier and of the meta-model stacked on their
    out-of-fold probabilities."""
    return stacked_outputs(spark, root)[1]


def scored_tracks(spark: SparkSession, root: str) -> DataFrame:
    return stacked_outputs(spark, root)[0]


def flagged_bots(spark, root, threshold: float = 0.5):
    """Scored tracks whose probability of being human is below the threshold, with their count."""
    return metrics.flagged(scored_tracks(spark, root), KEY, "prob", threshold)


def expand_labels_of(labelled: DataFrame, unlabelled: DataFrame, zeros: DataFrame, ones: DataFrame,
                     key: str = KEY, label: str = LABEL) -> DataFrame:
    """Labelled rows plus unlabelled rows whose key is in exactly one of the id lists,
    labelled by that list; keys in both lists are left out."""
    marks = (zeros.select(key, F.lit(0).alias("_m")).unionByName(ones.select(key, F.lit(1).alias("_m")))
             .distinct().groupBy(key).agg(F.count(F.lit(1)).alias("_k"), F.max("_m").alias("_m")))
    extra = unlabelled.select(key).join(marks.filter(F.col("_k") == 1), key).select(key, F.col("_m").alias(label))
    return labelled.select(key, F.col(label).cast("int")).unionByName(extra.select(key, F.col(label).cast("int")))


def expand_labels(spark, root, low: float = 0.1, high: float = 0.9):
    """Training labels plus confidently scored tracks: probability of human at most
    ``low`` become bots (0), at least ``high`` humans (1)."""
    rows = read_table(spark, root, "mouse_tracks", [KEY, LABEL])
    probs = scored_tracks(spark, root)
    return expand_labels_of(rows.filter(F.col(LABEL).isNotNull()), rows.filter(F.col(LABEL).isNull()),
                            probs.filter(F.col("prob") <= low), probs.filter(F.col("prob") >= high))


def curved_margins(rows: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """Judge every labelled row by a margin classifier with a curved boundary that learned from the other folds.

    ``rows`` hold ``id``, ``label`` and ``features``; ``margin`` is positive on the side of label 1.
    """
    folds = store.stored(validation.assign_folds(rows, KEY, LABEL, k, seed), "folds")
    margins, _ = models.oof_predict(fourier_features(rows), KEY, LABEL, folds,
                                    lambda: models.classifier("svc", LABEL, regParam=1e-3, maxIter=40), k=k)
    return margins.join(folds, KEY).join(rows.select(KEY, LABEL), KEY).select(
        KEY, LABEL, "fold", F.col("pred").alias("margin"), (F.col("pred") > 0).cast("int").alias("pred"))


def curved_margin_classifier(spark, root):
    """Tell humans from bots by track statistics with a margin classifier whose boundary may be curved."""
    feats = stored_track_features(spark, root).filter(F.col(LABEL).isin(0, 1))
    return curved_margins(models.assemble(feats, models.numeric_columns(feats, exclude=(KEY, LABEL)), keep=[KEY, LABEL]))


def replayed_groups(parsed: DataFrame, least: int = 10) -> DataFrame:
    """Tracks that take the same steps as another one, from wherever and however fast."""
    steps = F.zip_with(F.slice("points", 2, F.size("points")), F.slice("points", 1, F.greatest(F.size("points") - 1, F.lit(0))),
                       lambda b, a: F.concat_ws(",", b["x"] - a["x"], b["y"] - a["y"]))
    rows = parsed.filter(F.size("points") >= least).select(KEY, LABEL, F.sha2(F.array_join(steps, ";"), 256).alias("steps"))
    groups = rows.groupBy("steps").agg(F.min(KEY).alias("first_id"), F.count(F.lit(1)).alias("tracks"),
                                       F.count_if(F.col(LABEL) == 0).alias("bots"), F.count_if(F.col(LABEL) == 1).alias("humans"))
    return rows.join(groups.filter("tracks > 1"), "steps").select(KEY, "first_id", "tracks", "bots", "humans")


def replayed_tracks(spark, root):
    """Tracks that repeat another track's movement, as bots do when they replay a recording."""
    return replayed_groups(parsed_tracks(spark, root))


def marked_splits(data: DataFrame, splits: int) -> DataFrame:
    """``data`` with its ``part_<s>`` and its ``place_<s>`` from 0 to 1 in each seeded holdout split ``s``.

    Model fits read their rows many times. Marked once for all splits and stored, the rows need no join
    or shuffle when they are read again.
    """
    marks = [c for s in range(splits) for c in (validation.holdout_part(KEY, 0.2, 100 + s).alias(f"part_{s}"),
                                                (validation.key_hash(KEY, 200 + s)[1] / F.lit(2.0 ** 32)).alias(f"place_{s}"))]
    return store.stored(data.join(data.select(KEY, *marks), KEY).hint("rebalance"), "marked_splits")


def learning_curve(spark, root, sizes=(0.1, 0.325, 0.55, 0.775, 1.0), splits: int = 3):
    """Training and validation AUC of boosted trees at five training sizes, each over
    ``splits`` seeded holdout splits: mean and population std per size."""
    feats = stored_track_features(spark, root)
    cols = models.numeric_columns(feats, exclude=(KEY, LABEL))
    data = models.assemble(feats.filter(F.col(LABEL).isNotNull()), cols, keep=[KEY, LABEL])
    data = marked_splits(data, splits)
    rows = []
    for s in range(splits):
        train_all = data.filter(F.col(f"part_{s}") == "train")
        valid = data.filter(F.col(f"part_{s}") == "valid")
        for size in sizes:
            train = train_all.filter(F.col(f"place_{s}") < size)
            m = models.classifier("gbt", LABEL, maxIter=20).fit(train)
            tr = metrics.roc_auc(models.score_column(m.transform(train)), LABEL, "score").first()["auc"]
            va = metrics.roc_auc(models.score_column(m.transform(valid)), LABEL, "score").first()["auc"]
            rows.append((float(size), s, tr, va))
    df = spark.createDataFrame(rows, "size double, split int, train_auc double, valid_auc double")
    return df.groupBy("size").agg(
        F.avg("train_auc").alias("train_mean"), F.stddev_pop("train_auc").alias("train_std"),
        F.avg("valid_auc").alias("valid_mean"), F.stddev_pop("valid_auc").alias("valid_std")).orderBy("size")


# --- diagnostics on a rule score ------------------------------------------------------------------
#
# These queries read simple, reproducible scores, so that they show how well one
# measure of a track separates humans from bots.

def length_scores(parsed: DataFrame) -> DataFrame:
    """Probability of being human by length: n / (n + 20) for a track of n points."""
    n = F.size("points")
    rows = parsed.filter((n > 0) & F.col(LABEL).isin(0, 1)).select(KEY, LABEL, (n / (n + 20)).alias("prob"))
    return rows.withColumn("pred", (F.col("prob") >= 0.5).cast("int"))


def _distinct_scores(spark: SparkSession, root: str) -> DataFrame:
    parsed = parsed_tracks(spark, root)
    return T.distinct_point_ratio(parsed).join(parsed.select(KEY, LABEL), KEY)


def classification_metrics(spark, root):
    """Accuracy, per-class precision, recall, F1 and log loss of telling humans by track length."""
    return metrics.classification_metrics(length_scores(parsed_tracks(spark, root)), LABEL, "pred", "prob")


def weighted_f_score(spark, root):
    """The bot-class competition score of telling humans by track length."""
    return metrics.weighted_f_score(length_scores(parsed_tracks(spark, root)), LABEL, "pred", positive=0)


def minmax_stretch(spark, root):
    """The mean step length of each track rescaled to [0, 1]."""
    d = T.step_distance_stats(parsed_tracks(spark, root))
    return metrics.minmax_stretch(d, KEY, "dist_mean")


def class_histogram(spark, root, bins: int = 10):
    """Per class, a 10-bin histogram of the mean step length over that class's range."""
    parsed = parsed_tracks(spark, root)
    d = T.step_distance_stats(parsed).join(parsed.select(KEY, LABEL), KEY)
    return metrics.class_histogram(d, "dist_mean", LABEL, bins)


def threshold_separation(spark, root, alpha: float = 0.9):
    """Share of each class whose distinct-position ratio exceeds ``alpha``, and the gap."""
    return metrics.threshold_separation(_distinct_scores(spark, root), "ratio", LABEL, alpha)


def _sql_with(body: str) -> str:
    return POINTS_SQL + body


_LENGTH_SQL = """
, rs AS (SELECT id, any_value(label) AS label, count(*) / (count(*) + 20) AS prob,
                CAST(count(*) / (count(*) + 20) >= 0.5 AS INTEGER) AS pred FROM pts GROUP BY id)
"""

_DISTINCT_SQL = """
, rs AS (SELECT id, any_value(label) AS label, CAST(count(DISTINCT (x, y)) AS DOUBLE) / count(*) AS prob FROM pts GROUP BY id)
"""

CLASSIFICATION_METRICS_SQL = _sql_with(_LENGTH_SQL + """
, r AS (SELECT * FROM rs WHERE label IS NOT NULL),
c AS (SELECT * FROM (VALUES (0), (1)) v(class)),
a AS (SELECT count(*) FILTER (WHERE label = pred) / count(*) AS accuracy,
             avg(-ln(CASE WHEN label = 1 THEN least(greatest(prob, 1e-15), 1 - 1e-15)
                          ELSE 1 - least(greatest(prob, 1e-15), 1 - 1e-15) END)) AS logloss FROM r),
m AS (SELECT c.class,
             count(*) FILTER (WHERE r.label = c.class AND r.pred = c.class) AS tp,
             count(*) FILTER (WHERE r.pred = c.class) AS pp, count(*) FILTER (WHERE r.label = c.class) AS ap
      FROM c CROSS JOIN r GROUP BY c.class),
pr AS (SELECT class, CASE WHEN pp > 0 THEN tp / pp END AS precision, CASE WHEN ap > 0 THEN tp / ap END AS recall FROM m)
SELECT CAST(class AS INTEGER) AS class, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1,
       a.accuracy, a.logloss
FROM pr CROSS JOIN a
""")

WEIGHTED_F_SCORE_SQL = _sql_with(_LENGTH_SQL + """
, m AS (SELECT count(*) FILTER (WHERE label = 0 AND pred = 0) AS tp, count(*) FILTER (WHERE pred = 0) AS pp,
               count(*) FILTER (WHERE label = 0) AS ap FROM rs WHERE label IS NOT NULL),
pr AS (SELECT CASE WHEN pp > 0 THEN tp / pp END AS p, CASE WHEN ap > 0 THEN tp / ap END AS r FROM m)
SELECT p, r, CASE WHEN p + r > 0 THEN 100 * 5 * p * r / (2 * p + 3 * r) END AS score FROM pr
""")

_DIST_SQL = """
, dm AS (SELECT id, any_value(label) AS label, avg(sqrt(dx * dx + dy * dy)) AS v FROM d GROUP BY id)
"""

MINMAX_STRETCH_SQL = _sql_with(_DIST_SQL + """
SELECT id, CASE WHEN v IS NULL THEN NULL
                WHEN max(v) OVER () = min(v) OVER () THEN 0.0
                ELSE (v - min(v) OVER ()) / (max(v) OVER () - min(v) OVER ()) END AS scaled FROM dm
""")

CLASS_HISTOGRAM_SQL = _sql_with(_DIST_SQL + """
, x AS (SELECT label, v FROM dm WHERE v IS NOT NULL AND label IS NOT NULL),
r AS (SELECT label, min(v) AS lo_, max(v) AS hi_ FROM x GROUP BY label),
b AS (SELECT x.label, CASE WHEN r.hi_ = r.lo_ THEN 1
                           ELSE least(CAST(floor((x.v - r.lo_) / ((r.hi_ - r.lo_) / 10)) AS BIGINT) + 1, 10) END AS bin
      FROM x JOIN r USING (label)),
c AS (SELECT label, bin, count(*) AS cnt FROM b GROUP BY 1, 2),
g AS (SELECT r.label, CAST(k AS INTEGER) AS bin, r.lo_, r.hi_ FROM r CROSS JOIN range(1, 11) t(k))
SELECT CAST(g.label AS INTEGER) AS label, g.bin, g.lo_ + (g.bin - 1) * (g.hi_ - g.lo_) / 10 AS lo,
       g.lo_ + g.bin * (g.hi_ - g.lo_) / 10 AS hi, coalesce(c.cnt, 0) AS cnt
FROM g LEFT JOIN c ON c.label = g.label AND c.bin = g.bin
""")

REPLAYED_TRACKS_SQL = _sql_with("""
, s AS (SELECT id, any_value(label) AS label, list((dx, dy) ORDER BY pos) AS steps FROM d GROUP BY id HAVING count(*) >= 10),
g AS (SELECT steps, min(id) AS first_id, count(*) AS tracks, count(*) FILTER (WHERE label = 0) AS bots,
             count(*) FILTER (WHERE label = 1) AS humans FROM s GROUP BY steps HAVING count(*) > 1)
SELECT id, first_id, tracks, bots, humans FROM s JOIN g USING (steps)
""")

THRESHOLD_SEPARATION_SQL = _sql_with(_DISTINCT_SQL + """
, s AS (SELECT avg(CASE WHEN prob > 0.9 THEN 1.0 ELSE 0.0 END) FILTER (WHERE label = 0) AS share_0,
               avg(CASE WHEN prob > 0.9 THEN 1.0 ELSE 0.0 END) FILTER (WHERE label = 1) AS share_1 FROM rs
        WHERE label IS NOT NULL AND prob IS NOT NULL)
SELECT share_0, share_1, abs(share_0 - share_1) AS gap FROM s
""")
