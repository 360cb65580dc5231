"""Premium-purchase propensity for travel users: the wide behaviour table, its
stored copy, and the fold-averaged score.

The wide table joins one-row-per-user blocks on ``userid``. Every block is a
grouped aggregate keyed by ``userid``, so the joins meet inputs that are
already hash-partitioned on that key; the ordered event sequence is built
and stored once, and all event blocks read it from there.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators import events, metrics, models, validation
from kiln.operators.relational import with_blocks
from kiln.plans import travel
from kiln.session import output_path
from kiln.sources import store
from kiln.sources.tables import read_table

USER = travel.USER
LABEL = "label"


def user_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """One wide behaviour row per ``order_future`` user: event-sequence, order,
    review and profile features; ``label`` is the purchase label (NULL to score)."""
    seq = store.stored(events.sequence(travel.actions(spark, root)), "event_sequence")
    acts = seq.select(USER, events.TYPE, events.TIME)
    nth = events.nth_events(seq)
    blocks = {
        "gap": events.gap_stats(seq),
        "edge": events.edge_gaps(seq),
        "nth": nth.select(USER, *[c for c in nth.columns if c.endswith("_type")]),
        "delta": events.nth_event_deltas(seq),
        "recent": events.recent_gap_parts(seq),
        "target": events.time_to_first_target(seq, wide=True),
        "steps": events.steps_since_last(seq, wide=True),
        "since": events.time_since_last(seq, wide=True),
        "tail": events.gaps_since_last(seq, wide=True),
        "mgap": events.mean_gap_by_type(seq, wide=True),
        "decay": events.decayed_sums(seq),
        "trail": events.trailing_counts(seq, wide=True),
        "span": events.activity_span(acts),
        "cal": events.boundary_calendar(acts),
        "prof": events.type_profile(acts, wide=True),
        "tspan": events.type_spans(acts, wide=True),
        "last": events.last_touch_deltas(acts).select(USER, *[f"d_{a}_{b}" for a, b in travel._LT_PAIRS]),
        "first": events.first_touch_deltas(acts).select(USER, *[f"f_{a}_{b}" for a, b in travel._FT_PAIRS]),
        "day": events.last_day_count(acts).select(USER, "last_day_events"),
        "orders": travel.order_conversion_stats(spark, root),
        "review": travel.review_features(spark, root),
        "profile": travel.profile_encoding(spark, root),
        "recency": travel.order_recency(spark, root).select(USER, "recency"),
        "latest": travel.latest_order_place(spark, root).select(USER, "order_type"),
    }
    users = read_table(spark, root, "order_future", [USER, "order_type"]).select(
        USER, F.col("order_type").cast("int").alias(LABEL)).dropDuplicates([USER])
    return with_blocks(users, blocks, USER)


def purchase_propensity_features(spark, root):
    """The wide per-user behaviour table for the premium-purchase model."""
    return user_feature_table(spark, root)


def _digest(root: str) -> str:
    return hashlib.sha1(root.encode()).hexdigest()[:12]


def stored_user_features(spark: SparkSession, root: str) -> DataFrame:
    """The user feature table stored in the shared folder, built only when missing or incomplete."""
    path = output_path(spark, "user_features", store.fingerprint(spark, root))
    return store.materialize(spark, path, lambda: user_feature_table(spark, root), columns=[USER, LABEL])


def user_feature_table_refresh(spark, root):
    """The stored per-user feature table: reused when complete, rebuilt otherwise."""
    return stored_user_features(spark, root)


def _oof(spark: SparkSession, root: str, k: int = 4, seed: int = 42):
    feats = stored_user_features(spark, root)
    cols = models.numeric_columns(feats, exclude=(USER, LABEL))
    folds = validation.assign_folds(feats.select(USER, LABEL), USER, LABEL, k, seed)
    data = store.stored(validation.with_folds(models.assemble(feats, cols, keep=[USER, LABEL]), USER, folds).hint("rebalance"), "user_vectors")
    train = data.filter(F.col(LABEL).isNotNull())
    test = data.filter(F.col(LABEL).isNull())
    return models.oof_predict(train, USER, LABEL, None, lambda: models.classifier("gbt", LABEL, seed=seed),
                              test=test, k=k)


def purchase_propensity_scoring(spark, root):
    """Score each unlabelled user's chance of buying the premium service: mean of four
    stratified fold models. Out-of-fold predictions and per-fold AUC are written beside
    the scores, which are written as CSV with a header."""
    out = output_path(spark, "purchase_propensity", _digest(root))
    preds, auc = _oof(spark, root)
    preds.write.mode("overwrite").parquet(f"{out}/predictions")
    auc.write.mode("overwrite").parquet(f"{out}/fold_auc")
    scored = spark.read.parquet(f"{out}/predictions").filter(F.col("kind") == "test").select(
        USER, F.col("pred").alias("score"))
    return store.write_csv(scored, f"{out}/scores")


def oof_predictions(spark, root):
    """Out-of-fold predictions for labelled users and fold-averaged predictions for the rest."""
    preds, _ = _oof(spark, root)
    return preds


def cross_val_scores(spark, root):
    """AUC of the propensity model on each of four folds, with the mean and two standard deviations."""
    _, auc = _oof(spark, root)
    return models.cross_val_scores(auc, "auc")


def holdout_split(spark, root, fraction: float = 0.2, seed: int = 42):
    """Seeded train / valid split of labelled users."""
    labelled = read_table(spark, root, "order_future", [USER, "order_type"]).filter(
        F.col("order_type").isNotNull())
    return validation.holdout_split(labelled, USER, fraction, seed)


HOLDOUT_SPLIT_SQL = f"""
SELECT userid, CASE WHEN ('0x' || substr(md5('42:' || CAST(userid AS VARCHAR)), 1, 8))::UBIGINT < {int(0.2 * 2 ** 32)}
                    THEN 'valid' ELSE 'train' END AS part
FROM order_future WHERE order_type IS NOT NULL
"""


def assign_folds(spark, root, k: int = 4, seed: int = 42):
    """Four stratified folds of the labelled users."""
    labelled = read_table(spark, root, "order_future", [USER, "order_type"])
    return validation.assign_folds(labelled, USER, "order_type", k, seed)


ASSIGN_FOLDS_SQL = """
SELECT userid, CAST((row_number() OVER (PARTITION BY order_type ORDER BY
         ('0x' || substr(md5('42:' || CAST(userid AS VARCHAR)), 1, 8))::UBIGINT,
         md5('42:' || CAST(userid AS VARCHAR)), userid) - 1) % 4 AS INTEGER) AS fold
FROM order_future WHERE order_type IS NOT NULL
"""


def roc_auc(spark, root):
    """Exact AUC of the funnel share (events of types 5-9 over all events) against the
    purchase label, overall and per birth-decade band."""
    acts = travel.actions(spark, root)
    score = acts.groupBy(USER).agg((F.count_if(F.col("action_type").between(5, 9)) / F.count(F.lit(1))).alias("score"))
    labels = read_table(spark, root, "order_future", [USER, "order_type"])
    grp = travel.profile_encoding(spark, root).select(USER, F.col("age_band").alias("grp"))
    rows = labels.filter("order_type IN (0, 1)").join(score, USER).join(grp, USER, "left").fillna(0, ["grp"])
    return metrics.roc_auc(rows, "order_type", "score", "grp")


ROC_AUC_SQL = """
WITH s AS (SELECT userid, count(*) FILTER (WHERE action_type BETWEEN 5 AND 9) / count(*) AS score
           FROM user_actions GROUP BY userid),
g AS (SELECT userid, CAST(CASE WHEN age IS NULL THEN 0
            WHEN regexp_extract(trim(age), '^\\s*(\\d+)\\s*后', 1) = '60' THEN 1
            WHEN regexp_extract(trim(age), '^\\s*(\\d+)\\s*后', 1) = '70' THEN 2
            WHEN regexp_extract(trim(age), '^\\s*(\\d+)\\s*后', 1) = '80' THEN 3
            WHEN regexp_extract(trim(age), '^\\s*(\\d+)\\s*后', 1) IN ('90', '00') THEN 4 ELSE 5 END AS INTEGER) AS grp
      FROM user_profiles),
r AS (SELECT coalesce(g.grp, 0) AS grp, o.order_type AS label, s.score FROM order_future o JOIN s USING (userid) LEFT JOIN g USING (userid)
      WHERE o.order_type IN (0, 1)),
p AS (SELECT a.grp, sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0 END) AS num,
             count(*) AS pairs
      FROM r a JOIN r b ON a.label = 1 AND b.label = 0 AND a.grp IS NOT DISTINCT FROM b.grp GROUP BY a.grp),
pa AS (SELECT sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0 END) / count(*) AS auc
       FROM r a JOIN r b ON a.label = 1 AND b.label = 0),
gs AS (SELECT DISTINCT grp FROM r WHERE grp IS NOT NULL)
SELECT gs.grp, p.num / p.pairs AS auc FROM gs LEFT JOIN p ON p.grp = gs.grp
UNION ALL SELECT NULL, (SELECT auc FROM pa)
"""
