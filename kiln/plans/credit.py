"""Consumer-loan jobs: clean applications, roll six child tables up to one row
per application, encode, and build the wide feature table for scoring.

Every roll-up reduces a child table with one grouped aggregate before any
join, so joins only ever see one row per applicant on the child side.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.maths import safe_div, safe_ln
from kiln.functions.moments import array_moments
from kiln.operators import correlation, encoders, rollups
from kiln.operators.relational import null_safe_ne, with_blocks
from kiln.operators.sequence import group_median, running_total
from kiln.session import fresh_path
from kiln.sources.store import stored
from kiln.sources.tables import read_table

KEY = "sk_id_curr"
NO_DATE = 365243
EXT = ["ext_source_1", "ext_source_2", "ext_source_3"]
DOCS = [f"flag_document_{i}" for i in range(2, 9)]
CATEGORICAL = ["code_gender", "organization_type", "flag_own_car", "flag_own_realty"]
NUMERIC = ["amt_income_total", "amt_credit", "amt_annuity", "amt_goods_price", "days_birth", "days_employed",
           "days_registration", "days_id_publish", "days_last_phone_change", "own_car_age", *EXT]


def applications(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "loan_applications")


# --- applications ------------------------------------------------------------------------------

def without_sentinel(app: DataFrame) -> DataFrame:
    """Turn the no-date sentinel into NULL."""
    return app.withColumn("days_employed", F.nullif(F.col("days_employed").cast("double"), F.lit(float(NO_DATE))))


def clean_applications(app: DataFrame) -> DataFrame:
    """Drop unknown gender (NULL survives) and turn the no-date sentinel into NULL."""
    return without_sentinel(app.filter(null_safe_ne("code_gender", "XNA")))


def core_ratios(app: DataFrame) -> list:
    m = array_moments(F.array(*[F.col(c).cast("double") for c in EXT]))
    return [
        safe_div("days_employed", "days_birth").alias("employed_to_birth"),
        safe_div("amt_income_total", "amt_credit").alias("income_to_credit"),
        safe_div("amt_annuity", "amt_income_total").alias("annuity_to_income"),
        safe_div("amt_credit", "amt_annuity").alias("credit_to_annuity"),
        safe_div("amt_credit", "amt_goods_price").alias("credit_to_goods"),
        safe_div(F.col("amt_income_total"), F.col("cnt_children") + 1).alias("income_per_person"),
        m["mean"].alias("ext_mean"),
        m["std"].alias("ext_std"),
        sum(F.coalesce(F.col(c), F.lit(0)) for c in DOCS).cast("int").alias("doc_count"),
    ]


def application_cleaning(spark, root):
    """Cleaned applications with core ratios, the external score mean and spread and the document count."""
    app = clean_applications(applications(spark, root))
    return app.select(KEY, "days_employed", *core_ratios(app))


APPLICATION_CLEANING_SQL = """
WITH a AS (SELECT * REPLACE (CASE WHEN days_employed = 365243 THEN NULL ELSE days_employed END AS days_employed)
           FROM loan_applications WHERE code_gender IS DISTINCT FROM 'XNA'),
e AS (SELECT sk_id_curr, list_filter([ext_source_1, ext_source_2, ext_source_3], lambda x: x IS NOT NULL) AS xs FROM a)
SELECT a.sk_id_curr, CAST(a.days_employed AS DOUBLE) AS days_employed,
       a.days_employed / NULLIF(a.days_birth, 0) AS employed_to_birth,
       a.amt_income_total / NULLIF(a.amt_credit, 0) AS income_to_credit,
       a.amt_annuity / NULLIF(a.amt_income_total, 0) AS annuity_to_income,
       a.amt_credit / NULLIF(a.amt_annuity, 0) AS credit_to_annuity,
       a.amt_credit / NULLIF(a.amt_goods_price, 0) AS credit_to_goods,
       a.amt_income_total / NULLIF(1 + a.cnt_children, 0) AS income_per_person,
       CASE WHEN len(e.xs) > 0 THEN list_avg(e.xs) END AS ext_mean,
       CASE WHEN len(e.xs) > 1 THEN list_stddev_samp(e.xs) END AS ext_std,
       CAST(coalesce(flag_document_2, 0) + coalesce(flag_document_3, 0) + coalesce(flag_document_4, 0)
            + coalesce(flag_document_5, 0) + coalesce(flag_document_6, 0) + coalesce(flag_document_7, 0)
            + coalesce(flag_document_8, 0) AS INTEGER) AS doc_count
FROM a JOIN e USING (sk_id_curr)
"""

#: Columns whose ratios can mean something: money, spans of days, outside scores.
AMOUNTS = ["amt_income_total", "amt_credit", "amt_annuity", "amt_goods_price"]
SPANS = ["days_birth", "days_employed", "days_registration", "days_id_publish", "days_last_phone_change"]

#: Every pair within a group, and money by age and by time in the job.
LOG_RATIOS = [*combinations(AMOUNTS, 2), *combinations(SPANS, 2), *combinations(EXT, 2), *product(AMOUNTS, SPANS[:2])]


def log_ratio_columns(app: DataFrame) -> list:
    """``log_<a>_by_<b>`` for each pair of :data:`LOG_RATIOS`, from the sizes of both values (days
    count backwards), and ``log_ext_mean``; NULL where a value is missing or zero. ``app`` must carry ``_ext_mean``."""
    cols = [safe_ln(safe_div(F.abs(F.col(a)), F.abs(F.col(b)))).alias(f"log_{a}_by_{b}") for a, b in LOG_RATIOS]
    return [*cols, safe_ln("_ext_mean").alias("log_ext_mean")]


def with_ext_mean(app: DataFrame) -> DataFrame:
    return app.withColumn("_ext_mean", array_moments(F.array(*[F.col(c).cast("double") for c in EXT]))["mean"])


def log_ratio_features(spark, root):
    """About thirty log-ratio features of application amounts and days (cleaned applications)."""
    app = with_ext_mean(clean_applications(applications(spark, root)))
    return app.select(KEY, *log_ratio_columns(app))


def _log_ratio_sql() -> str:
    parts = [f"CASE WHEN {a} <> 0 AND {b} <> 0 THEN ln(abs({a}) / abs({b})) END AS log_{a}_by_{b}" for a, b in LOG_RATIOS]
    parts.append("CASE WHEN m > 0 THEN ln(m) END AS log_ext_mean")
    return ("WITH a AS (SELECT * REPLACE (CASE WHEN days_employed = 365243 THEN NULL ELSE days_employed END AS days_employed), "
            "list_avg(list_filter([ext_source_1, ext_source_2, ext_source_3], lambda x: x IS NOT NULL)) AS m "
            "FROM loan_applications WHERE code_gender IS DISTINCT FROM 'XNA') SELECT sk_id_curr, "
            + ", ".join(parts) + " FROM a")


LOG_RATIO_FEATURES_SQL = _log_ratio_sql()


def org_income_median(spark, root):
    """Each application with the median income of its organisation type and its ratio to it."""
    app = applications(spark, root).select(KEY, "organization_type", "amt_income_total")
    med = group_median(app, ["organization_type"], "amt_income_total", "org_income_median")
    return app.join(med, "organization_type", "left").select(
        KEY, "organization_type", "org_income_median",
        safe_div("amt_income_total", "org_income_median").alias("income_to_org_median"))


ORG_INCOME_MEDIAN_SQL = """
WITH m AS (SELECT organization_type, median(amt_income_total) AS org_income_median FROM loan_applications GROUP BY 1)
SELECT a.sk_id_curr, a.organization_type, m.org_income_median,
       a.amt_income_total / NULLIF(m.org_income_median, 0) AS income_to_org_median
FROM loan_applications a LEFT JOIN m ON m.organization_type IS NOT DISTINCT FROM a.organization_type
"""


def one_hot(spark, root):
    """Long-form one-hot flags of the application's string columns, with a 'nan' category."""
    app = applications(spark, root).select(KEY, *CATEGORICAL)
    return encoders.one_hot_long(app, KEY, CATEGORICAL, null_category=True)


ONE_HOT_SQL = " UNION ALL ".join(
    f"""SELECT a.sk_id_curr, '{c}' AS col, v.value,
       CAST(CASE WHEN v.value = 'nan' THEN a.{c} IS NULL ELSE coalesce(a.{c} = v.value, false) END AS INTEGER) AS flag
FROM loan_applications a CROSS JOIN (SELECT DISTINCT {c} AS value FROM loan_applications WHERE {c} IS NOT NULL
                                      UNION SELECT 'nan') v"""
    for c in CATEGORICAL)


def standardize(spark, root, cols=("amt_income_total", "amt_credit", "days_birth")):
    """Columns standardised by their mean and population standard deviation."""
    app = applications(spark, root).select(KEY, *cols)
    stats = encoders.fit_standardize(app, cols)
    return app.select(KEY, *encoders.apply_standardize(app, stats))


STANDARDIZE_SQL = "SELECT sk_id_curr, " + ", ".join(
    f"CASE WHEN stddev_pop({c}) OVER () = 0 THEN CASE WHEN {c} IS NOT NULL THEN 0.0 END "
    f"ELSE ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () END AS z_{c}"
    for c in ("amt_income_total", "amt_credit", "days_birth")) + " FROM loan_applications"

ROW_STAT_COLS = ["ext_source_1", "ext_source_2", "ext_source_3", "amt_annuity", "amt_goods_price"]


def row_stats(spark, root, cols=tuple(ROW_STAT_COLS)):
    """Per application, moments across a set of numeric columns, skipping missing values."""
    app = applications(spark, root).select(KEY, *cols)
    m = array_moments(F.array(*[F.col(c).cast("double") for c in cols]))
    return app.select(KEY, *[m[k].cast("double").alias(k) for k in
                             ("mean", "median", "max", "min", "std", "sum", "skew", "kurt")])


ROW_STATS_SQL = """
WITH l AS (SELECT sk_id_curr, list_filter([ext_source_1, ext_source_2, ext_source_3, amt_annuity, amt_goods_price],
                                          lambda x: x IS NOT NULL) AS xs FROM loan_applications),
m AS (SELECT sk_id_curr, xs, len(xs) AS n, CASE WHEN len(xs) > 0 THEN list_avg(xs) END AS mu FROM l),
c AS (SELECT *, list_sum(list_transform(xs, lambda x: (x - mu) ^ 2)) AS s2,
             list_sum(list_transform(xs, lambda x: (x - mu) ^ 3)) AS s3,
             list_sum(list_transform(xs, lambda x: (x - mu) ^ 4)) AS s4 FROM m)
SELECT sk_id_curr, mu AS mean, CASE WHEN n > 0 THEN list_median(xs) END AS median,
       list_max(xs) AS max, list_min(xs) AS min,
       CASE WHEN n > 1 THEN sqrt(s2 / (n - 1)) END AS std,
       CASE WHEN n > 0 THEN list_sum(xs) END AS sum,
       CASE WHEN n < 3 THEN NULL WHEN s2 = 0 THEN 0.0
            ELSE ((s3 / n) / pow(s2 / n, 1.5)) * sqrt(n * (n - 1)) / (n - 2) END AS skew,
       CASE WHEN n < 4 THEN NULL WHEN s2 = 0 THEN 0.0
            ELSE ((n + 1) * ((s4 / n) / pow(s2 / n, 2) - 3) + 6) * (n - 1) / ((n - 2) * (n - 3)) END AS kurt
FROM c
"""


def correlation_matrix(spark, root):
    """Pearson correlation of the double application columns over pairwise-complete rows."""
    app = applications(spark, root)
    cols = [f.name for f in app.schema.fields if f.dataType.typeName() == "double"]
    return correlation.correlation_long(app.select(*cols), cols)


def _corr_sql() -> str:
    cols = NUMERIC
    sel = ", ".join(f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
                    f"CASE WHEN count({a}) FILTER (WHERE {b} IS NOT NULL) < 2 THEN NULL "
                    f"WHEN var_pop({a}) FILTER (WHERE {b} IS NOT NULL) = 0 OR var_pop({b}) FILTER (WHERE {a} IS NOT NULL) = 0 THEN NULL "
                    f"ELSE corr({a}, {b}) END AS corr FROM loan_applications" for a in cols for b in cols)
    return sel.replace(", SELECT", " UNION ALL SELECT")


CORRELATION_MATRIX_SQL = _corr_sql()


def prune_collinear(spark, root, threshold: float = 0.85):
    """Greedy, in column order: drop a column whose correlation with a kept earlier column exceeds the threshold."""
    app = applications(spark, root)
    cols = [f.name for f in app.schema.fields if f.dataType.typeName() == "double"]
    corr = correlation.correlation_long(app.select(*cols), cols)
    return correlation.prune_collinear(spark, corr, cols, threshold)


def scoring_drift(spark, root):
    """How far each application column differs between labelled and unlabelled applications.

    Shares of missing values, and a distance from 0 (equal distributions) to 1: the largest gap
    between the cumulative shares of a numeric column, half the summed gaps of a text column's shares.
    """
    app = without_sentinel(applications(spark, root))
    fields = {f.name: f.dataType.typeName() == "string" for f in app.schema.fields if f.name not in (KEY, "target")}
    cells = F.array(*[F.struct(F.lit(c).alias("col"), (F.lit(None) if text else F.col(c)).cast("double").alias("num"),
                               (F.col(c) if text else F.lit(None)).cast("string").alias("txt")) for c, text in fields.items()])
    known = F.col("target").isNotNull()
    counts = stored(app.select(known.alias("known"), F.explode(cells).alias("c")).groupBy("c.col", "c.num", "c.txt").agg(
        F.count_if("known").alias("a"), F.count_if(~F.col("known")).alias("b")), "column_values")
    missing = F.col("num").isNull() & F.col("txt").isNull()
    sums = counts.groupBy("col").agg(*[e for g in "ab" for e in (
        F.sum(g).alias(f"all_{g}"), F.coalesce(F.sum(F.when(missing, F.col(g))), F.lit(0)).alias(f"missing_{g}"))])
    share = lambda n, g: F.try_divide(n, F.col(f"all_{g}") - F.col(f"missing_{g}"))
    ranked = running_total(counts.filter("num IS NOT NULL"), ["col"], ["num"], "num", ["a", "b"]).join(F.broadcast(sums), "col")
    steps = ranked.groupBy("col").agg(F.max(F.abs(
        share(F.col("cum_a") + F.col("a"), "a") - share(F.col("cum_b") + F.col("b"), "b"))).alias("distance"))
    words = counts.filter("txt IS NOT NULL").join(F.broadcast(sums), "col").groupBy("col").agg(
        (F.sum(F.abs(share(F.col("a"), "a") - share(F.col("b"), "b"))) / 2).alias("distance"))
    columns = spark.range(1).select(F.explode(F.array(*map(F.lit, fields))).alias("col"))
    return columns.join(sums, "col", "left").join(steps.unionByName(words), "col", "left").select(
        "col", F.try_divide("missing_a", "all_a").alias("labelled_missing"),
        F.try_divide("missing_b", "all_b").alias("unlabelled_missing"), "distance")


_TEXT_COLUMNS = CATEGORICAL
_NUMBER_COLUMNS = [*NUMERIC, "cnt_children", *DOCS]
SCORING_DRIFT_SQL = "WITH l AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS col, target IS NOT NULL AS k, " + (f"NULL::DOUBLE AS num, {c} AS txt" if c in _TEXT_COLUMNS else
    f"CAST({f'NULLIF({c}, {NO_DATE})' if c == 'days_employed' else c} AS DOUBLE) AS num, NULL::VARCHAR AS txt")
    + " FROM loan_applications" for c in [*_TEXT_COLUMNS, *_NUMBER_COLUMNS]) + """),
m AS (SELECT col, avg(CASE WHEN num IS NULL AND txt IS NULL THEN 1.0 ELSE 0.0 END) FILTER (WHERE k) AS labelled_missing,
             avg(CASE WHEN num IS NULL AND txt IS NULL THEN 1.0 ELSE 0.0 END) FILTER (WHERE NOT k) AS unlabelled_missing
      FROM l GROUP BY col),
v AS (SELECT col, num, txt, count(*) FILTER (WHERE k) AS a, count(*) FILTER (WHERE NOT k) AS b FROM l
      WHERE num IS NOT NULL OR txt IS NOT NULL GROUP BY ALL),
s AS (SELECT *, a / NULLIF(sum(a) OVER (PARTITION BY col), 0) AS pa, b / NULLIF(sum(b) OVER (PARTITION BY col), 0) AS pb FROM v),
c AS (SELECT *, abs(sum(pa) OVER (PARTITION BY col ORDER BY num) - sum(pb) OVER (PARTITION BY col ORDER BY num)) AS gap FROM s)
SELECT m.col, labelled_missing, unlabelled_missing,
       CASE WHEN count(txt) > 0 THEN sum(abs(pa - pb)) / 2 ELSE max(gap) END AS distance
FROM m LEFT JOIN c USING (col) GROUP BY ALL
"""


# --- child tables --------------------------------------------------------------------------------

def bureau_rollup_of(bureau: DataFrame) -> DataFrame:
    active = F.col("credit_active") == "Active"
    closed = F.col("credit_active") == "Closed"
    return bureau.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("credits"),
        F.min("days_credit").cast("double").alias("days_credit_min"),
        F.max("days_credit").cast("double").alias("days_credit_max"),
        F.avg("days_credit").alias("days_credit_mean"),
        F.coalesce(F.sum("amt_credit_sum_debt"), F.lit(0.0)).alias("debt_sum"),
        F.max("credit_day_overdue").cast("double").alias("overdue_max"),
        F.avg(F.coalesce(active, F.lit(False)).cast("double")).alias("active_share"),
        F.count_if(active).alias("active_count"),
        F.avg(F.when(active, F.col("amt_credit_sum"))).alias("active_credit_sum_mean"),
        F.count_if(closed).alias("closed_count"),
        F.avg(F.when(closed, F.col("amt_credit_sum"))).alias("closed_credit_sum_mean"),
    )


def bureau_rollup(spark, root):
    """Per applicant, statistics of their bureau credits, overall and for active and closed ones."""
    return bureau_rollup_of(read_table(spark, root, "bureau_loans"))


BUREAU_ROLLUP_SQL = """
SELECT sk_id_curr, count(*) AS credits, CAST(min(days_credit) AS DOUBLE) AS days_credit_min,
       CAST(max(days_credit) AS DOUBLE) AS days_credit_max, avg(days_credit) AS days_credit_mean,
       coalesce(sum(amt_credit_sum_debt), 0.0) AS debt_sum, CAST(max(credit_day_overdue) AS DOUBLE) AS overdue_max,
       avg(CASE WHEN credit_active = 'Active' THEN 1.0 ELSE 0.0 END) AS active_share,
       count(*) FILTER (WHERE credit_active = 'Active') AS active_count,
       avg(amt_credit_sum) FILTER (WHERE credit_active = 'Active') AS active_credit_sum_mean,
       count(*) FILTER (WHERE credit_active = 'Closed') AS closed_count,
       avg(amt_credit_sum) FILTER (WHERE credit_active = 'Closed') AS closed_credit_sum_mean
FROM bureau_loans GROUP BY sk_id_curr
"""


def bureau_balance_rollup_of(balance: DataFrame, bureau: DataFrame) -> DataFrame:
    late = F.col("status").isin("1", "2", "3", "4", "5")
    return rollups.nested_rollup(
        balance, "sk_id_bureau",
        [F.count(F.lit(1)).alias("months"), F.min("months_balance").alias("mb_min"),
         F.avg(late.cast("double")).alias("late_share")],
        bureau.select("sk_id_bureau", KEY), KEY,
        [F.avg("months").alias("months_mean"), F.min("mb_min").cast("int").alias("mb_min"),
         F.avg("late_share").alias("late_share_mean")],
    )


def bureau_balance_nested_rollup(spark, root):
    """Monthly bureau balances rolled up to each credit and then to each applicant (mean of means)."""
    return bureau_balance_rollup_of(read_table(spark, root, "bureau_balance"),
                                    read_table(spark, root, "bureau_loans", ["sk_id_bureau", KEY]))


BUREAU_BALANCE_NESTED_ROLLUP_SQL = """
WITH l1 AS (SELECT sk_id_bureau, count(*) AS months, min(months_balance) AS mb_min,
                   avg(CASE WHEN status IN ('1', '2', '3', '4', '5') THEN 1.0 ELSE 0.0 END) AS late_share
            FROM bureau_balance GROUP BY sk_id_bureau)
SELECT b.sk_id_curr, avg(l1.months) AS months_mean, CAST(min(l1.mb_min) AS INTEGER) AS mb_min,
       avg(l1.late_share) AS late_share_mean
FROM bureau_loans b LEFT JOIN l1 USING (sk_id_bureau) GROUP BY b.sk_id_curr
"""

PREV_DAY_COLS = ["days_first_drawing", "days_first_due", "days_last_due_1st_version", "days_last_due", "days_termination"]


def previous_rollup_of(prev: DataFrame) -> DataFrame:
    p = prev.select(*[F.nullif(F.col(c), F.lit(float(NO_DATE))).alias(c) if c in PREV_DAY_COLS else F.col(c)
                      for c in prev.columns])
    approved = F.col("name_contract_status") == "Approved"
    refused = F.col("name_contract_status") == "Refused"
    return p.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("prev_count"),
        F.avg(safe_div("amt_application", "amt_credit")).alias("app_credit_ratio_mean"),
        F.min("days_decision").cast("double").alias("days_decision_min"),
        F.avg("cnt_payment").alias("cnt_payment_mean"),
        F.max("days_termination").cast("double").alias("days_termination_max"),
        F.count_if(approved).alias("approved_count"),
        F.count_if(refused).alias("refused_count"),
        F.avg(F.when(approved, F.col("amt_credit"))).alias("approved_amt_credit_mean"),
        F.avg(F.when(refused, F.col("amt_credit"))).alias("refused_amt_credit_mean"),
    )


def previous_application_rollup(spark, root):
    """Per applicant, statistics of earlier applications, overall and for approved and refused ones."""
    return previous_rollup_of(read_table(spark, root, "previous_applications"))


PREVIOUS_APPLICATION_ROLLUP_SQL = """
WITH p AS (SELECT * REPLACE (CASE WHEN days_termination = 365243 THEN NULL ELSE days_termination END AS days_termination)
           FROM previous_applications)
SELECT sk_id_curr, count(*) AS prev_count, avg(amt_application / NULLIF(amt_credit, 0)) AS app_credit_ratio_mean,
       CAST(min(days_decision) AS DOUBLE) AS days_decision_min, avg(cnt_payment) AS cnt_payment_mean,
       CAST(max(days_termination) AS DOUBLE) AS days_termination_max,
       count(*) FILTER (WHERE name_contract_status = 'Approved') AS approved_count,
       count(*) FILTER (WHERE name_contract_status = 'Refused') AS refused_count,
       avg(amt_credit) FILTER (WHERE name_contract_status = 'Approved') AS approved_amt_credit_mean,
       avg(amt_credit) FILTER (WHERE name_contract_status = 'Refused') AS refused_amt_credit_mean
FROM p GROUP BY sk_id_curr
"""


def instalment_rollup_of(inst: DataFrame) -> DataFrame:
    entry, due = F.col("days_entry_payment"), F.col("days_instalment")
    dpd = F.coalesce(F.greatest(entry - due, F.lit(0.0)), F.lit(0.0))
    dbd = F.coalesce(F.greatest(due - entry, F.lit(0.0)), F.lit(0.0))
    return inst.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("num_instalment_version").alias("version_distinct"),
        F.max(dpd).alias("dpd_max"), F.avg(dpd).alias("dpd_mean"), F.avg(dbd).alias("dbd_mean"),
        F.avg(safe_div("amt_payment", "amt_instalment")).alias("pay_ratio_mean"),
        F.coalesce(F.sum(F.col("amt_instalment") - F.col("amt_payment")), F.lit(0.0)).alias("pay_diff_sum"),
        F.var_samp("amt_payment").alias("payment_var"),
    )


def instalment_rollup(spark, root):
    """Per applicant, lateness and shortfall statistics of instalment payments."""
    return instalment_rollup_of(read_table(spark, root, "instalment_payments"))


INSTALMENT_ROLLUP_SQL = """
WITH i AS (SELECT *, coalesce(greatest(days_entry_payment - days_instalment, 0.0), 0.0) AS dpd,
                  coalesce(greatest(days_instalment - days_entry_payment, 0.0), 0.0) AS dbd
           FROM instalment_payments)
SELECT sk_id_curr, count(*) AS rows, count(DISTINCT num_instalment_version) AS version_distinct,
       CAST(max(dpd) AS DOUBLE) AS dpd_max, avg(dpd) AS dpd_mean, avg(dbd) AS dbd_mean,
       avg(amt_payment / NULLIF(amt_instalment, 0)) AS pay_ratio_mean,
       coalesce(sum(amt_instalment - amt_payment), 0.0) AS pay_diff_sum, var_samp(amt_payment) AS payment_var
FROM i GROUP BY sk_id_curr
"""


def category_shares(spark, root):
    """Per applicant, the share of bureau credits in each credit type (missing is a category)."""
    return rollups.category_shares(read_table(spark, root, "bureau_loans", [KEY, "credit_type"]), KEY, "credit_type")


CATEGORY_SHARES_SQL = """
WITH v AS (SELECT DISTINCT credit_type FROM bureau_loans),
t AS (SELECT sk_id_curr, count(*) AS n FROM bureau_loans GROUP BY 1),
c AS (SELECT sk_id_curr, credit_type, count(*) AS k FROM bureau_loans GROUP BY 1, 2)
SELECT t.sk_id_curr, v.credit_type, coalesce(c.k, 0) / t.n AS share
FROM t CROSS JOIN v LEFT JOIN c ON c.sk_id_curr = t.sk_id_curr AND c.credit_type IS NOT DISTINCT FROM v.credit_type
"""


STATEMENT = ["months_balance", "sk_dpd", "sk_dpd_def"]
CARD_AMOUNTS = ["amt_balance", "amt_credit_limit_actual", "amt_drawings_current", "amt_payment_current", "cnt_drawings_current"]
POS_SPEC = {c: ["max", "mean"] for c in STATEMENT}
CARD_SPEC = {c: ["max", "mean", "sum", "var"] for c in [STATEMENT[0], *CARD_AMOUNTS, *STATEMENT[1:]]}


def statement_rollup_of(statements: DataFrame, spec: dict) -> DataFrame:
    """Monthly statements per applicant: rows, distinct credits, the statistics of ``spec`` and the share of each status."""
    credits = F.count_distinct("sk_id_prev").alias("credits")
    stats = rollups.segment_aggregates(statements, KEY, spec, {}, [credits])
    return stats.join(rollups.share_map(statements, KEY, "name_contract_status"), KEY)


def pos_cash_rollup(spark, root):
    """Per applicant, how earlier point-of-sale and cash loans were repaid, from their monthly statements."""
    return statement_rollup_of(read_table(spark, root, "pos_cash_balance"), POS_SPEC)


def credit_card_rollup(spark, root):
    """Per applicant, balance, drawings, payments and arrears over all monthly statements of their credit cards."""
    return statement_rollup_of(read_table(spark, root, "credit_card_balance"), CARD_SPEC)


def _statement_sql(table: str, spec: dict) -> str:
    form = {"max": "max({0})", "mean": "avg({0})", "sum": "coalesce(sum({0}), 0)", "var": "var_samp({0})"}
    stats = ", ".join(f"CAST({form[s].format(c)} AS DOUBLE) AS {c}_{s}" for c, ss in spec.items() for s in ss)
    return f"""
WITH k AS (SELECT sk_id_curr, name_contract_status AS s, count(*) AS k FROM {table} GROUP BY ALL),
m AS (SELECT sk_id_curr, map_from_entries(list((s, k / n))) AS name_contract_status_share
      FROM (SELECT *, sum(k) OVER (PARTITION BY sk_id_curr) AS n FROM k) GROUP BY 1)
SELECT t.*, m.name_contract_status_share FROM
    (SELECT sk_id_curr, count(*) AS count, count(DISTINCT sk_id_prev) AS credits, {stats} FROM {table} GROUP BY 1) t JOIN m USING (sk_id_curr)
"""


POS_CASH_ROLLUP_SQL = _statement_sql("pos_cash_balance", POS_SPEC)
CREDIT_CARD_ROLLUP_SQL = _statement_sql("credit_card_balance", CARD_SPEC)


def overdue_transitions(spark, root):
    """How often bureau credits move from one monthly status to the next, to forecast losses."""
    rows = read_table(spark, root, "bureau_balance", ["sk_id_bureau", "months_balance", "status"])
    later = rows.select("sk_id_bureau", (F.col("months_balance") - 1).alias("months_balance"), F.col("status").alias("to_status"))
    moves = rows.join(later, ["sk_id_bureau", "months_balance"]).groupBy(F.col("status").alias("from_status"), "to_status").agg(
        F.count(F.lit(1)).alias("moves"))
    totals = moves.groupBy("from_status").agg(F.sum("moves").alias("_all"))
    return moves.join(totals, "from_status").select("from_status", "to_status", "moves", (F.col("moves") / F.col("_all")).alias("share"))


OVERDUE_TRANSITIONS_SQL = """
WITH m AS (SELECT a.status AS from_status, b.status AS to_status, count(*) AS moves FROM bureau_balance a
           JOIN bureau_balance b ON a.sk_id_bureau = b.sk_id_bureau AND b.months_balance = a.months_balance + 1 GROUP BY ALL)
SELECT *, moves / sum(moves) OVER (PARTITION BY from_status) AS share FROM m
"""

#: Child table: its parent table and the column that links them.
LINKS = {
    "bureau_loans": ("loan_applications", KEY), "previous_applications": ("loan_applications", KEY),
    "bureau_balance": ("bureau_loans", "sk_id_bureau"),
    **{c: ("previous_applications", "sk_id_prev") for c in ("instalment_payments", "pos_cash_balance", "credit_card_balance")},
}


def link_report(child: DataFrame, parent: DataFrame, link: str) -> tuple[DataFrame, DataFrame]:
    """Compare a child table with its parent: a row of counts, and the child rows that have no parent
    or whose parent belongs to another applicant (``reason``). Hot parents are counted before the join."""
    owned = KEY in child.columns and link != KEY
    own = [KEY] if owned else []
    counts = child.groupBy(link, *own).agg(F.count(F.lit(1)).alias("_rows"))
    owners = parent.select(link, F.lit(True).alias("_known"), *[F.col(c).alias("_owner") for c in own])
    joined = counts.join(owners, link, "full")
    orphan = F.col("_rows").isNotNull() & F.col("_known").isNull()
    conflict = (F.col("_rows").isNotNull() & F.col("_known") & ~F.col(KEY).eqNullSafe(F.col("_owner"))) if owned else F.lit(False)
    add = lambda holds: F.coalesce(F.sum(F.when(holds, F.col("_rows"))), F.lit(0))
    report = joined.agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("child_rows"), add(orphan).alias("orphans"), add(conflict).alias("conflicts"),
                        F.count_if(F.col("_rows").isNull()).alias("childless"))
    bad = joined.filter(orphan | conflict).select(link, *own, F.when(orphan, "orphan").otherwise("conflict").alias("reason"))
    same = [child[c].eqNullSafe(bad[c]) for c in (link, *own)]
    return report, child.join(bad, reduce(lambda a, b: a & b, same)).select(child["*"], "reason")


def credit_link_check(spark, root):
    """Check that every child row of the loan tables has its parent and agrees with it.

    Rows that don't are set aside in the shared folder, one table per child.
    """
    out = fresh_path(spark, "credit_links")
    reports = []
    for name, (parent, link) in LINKS.items():
        report, bad = link_report(read_table(spark, root, name), read_table(spark, root, parent), link)
        bad.write.parquet(f"{out}/{name}")
        reports.append(report.select(F.lit(name).alias("child"), "*"))
    return reduce(DataFrame.unionByName, reports)


def _link_sql(name: str) -> str:
    parent, link = LINKS[name]
    conflict = "0" if link == KEY or name == "bureau_balance" else f"count(*) FILTER (WHERE p.{link} IS NOT NULL AND p.{KEY} <> c.{KEY})"
    return (f"SELECT '{name}' AS child, count(*) AS child_rows, count(*) FILTER (WHERE p.{link} IS NULL) AS orphans, {conflict} AS conflicts, "
            f"(SELECT count(*) FROM {parent} WHERE {link} NOT IN (SELECT {link} FROM {name})) AS childless "
            f"FROM {name} c LEFT JOIN {parent} p ON c.{link} = p.{link}")


CREDIT_LINK_CHECK_SQL = " UNION ALL ".join(map(_link_sql, LINKS))


# --- the wide table ------------------------------------------------------------------------------

#: What the wide table takes from each child table, over all rows and again per status.
BUREAU_SPEC = {c: ["max", "mean"] for c in (
    "days_credit", "credit_day_overdue", "days_credit_enddate", "days_credit_update", "amt_credit_max_overdue", "cnt_credit_prolong",
    "amt_credit_sum", "amt_credit_sum_debt", "amt_credit_sum_limit", "amt_credit_sum_overdue", "amt_annuity")}
PREVIOUS_SPEC = {c: ["max", "mean"] for c in (
    "amt_annuity", "amt_application", "amt_credit", "amt_down_payment", "amt_goods_price", "hour_appr_process_start",
    "rate_down_payment", "days_decision", "cnt_payment")}


def child_blocks(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """One row per applicant from each of the six child tables. Categories stay maps of shares, so any number of them fits."""
    bureau, previous = read_table(spark, root, "bureau_loans"), read_table(spark, root, "previous_applications")
    depth = lambda df, spec, col, names: rollups.segment_aggregates(df, KEY, spec, {n.lower(): F.col(col) == n for n in names})
    typed = bureau.withColumn("credit_type", F.coalesce("credit_type", F.lit("missing")))
    return {
        "bureau": bureau_rollup_of(bureau),
        "bureau_all": depth(bureau, BUREAU_SPEC, "credit_active", ["Active", "Closed"]),
        "bureau_types": rollups.share_map(typed, KEY, "credit_type"),
        "balance": bureau_balance_rollup_of(read_table(spark, root, "bureau_balance"), bureau.select("sk_id_bureau", KEY)),
        "prev": previous_rollup_of(previous),
        "prev_all": depth(previous, PREVIOUS_SPEC, "name_contract_status", ["Approved", "Refused"]),
        "inst": instalment_rollup_of(read_table(spark, root, "instalment_payments")),
        "pos": pos_cash_rollup(spark, root),
        "card": credit_card_rollup(spark, root),
    }


def credit_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """One wide row per application, those of unknown gender included: cleaned columns, ratios,
    log ratios, organisation income, one-hot flags and roll-ups of the six child tables.
    ``target`` is carried through for training and is never a feature."""
    app = with_ext_mean(without_sentinel(applications(spark, root)))
    values = encoders.category_values(app, CATEGORICAL)
    med = group_median(app, ["organization_type"], "amt_income_total", "org_income_median")
    base = app.join(med, "organization_type", "left")
    base = base.select(
        KEY, "target", *NUMERIC, "cnt_children", *DOCS, *CATEGORICAL, *core_ratios(base),
        *log_ratio_columns(base), "org_income_median",
        safe_div("amt_income_total", "org_income_median").alias("income_to_org_median"),
    )
    base = encoders.one_hot_wide(base, values, null_category=True, drop=True)

    return with_blocks(base, child_blocks(spark, root), KEY)


def credit_risk_features(spark, root):
    """One wide feature row per loan application from the application and its six child tables."""
    return credit_feature_table(spark, root)
