"""Travel app jobs: behaviour features per user from the click log, past orders,
reviews and profiles.

Each public function takes ``(spark, table_dir)`` and returns a DataFrame; the
``*_SQL`` constants next to them state the same result in plain SQL over the
tables by name, and the tests compare the two.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators import encoders, events, relational, sequence
from kiln.sources.store import stored
from kiln.sources.tables import read_table

USER, TYPE, TIME = events.USER, events.TYPE, events.TIME


def actions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "user_actions", [USER, TYPE, TIME])


def orders(spark: SparkSession, root: str, cols=("userid", "orderid", "order_time", "order_type",
                                                  "city", "country", "continent")) -> DataFrame:
    return read_table(spark, root, "order_history", list(cols))


def distinct_orders(spark: SparkSession, root: str, cols=("userid", "orderid", "order_time", "order_type",
                                                           "city", "country", "continent")) -> DataFrame:
    """Order history with rows repeating an orderid kept once (such rows are copies)."""
    return orders(spark, root, cols).dropDuplicates(["orderid"])


def seq(spark: SparkSession, root: str) -> DataFrame:
    return events.sequence(actions(spark, root))


# --- click-log features ------------------------------------------------------------------

_SEQ_SQL = """
WITH s AS (
  SELECT userid, action_type, action_time,
         row_number() OVER w AS pos,
         count(*) OVER (PARTITION BY userid) AS n,
         action_time - lag(action_time) OVER w AS gap
  FROM user_actions
  WINDOW w AS (PARTITION BY userid ORDER BY action_time, action_type)
)
"""


def event_gaps(spark, root):
    """Every event with its rank in the user's history and seconds since the previous event."""
    return events.event_gaps(seq(spark, root))


EVENT_GAPS_SQL = _SEQ_SQL + """
SELECT userid, CAST(pos AS INTEGER) AS pos, action_type, action_time, gap,
       CASE WHEN gap IS NULL THEN NULL ELSE gap % 86400 END AS gap_wrapped
FROM s
"""


def gap_stats(spark, root):
    """Mean, variance, minimum and spread of the gaps between a user's consecutive events."""
    return events.gap_stats(seq(spark, root))


GAP_STATS_SQL = _SEQ_SQL + """
SELECT userid, avg(gap) AS gap_mean, var_samp(gap) AS gap_var, min(gap) AS gap_min,
       max(gap) AS gap_max, stddev_pop(gap) AS gap_std_pop
FROM s GROUP BY userid
"""


def edge_gaps(spark, root):
    """The first gap, the last four gaps and the mean and variance of the last three."""
    return events.edge_gaps(seq(spark, root))


EDGE_GAPS_SQL = _SEQ_SQL + """
, a AS (
  SELECT userid, max(n) AS n,
         max(CASE WHEN pos = 2 THEN gap END) AS g2,
         max(CASE WHEN pos = n THEN gap END) AS t1,
         max(CASE WHEN pos = n - 1 THEN gap END) AS t2,
         max(CASE WHEN pos = n - 2 THEN gap END) AS t3,
         max(CASE WHEN pos = n - 3 THEN gap END) AS t4
  FROM s GROUP BY userid
), b AS (
  SELECT userid,
         CAST(CASE WHEN n = 1 THEN 0 ELSE g2 END AS BIGINT) AS first_gap,
         CAST(CASE WHEN n = 1 THEN 0 ELSE t1 END AS BIGINT) AS last_gap_1,
         CAST(CASE WHEN n = 1 THEN 0 WHEN n <= 4 THEN t1 ELSE t2 END AS BIGINT) AS last_gap_2,
         CAST(CASE WHEN n = 1 THEN 0 WHEN n <= 4 THEN t1 ELSE t3 END AS BIGINT) AS last_gap_3,
         CAST(CASE WHEN n = 1 THEN 0 WHEN n <= 4 THEN t1 ELSE t4 END AS BIGINT) AS last_gap_4
  FROM a
)
SELECT *, (last_gap_1 + last_gap_2 + last_gap_3) / 3.0 AS last3_mean,
       (power(last_gap_1 - (last_gap_1 + last_gap_2 + last_gap_3) / 3.0, 2)
        + power(last_gap_2 - (last_gap_1 + last_gap_2 + last_gap_3) / 3.0, 2)
        + power(last_gap_3 - (last_gap_1 + last_gap_2 + last_gap_3) / 3.0, 2)) / 3.0 AS last3_var_pop
FROM b
"""


def nth_events(spark, root):
    """Type and time of the first four and the last seven events of each user."""
    return events.nth_events(seq(spark, root))


NTH_EVENTS_SQL = _SEQ_SQL + "SELECT userid, " + ", ".join(
    [f"max(CASE WHEN pos = {k} THEN action_type END) AS first_{k}_type, "
     f"max(CASE WHEN pos = {k} THEN action_time END) AS first_{k}_time" for k in range(1, 5)]
    + [f"max(CASE WHEN pos = n - {k - 1} THEN action_type END) AS last_{k}_type, "
       f"max(CASE WHEN pos = n - {k - 1} THEN action_time END) AS last_{k}_time" for k in range(1, 8)]
) + " FROM s GROUP BY userid"


def nth_event_deltas(spark, root):
    """Time differences between the edge events, also scaled by the activity span."""
    return events.nth_event_deltas(seq(spark, root))


NTH_EVENT_DELTAS_SQL = "WITH e AS (" + NTH_EVENTS_SQL + """
), sp AS (SELECT userid, CAST(max(action_time) - min(action_time) AS DOUBLE) AS span FROM user_actions GROUP BY userid),
d AS (
  SELECT e.userid, sp.span,
""" + ",\n".join(
    [f"    last_{k}_time - last_{k + 1}_time + 0.0001 AS tail_d_{k}" for k in range(1, 7)]
    + [f"    first_{k}_time - first_{k + 1}_time + 0.0001 AS head_d_{k}" for k in range(1, 4)]
    + ["    last_1_time - last_7_time + 0.0001 AS tail_total"]
) + """
  FROM e JOIN sp USING (userid)
)
SELECT userid, """ + ", ".join(
    [f"CAST(tail_d_{k} AS DOUBLE) AS tail_d_{k}" for k in range(1, 7)]
    + [f"CAST(head_d_{k} AS DOUBLE) AS head_d_{k}" for k in range(1, 4)]
    + ["CAST(tail_total AS DOUBLE) AS tail_total"]
    + [f"CAST(tail_d_{k} AS DOUBLE) / NULLIF(span, 0) AS tail_d_{k}_r" for k in range(1, 7)]
    + [f"CAST(head_d_{k} AS DOUBLE) / NULLIF(span, 0) AS head_d_{k}_r" for k in range(1, 4)]
    + ["CAST(tail_total AS DOUBLE) / NULLIF(span, 0) AS tail_total_r",
       "CAST(head_d_1 AS DOUBLE) / NULLIF(tail_d_1, 0) AS first_over_last"]
) + " FROM d"


def recent_gap_parts(spark, root):
    """The last two gaps of each user split into whole days and leftover seconds."""
    return events.recent_gap_parts(seq(spark, root))


RECENT_GAP_PARTS_SQL = _SEQ_SQL + """
, a AS (SELECT userid, max(CASE WHEN pos = n THEN gap END) AS g1, max(CASE WHEN pos = n - 1 THEN gap END) AS g2
        FROM s GROUP BY userid)
SELECT userid, CAST(floor(g1 / 86400) AS BIGINT) AS gap_1_days, CAST(g1 - 86400 * floor(g1 / 86400) AS BIGINT) AS gap_1_secs,
       CAST(floor(g2 / 86400) AS BIGINT) AS gap_2_days, CAST(g2 - 86400 * floor(g2 / 86400) AS BIGINT) AS gap_2_secs
FROM a
"""


def time_to_first_target(spark, root):
    """Time and steps from the first event to the first event of types 5 and 6."""
    return events.time_to_first_target(seq(spark, root))


TIME_TO_FIRST_TARGET_SQL = _SEQ_SQL + """
, f AS (SELECT userid, action_time AS t0, action_type AS k0 FROM s WHERE pos = 1),
l AS (SELECT userid, pos AS lp, action_time AS lt, action_type AS lk FROM s WHERE pos = n),
tg AS (SELECT * FROM (VALUES (5), (6)) v(target)),
h AS (SELECT userid, action_type AS target, min(pos) AS hp FROM s WHERE action_type IN (5, 6) GROUP BY userid, action_type),
e AS (
  SELECT f.userid, tg.target, f.t0, f.k0, h.hp IS NOT NULL AS reached,
         coalesce(h.hp, l.lp) AS ep
  FROM f JOIN l USING (userid) CROSS JOIN tg LEFT JOIN h ON h.userid = f.userid AND h.target = tg.target
)
SELECT e.userid, CAST(e.target AS INTEGER) AS target, s.action_time - e.t0 AS seconds,
       CAST(e.ep - 1 AS INTEGER) AS steps,
       CASE WHEN e.ep = 1 THEN NULL ELSE (s.action_time - e.t0) / CAST(e.ep - 1 AS DOUBLE) END AS per_step,
       CAST(10 * s.action_type + e.k0 AS INTEGER) AS code, e.reached
FROM e JOIN s ON s.userid = e.userid AND s.pos = e.ep
"""


def last_touch_deltas(spark, root):
    """Last time of each event type and differences between the last times of type pairs."""
    return events.last_touch_deltas(actions(spark, root))


_LT_PAIRS = ((1, 5), (5, 6), (5, 7), (6, 7), (7, 8), (4, 6))
_FT_PAIRS = ((1, 5), (5, 6), (4, 6), (6, 7), (7, 8))

LAST_TOUCH_DELTAS_SQL = "WITH a AS (SELECT userid, " + ", ".join(
    f"max(CASE WHEN action_type = {k} THEN action_time END) AS last_t_{k}" for k in range(1, 10)
) + " FROM user_actions GROUP BY userid) SELECT *, " + ", ".join(
    f"last_t_{a} - last_t_{b} AS d_{a}_{b}" for a, b in _LT_PAIRS) + " FROM a"


def first_touch_deltas(spark, root):
    """First time of each event type and differences between the first times of type pairs."""
    return events.first_touch_deltas(actions(spark, root))


FIRST_TOUCH_DELTAS_SQL = "WITH a AS (SELECT userid, " + ", ".join(
    f"min(CASE WHEN action_type = {k} THEN action_time END) AS first_t_{k}" for k in range(1, 10)
) + " FROM user_actions GROUP BY userid) SELECT *, " + ", ".join(
    f"first_t_{b} - first_t_{a} AS f_{a}_{b}" for a, b in _FT_PAIRS) + " FROM a"

_TYPES_SQL = "(SELECT CAST(k AS INTEGER) AS action_type FROM range(1, 10) r(k))"
_USERS_TYPES_SQL = f"(SELECT userid, action_type FROM (SELECT DISTINCT userid FROM user_actions) CROSS JOIN {_TYPES_SQL})"


def type_spans(spark, root):
    """Time between the first and last event of each type, per user."""
    return events.type_spans(actions(spark, root))


TYPE_SPANS_SQL = f"""
WITH w AS (SELECT userid, max(action_time) - min(action_time) AS whole_span FROM user_actions GROUP BY userid),
t AS (SELECT userid, action_type, max(action_time) - min(action_time) AS span FROM user_actions GROUP BY userid, action_type)
SELECT ut.userid, ut.action_type, t.span, w.whole_span
FROM {_USERS_TYPES_SQL} ut JOIN w USING (userid) LEFT JOIN t USING (userid, action_type)
"""


def steps_since_last(spark, root):
    """Events after the last one of each type, and steps from the last type 5 to the last type 6."""
    return events.steps_since_last(seq(spark, root))


STEPS_SINCE_LAST_SQL = _SEQ_SQL + f"""
, lp AS (SELECT userid, action_type, max(pos) AS p FROM s GROUP BY userid, action_type),
nn AS (SELECT userid, max(n) AS n FROM s GROUP BY userid),
p56 AS (SELECT userid, max(CASE WHEN action_type = 6 THEN p END) - max(CASE WHEN action_type = 5 THEN p END) AS d FROM lp GROUP BY userid)
SELECT ut.userid, ut.action_type, CAST(nn.n - lp.p AS INTEGER) AS steps,
       CAST(coalesce(nn.n - lp.p + 1, 0) AS INTEGER) AS steps_incl, CAST(p56.d AS INTEGER) AS steps_5_to_6
FROM {_USERS_TYPES_SQL} ut JOIN nn USING (userid) JOIN p56 USING (userid) LEFT JOIN lp USING (userid, action_type)
"""


def time_since_last(spark, root):
    """Seconds from the last event of each type to the user's last event."""
    return events.time_since_last(seq(spark, root))


TIME_SINCE_LAST_SQL = _SEQ_SQL + f"""
, u AS (SELECT userid, max(action_time) AS tmax FROM s GROUP BY userid),
a AS (SELECT userid, action_type, max(action_time) AS ta,
             max(CASE WHEN pos < n THEN action_time END) AS tb
      FROM s GROUP BY userid, action_type)
SELECT ut.userid, ut.action_type, CAST(coalesce(u.tmax - a.ta, 0) AS BIGINT) AS secs,
       CAST(u.tmax - a.tb AS BIGINT) AS secs_skip_final
FROM {_USERS_TYPES_SQL} ut JOIN u USING (userid) LEFT JOIN a USING (userid, action_type)
"""


def recurrence_stats(spark, root):
    """Statistics of the number of steps between repeats of types 1 and 5-8."""
    return events.recurrence_stats(seq(spark, root))


RECURRENCE_STATS_SQL = _SEQ_SQL + """
, r AS (SELECT userid, action_type, pos - lag(pos) OVER (PARTITION BY userid, action_type ORDER BY pos) AS d
        FROM s WHERE action_type IN (1, 5, 6, 7, 8))
SELECT userid, action_type, avg(d) AS rec_mean, CAST(min(d) AS INTEGER) AS rec_min,
       CAST(max(d) AS INTEGER) AS rec_max, var_samp(d) AS rec_var
FROM r WHERE d IS NOT NULL GROUP BY userid, action_type
"""


def gaps_since_last(spark, root):
    """Statistics of the gaps from the last event of each type 2-9 to the end of the history."""
    return events.gaps_since_last(seq(spark, root))


GAPS_SINCE_LAST_SQL = _SEQ_SQL + """
, ut AS (SELECT userid, CAST(k AS INTEGER) AS action_type FROM (SELECT DISTINCT userid FROM s) CROSS JOIN range(2, 10) r(k)),
anc AS (SELECT userid, action_type, max(pos) AS a FROM s GROUP BY userid, action_type),
g AS (SELECT ut.userid, ut.action_type, min(s.gap) AS mn, max(s.gap) AS mx, avg(s.gap) AS av,
             var_samp(s.gap) AS vr, count(s.gap) AS c
      FROM ut LEFT JOIN anc USING (userid, action_type)
      LEFT JOIN s ON s.userid = ut.userid AND s.pos >= anc.a
      GROUP BY ut.userid, ut.action_type)
SELECT userid, action_type,
       CASE WHEN c > 0 THEN CAST(mn AS DOUBLE) ELSE 0.0 END AS g_min,
       CASE WHEN c > 0 THEN CAST(mx AS DOUBLE) ELSE 0.0 END AS g_max,
       CASE WHEN c > 0 THEN av ELSE 0.0 END AS g_mean,
       CASE WHEN c > 0 THEN coalesce(vr, 0.0) ELSE 0.0 END AS g_var,
       CASE WHEN action_type = 9 THEN (CASE WHEN c > 0 THEN av ELSE 0.0 END) * (CASE WHEN c > 0 THEN coalesce(vr, 0.0) ELSE 0.0 END) END AS mean_x_var
FROM g
"""


def mean_gap_by_type(spark, root):
    """Mean gap leading into events of each type, per user."""
    return events.mean_gap_by_type(seq(spark, root))


MEAN_GAP_BY_TYPE_SQL = _SEQ_SQL + f"""
, a AS (SELECT userid, action_type, avg(gap) AS m FROM s GROUP BY userid, action_type)
SELECT ut.userid, ut.action_type, coalesce(a.m, 0.0) AS mean_gap
FROM {_USERS_TYPES_SQL} ut LEFT JOIN a USING (userid, action_type)
"""


def decayed_sums(spark, root):
    """Event type codes summed with weights that decay by days before the user's last event."""
    return events.decayed_sums(seq(spark, root))


_DAYS_BACK_SQL = """
WITH u AS (SELECT userid, max(action_time) AS tmax FROM user_actions GROUP BY userid),
e AS (SELECT a.userid, a.action_type, floor((u.tmax - a.action_time) / 86400) + 1 AS d
      FROM user_actions a JOIN u USING (userid))
"""

DECAYED_SUMS_SQL = _DAYS_BACK_SQL + """
SELECT userid, sum(action_type / d) AS sum_inv, sum(action_type / (exp(d) - 1)) AS sum_expm1 FROM e GROUP BY userid
"""


def trailing_counts(spark, root):
    """Counts of each type within the last 1, 2, 3, 5, 7 and 15 days of each user's activity."""
    return events.trailing_counts(seq(spark, root))


TRAILING_COUNTS_SQL = _DAYS_BACK_SQL + """
, g AS (SELECT u.userid, CAST(t.k AS INTEGER) AS action_type, CAST(w.D AS INTEGER) AS days
        FROM u CROSS JOIN range(1, 9) t(k) CROSS JOIN (VALUES (1), (2), (3), (5), (7), (15)) w(D))
SELECT g.userid, g.action_type, g.days, count(e.userid) AS cnt
FROM g LEFT JOIN e ON e.userid = g.userid AND e.action_type = g.action_type AND e.d <= g.days
GROUP BY g.userid, g.action_type, g.days
"""


def last_day_count(spark, root):
    """Number of events on each user's last active calendar day (UTC)."""
    return events.last_day_count(actions(spark, root))


LAST_DAY_COUNT_SQL = """
WITH e AS (SELECT userid, CAST(make_timestamp(action_time * 1000000) AS DATE) AS d FROM user_actions)
SELECT userid, max(d) AS last_date, count(*) FILTER (WHERE d = (SELECT max(d) FROM e e2 WHERE e2.userid = e.userid)) AS last_day_events
FROM e GROUP BY userid
"""


def boundary_calendar(spark, root):
    """Calendar parts (UTC) of each user's first and last events."""
    return events.boundary_calendar(actions(spark, root))


def _cal_sql(prefix: str, c: str) -> str:
    ts = f"make_timestamp({c} * 1000000)"
    return (f"CAST(month({ts}) AS INTEGER) AS {prefix}_month, CAST(week({ts}) AS INTEGER) AS {prefix}_week, "
            f"CAST(isodow({ts}) AS INTEGER) AS {prefix}_weekday, "
            f"CASE WHEN hour({ts}) BETWEEN 18 AND 22 THEN 1 WHEN hour({ts}) BETWEEN 9 AND 17 THEN 2 ELSE 3 END AS {prefix}_hour_band")


BOUNDARY_CALENDAR_SQL = f"""
WITH a AS (SELECT userid, min(action_time) AS t0, max(action_time) AS t1 FROM user_actions GROUP BY userid),
b AS (SELECT userid, {_cal_sql('first', 't0')}, {_cal_sql('last', 't1')} FROM a)
SELECT *, first_month - last_month AS month_diff, CAST(first_weekday = last_weekday AS INTEGER) AS same_weekday FROM b
"""


def type_profile(spark, root):
    """Count and share of each event type, the total and the funnel count, per user."""
    return events.type_profile(actions(spark, root))


TYPE_PROFILE_SQL = f"""
WITH t AS (SELECT userid, count(*) AS total, count(*) FILTER (WHERE action_type BETWEEN 5 AND 9) AS funnel
           FROM user_actions GROUP BY userid),
c AS (SELECT userid, action_type, count(*) AS cnt FROM user_actions GROUP BY userid, action_type)
SELECT ut.userid, ut.action_type, coalesce(c.cnt, 0) AS cnt, coalesce(c.cnt, 0) / t.total AS share, t.total, t.funnel
FROM {_USERS_TYPES_SQL} ut JOIN t USING (userid) LEFT JOIN c USING (userid, action_type)
"""


def activity_span(spark, root):
    """Seconds between each user's first and last event (-1 for a single event)."""
    return events.activity_span(actions(spark, root))


ACTIVITY_SPAN_SQL = """
SELECT userid, count(*) AS events,
       CASE WHEN count(*) = 1 THEN -1 ELSE max(action_time) - min(action_time) END AS span
FROM user_actions GROUP BY userid
"""


def event_sequence(spark, root):
    """Each user's ordered list of event types, its concatenation and its length."""
    return events.event_sequence(seq(spark, root))


EVENT_SEQUENCE_SQL = """
SELECT userid, list(CAST(action_type AS VARCHAR) ORDER BY action_time, action_type) AS types,
       string_agg(CAST(action_type AS VARCHAR), '' ORDER BY action_time, action_type) AS joined,
       CAST(count(*) AS INTEGER) AS length
FROM user_actions GROUP BY userid
"""


def padded_action_sequences(spark, root):
    """Each user's last 50 event types, left-padded with zeros to length 50."""
    return events.padded_sequences(seq(spark, root), 50)


PADDED_ACTION_SEQUENCES_SQL = _SEQ_SQL + """
SELECT userid, list_concat(list_resize([]::INTEGER[], CAST(greatest(0, 50 - max(n)) AS INTEGER), 0),
                           list(action_type ORDER BY pos) FILTER (WHERE pos > n - 50)) AS seq
FROM s GROUP BY userid
"""


# --- orders, reviews and profiles ------------------------------------------------------------

def ever_premium_flag(spark, root):
    """Per user with orders, 1 if any past order was premium."""
    o = orders(spark, root, ("userid", "order_type"))
    return o.groupBy(USER).agg(F.max((F.col("order_type") == 1).cast("int")).alias("ever_premium"))


EVER_PREMIUM_FLAG_SQL = """
SELECT userid, CAST(max(CASE WHEN order_type = 1 THEN 1 ELSE 0 END) AS INTEGER) AS ever_premium
FROM order_history GROUP BY userid
"""


def order_conversion_stats(spark, root):
    """Past, premium and ordinary order counts per user, and the premium share."""
    o = distinct_orders(spark, root, ("userid", "orderid", "order_type"))
    agg = o.groupBy(USER).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("order_type") == 1).alias("premium"),
        F.count_if(F.col("order_type") == 0).alias("ordinary"),
    )
    return agg.select(USER, "orders", "premium", "ordinary",
                      (F.col("premium") / F.col("orders")).alias("premium_rate"),
                      ((F.col("premium") + 1) / (F.col("orders") + 2)).alias("smoothed_rate"))


ORDER_CONVERSION_STATS_SQL = """
WITH o AS (SELECT DISTINCT userid, orderid, order_type FROM order_history)
SELECT userid, count(*) AS orders, count(*) FILTER (WHERE order_type = 1) AS premium,
       count(*) FILTER (WHERE order_type = 0) AS ordinary,
       (count(*) FILTER (WHERE order_type = 1)) / count(*) AS premium_rate,
       (count(*) FILTER (WHERE order_type = 1) + 1) / (count(*) + 2) AS smoothed_rate
FROM o GROUP BY userid
"""


def _separators(c: str, sep: str):
    return F.coalesce(F.length(c) - F.length(F.replace(F.col(c), F.lit(sep), F.lit(""))), F.lit(0))


def _items(col: str, sep: str):
    """Number of ``sep``-separated items in a packed list; NULL counts 0."""
    return F.when(F.col(col).isNull(), 0).otherwise(_separators(col, sep) + 1)


def review_features(spark, root):
    """Per user with orders: review count, mean rating, five-star count, tag and keyword
    counts, and the rating code sum, over reviews that match one of the user's orders."""
    o = distinct_orders(spark, root, ("userid", "orderid")).select(USER, "orderid")
    c = read_table(spark, root, "user_comments", [USER, "orderid", "rating", "tags", "comments_keywords"]) \
        .dropDuplicates(["orderid"])
    # Reviews and orders grow with the users, so neither is gathered on the driver for a broadcast.
    j = o.join(c.hint("merge"), [USER, "orderid"], "left")
    matched = F.col("rating").isNotNull()
    agg = j.groupBy(USER).agg(
        F.count("rating").alias("reviews"),
        F.avg("rating").alias("mean_rating"),
        F.count_if(matched & (F.floor("rating") == 5)).alias("five_star"),
        F.coalesce(F.sum(F.when(matched, _items("tags", "|"))), F.lit(0)).cast("long").alias("tag_count"),
        F.coalesce(F.sum(F.when(matched, _items("comments_keywords", ","))), F.lit(0)).cast("long").alias("keyword_count"),
        F.coalesce(F.sum(F.when(matched, _separators("tags", "|") * 10 + F.col("rating"))), F.lit(0.0)).alias("rating_code_sum"),
    )
    return agg


REVIEW_FEATURES_SQL = """
WITH o AS (SELECT DISTINCT userid, orderid FROM order_history),
c AS (SELECT DISTINCT userid, orderid, rating, tags, comments_keywords FROM user_comments),
j AS (SELECT o.userid, c.rating, c.tags, c.comments_keywords FROM o LEFT JOIN c ON c.userid = o.userid AND c.orderid = o.orderid)
SELECT userid, count(rating) AS reviews, avg(rating) AS mean_rating,
       count(*) FILTER (WHERE rating IS NOT NULL AND floor(rating) = 5) AS five_star,
       CAST(coalesce(sum(CASE WHEN rating IS NOT NULL AND tags IS NOT NULL THEN length(tags) - length(replace(tags, '|', '')) + 1 ELSE 0 END), 0) AS BIGINT) AS tag_count,
       CAST(coalesce(sum(CASE WHEN rating IS NOT NULL AND comments_keywords IS NOT NULL THEN length(comments_keywords) - length(replace(comments_keywords, ',', '')) + 1 ELSE 0 END), 0) AS BIGINT) AS keyword_count,
       coalesce(sum(CASE WHEN rating IS NOT NULL THEN 10 * coalesce(length(tags) - length(replace(tags, '|', '')), 0) + rating END), 0.0) AS rating_code_sum
FROM j GROUP BY userid
"""


def _age_band(age):
    num = F.regexp_extract(age, r"^\s*(\d+)\s*后", 1)
    return (F.when(age.isNull(), 0).when(num == "60", 1).when(num == "70", 2).when(num == "80", 3)
            .when(num.isin("90", "00"), 4).otherwise(5)).cast("int")


def profile_encoding(spark, root):
    """Gender code, province code (sorted dictionaries of trimmed text) and birth-decade band."""
    p = read_table(spark, root, "user_profiles", [USER, "gender", "province", "age"])
    gender, province = F.trim(F.col("gender")), F.trim(F.col("province"))
    gcodes = encoders.fit_sorted_codes(p, "gender", gender)
    pcodes = encoders.fit_sorted_codes(p, "province", province)
    out = encoders.apply_codes(p, gender, gcodes, "gender_code")
    out = encoders.apply_codes(out, province, pcodes, "province_code")
    return out.select(USER, "gender_code", _age_band(F.trim(F.col("age"))).alias("age_band"), "province_code")


PROFILE_ENCODING_SQL = """
WITH g AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code
           FROM (SELECT DISTINCT trim(gender) AS v FROM user_profiles WHERE gender IS NOT NULL)),
p AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code
      FROM (SELECT DISTINCT trim(province) AS v FROM user_profiles WHERE province IS NOT NULL))
SELECT u.userid, CAST(coalesce(g.code, -1) AS INTEGER) AS gender_code,
       CAST(CASE WHEN u.age IS NULL THEN 0
            WHEN regexp_extract(trim(u.age), '^\\s*(\\d+)\\s*后', 1) = '60' THEN 1
            WHEN regexp_extract(trim(u.age), '^\\s*(\\d+)\\s*后', 1) = '70' THEN 2
            WHEN regexp_extract(trim(u.age), '^\\s*(\\d+)\\s*后', 1) = '80' THEN 3
            WHEN regexp_extract(trim(u.age), '^\\s*(\\d+)\\s*后', 1) IN ('90', '00') THEN 4 ELSE 5 END AS INTEGER) AS age_band,
       CAST(coalesce(p.code, -1) AS INTEGER) AS province_code
FROM user_profiles u LEFT JOIN g ON g.v = trim(u.gender) LEFT JOIN p ON p.v = trim(u.province)
"""


def order_recency(spark, root):
    """Seconds from each user's last order to their last app event (NULL without orders)."""
    a = actions(spark, root).groupBy(USER).agg(F.max(TIME).alias("last_event"))
    o = orders(spark, root, ("userid", "order_time")).groupBy(USER).agg(F.max("order_time").alias("last_order"))
    return a.join(o.hint("merge"), USER, "left").select(USER, "last_event", "last_order",
                                          (F.col("last_event") - F.col("last_order")).alias("recency"))


ORDER_RECENCY_SQL = """
WITH a AS (SELECT userid, max(action_time) AS last_event FROM user_actions GROUP BY userid),
o AS (SELECT userid, max(order_time) AS last_order FROM order_history GROUP BY userid)
SELECT a.userid, a.last_event, o.last_order, a.last_event - o.last_order AS recency FROM a LEFT JOIN o USING (userid)
"""

_PLACE_COLS = ("userid", "orderid", "order_time", "order_type", "city", "country", "continent")


def latest_order_place(spark, root):
    """The place and type of each user's most recent order (ties to the greatest orderid)."""
    o = orders(spark, root)
    return relational.latest_per_key(o, [USER], ["order_time", "orderid"], list(_PLACE_COLS))


LATEST_ORDER_PLACE_SQL = """
SELECT userid, orderid, order_time, order_type, city, country, continent FROM (
  SELECT *, row_number() OVER (PARTITION BY userid ORDER BY order_time DESC, orderid DESC) AS r FROM order_history
) WHERE r = 1
"""


def place_frequency_encoding(spark, root):
    """Each order with how often its city, country and continent occur among all orders."""
    o = distinct_orders(spark, root, ("userid", "orderid", "city", "country", "continent"))
    enc = relational.frequency_encode(o, ["city", "country", "continent"])
    return enc.select("orderid", USER, "city_count", "country_count", "continent_count")


PLACE_FREQUENCY_ENCODING_SQL = """
WITH o AS (SELECT DISTINCT orderid, userid, city, country, continent FROM order_history)
SELECT orderid, userid,
       CASE WHEN city IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY city) END AS city_count,
       CASE WHEN country IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY country) END AS country_count,
       CASE WHEN continent IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY continent) END AS continent_count
FROM o
"""


def travel_value_counts(spark, root):
    """Frequency and rank of each order city, country and continent."""
    o = distinct_orders(spark, root, ("orderid", "city", "country", "continent"))
    return relational.value_counts(o, ["city", "country", "continent"])


TRAVEL_VALUE_COUNTS_SQL = """
WITH o AS (SELECT DISTINCT orderid, city, country, continent FROM order_history),
l AS (SELECT 'city' AS field, city AS value FROM o UNION ALL SELECT 'country', country FROM o
      UNION ALL SELECT 'continent', continent FROM o),
c AS (SELECT field, value, count(*) AS cnt FROM l WHERE value IS NOT NULL GROUP BY field, value)
SELECT field, value, cnt, CAST(row_number() OVER (PARTITION BY field ORDER BY cnt DESC, value COLLATE "C") AS INTEGER) AS rank FROM c
"""


def last_event_before_last_order(spark, root):
    """For each user with orders, the last app event strictly before their last order."""
    last = orders(spark, root, ("userid", "order_time")).groupBy(USER).agg(F.max("order_time").alias("last_order"))
    out = relational.last_before(last, USER, "last_order", actions(spark, root), TIME, TYPE)
    return out.select(USER, "last_order", "prior_time", F.col(f"prior_{TYPE}").cast("int").alias("prior_type"))


LAST_EVENT_BEFORE_LAST_ORDER_SQL = """
WITH l AS (SELECT userid, max(order_time) AS last_order FROM order_history GROUP BY userid),
c AS (SELECT l.userid, a.action_time, a.action_type FROM l JOIN user_actions a ON a.userid = l.userid AND a.action_time < l.last_order),
b AS (SELECT userid, max(action_time) AS prior_time FROM c GROUP BY userid),
t AS (SELECT c.userid, max(c.action_type) AS prior_type FROM c JOIN b ON b.userid = c.userid AND b.prior_time = c.action_time GROUP BY c.userid)
SELECT l.userid, l.last_order, b.prior_time, CAST(t.prior_type AS INTEGER) AS prior_type
FROM l LEFT JOIN b USING (userid) LEFT JOIN t USING (userid)
"""


def traveller_overview(spark, root):
    """One row per user found in any travel table: how much each table holds of them, and their first and last city.

    Every source is reduced to one row per user before the five meet in one aggregate.
    """
    city = F.when(F.col("city").isNotNull(), F.struct("order_time", "orderid", "city"))
    parts = [
        actions(spark, root).groupBy(USER).agg(F.count(F.lit(1)).alias("events")),
        distinct_orders(spark, root, ("userid", "orderid", "order_time", "city")).groupBy(USER).agg(
            F.count(F.lit(1)).alias("orders"), F.min(city).alias("first"), F.max(city).alias("last")),
        read_table(spark, root, "user_comments", [USER]).groupBy(USER).agg(F.count(F.lit(1)).alias("reviews")),
        read_table(spark, root, "user_profiles", [USER]).withColumn("has_profile", F.lit(True)),
        read_table(spark, root, "order_future", [USER]).withColumn("has_label_row", F.lit(True)),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return rows.groupBy(USER).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("events", "orders", "reviews")],
        *[F.coalesce(F.max(c), F.lit(False)).alias(c) for c in ("has_profile", "has_label_row")],
        F.min("first")["city"].alias("first_city"), F.max("last")["city"].alias("last_city"))


TRAVELLER_OVERVIEW_SQL = """
WITH u AS (SELECT userid FROM user_actions UNION SELECT userid FROM order_history UNION SELECT userid FROM user_comments
           UNION SELECT userid FROM user_profiles UNION SELECT userid FROM order_future)
SELECT userid,
       (SELECT count(*) FROM user_actions a WHERE a.userid = u.userid) AS events,
       (SELECT count(DISTINCT orderid) FROM order_history o WHERE o.userid = u.userid) AS orders,
       (SELECT count(*) FROM user_comments c WHERE c.userid = u.userid) AS reviews,
       userid IN (SELECT userid FROM user_profiles) AS has_profile, userid IN (SELECT userid FROM order_future) AS has_label_row,
       (SELECT arg_min(city, (order_time, orderid)) FROM order_history o WHERE o.userid = u.userid AND city IS NOT NULL) AS first_city,
       (SELECT arg_max(city, (order_time, orderid)) FROM order_history o WHERE o.userid = u.userid AND city IS NOT NULL) AS last_city
FROM u
"""


def user_sessions(spark, root, pause: int = 1800):
    """A user's visits: events with at most ``pause`` seconds between them, and the furthest funnel step of each.

    Visits are numbered by a running total of long gaps that is split for heavy users like the ranks themselves.
    """
    rows = seq(spark, root).select(USER, "pos", "action_type", "action_time",
                                   F.coalesce((F.col("gap") > pause).cast("int"), F.lit(0)).alias("fresh"))
    rows = sequence.running_total(rows, [USER], ["pos"], "pos", ["fresh"])
    return (rows.groupBy(USER, (F.col("cum_fresh") + F.col("fresh") + 1).cast("int").alias("session"))
            .agg(F.min("action_time").alias("started"), F.max("action_time").alias("ended"), F.count(F.lit(1)).alias("events"),
                 F.coalesce(F.max(F.when(F.col("action_type").between(5, 9), F.col("action_type"))), F.lit(0)).alias("stage")))


USER_SESSIONS_SQL = _SEQ_SQL + """,
v AS (SELECT *, 1 + sum(CASE WHEN gap > 1800 THEN 1 ELSE 0 END) OVER (PARTITION BY userid ORDER BY pos) AS session FROM s)
SELECT userid, CAST(session AS INTEGER) AS session, min(action_time) AS started, max(action_time) AS ended, count(*) AS events,
       coalesce(max(action_type) FILTER (WHERE action_type BETWEEN 5 AND 9), 0) AS stage
FROM v GROUP BY userid, session
"""


#: Days before an order over which events are counted.
ORDER_DAYS = (1, 7, 15)


def order_time_features(spark, root):
    """For each past order, what its user had done before it: a training set without leaks from later events.

    Every order asks for running totals at its own time and at each window's start; the counts of a
    window are their difference. Orders and events share one ordered stream per user, so no order is
    joined to all events before it.
    """
    past = distinct_orders(spark, root, ("orderid", USER, "order_time", "order_type"))
    at = F.col("time")
    happened = actions(spark, root).withColumn("time", F.col(TIME).cast("long")).groupBy(USER, "time").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col(TYPE).between(5, 9)).alias("funnel"),
        F.max(F.struct(at.alias("at"), F.col(TYPE).alias("type"))).alias("event"))
    bought = past.withColumn("time", F.col("order_time")).groupBy(USER, "time").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(F.col("order_type") == 1).alias("premium"), F.max("time").alias("order"))
    asked = past.select(USER, "orderid", "order_time", "order_type", F.explode(F.array(*map(F.lit, (0, *ORDER_DAYS)))).alias("days"))
    asked = asked.withColumn("time", F.col("order_time") - 86400 * F.col("days"))
    stream = asked.unionByName(happened, True).unionByName(bought, True)
    # At equal times questions stand first: only what came strictly before counts.
    stream = stream.withColumn("given", F.col("orderid").isNull()).withColumn("kind", F.col("events").isNull())
    known = sequence.running_total(stream, [USER], ["time", "given", "kind", "orderid", "days"], "time",
                                   ["events", "funnel", "orders", "premium"], latest=["event", "order"]).filter(~F.col("given"))
    when = lambda c, days=0: F.max(F.when(F.col("days") == days, F.col(c)))
    return known.groupBy("orderid").agg(
        *[F.first(c).alias(c) for c in (USER, "order_time", "order_type")], when("cum_events").alias("events"),
        *[(when("cum_events") - when("cum_events", d)).alias(f"events_{d}d") for d in ORDER_DAYS],
        (when("cum_funnel") - when("cum_funnel", ORDER_DAYS[-1])).alias(f"funnel_{ORDER_DAYS[-1]}d"),
        when("last_event")["type"].alias("last_type"), (F.first("order_time") - when("last_event")["at"]).alias("secs_since_event"),
        when("cum_orders").alias("prior_orders"), when("cum_premium").alias("prior_premium"),
        (F.first("order_time") - when("last_order")).alias("secs_since_order"))


ORDER_TIME_FEATURES_SQL = """
WITH o AS (SELECT DISTINCT orderid, userid, order_time, order_type FROM order_history),
e AS (SELECT o.orderid, count(a.userid) AS events, """ + ", ".join(
    f"count(*) FILTER (WHERE a.action_time >= o.order_time - 86400 * {d}) AS events_{d}d" for d in ORDER_DAYS) + """,
             count(*) FILTER (WHERE a.action_time >= o.order_time - 86400 * 15 AND a.action_type BETWEEN 5 AND 9) AS funnel_15d,
             arg_max(a.action_type, a.action_time * 100 + a.action_type) AS last_type,
             any_value(o.order_time) - max(a.action_time) AS secs_since_event
      FROM o LEFT JOIN user_actions a ON a.userid = o.userid AND a.action_time < o.order_time GROUP BY o.orderid),
p AS (SELECT o.orderid, count(b.orderid) AS prior_orders, count(*) FILTER (WHERE b.order_type = 1) AS prior_premium,
             any_value(o.order_time) - max(b.order_time) AS secs_since_order
      FROM o LEFT JOIN o b ON b.userid = o.userid AND b.order_time < o.order_time GROUP BY o.orderid)
SELECT * FROM o JOIN e USING (orderid) JOIN p USING (orderid)
"""


def user_sequence_features_long(spark, root):
    """Every feature that depends on an event's rank, one row per user and feature that has a value.

    Features are named by the query that defines them, the event type if there is one, and the column.
    """
    rows = stored(seq(spark, root), "event_sequence")
    out = None
    for build in (events.nth_events, events.nth_event_deltas, events.edge_gaps, events.recent_gap_parts, events.gap_stats,
                  events.time_to_first_target, events.steps_since_last, events.time_since_last, events.recurrence_stats,
                  events.gaps_since_last, events.mean_gap_by_type):
        df = build(rows)
        kind = next((c for c in (TYPE, "target") if c in df.columns), None)
        cells = []
        for c in (c for c in df.columns if c not in (USER, kind)):
            value, parts = F.col(c).cast("double"), [F.lit(build.__name__), *([F.col(kind)] if kind else []), F.lit(c)]
            if c == "steps_5_to_6":  # The same on all rows of a user.
                value, parts = F.when(F.col(kind) == 1, value), [F.lit(build.__name__), F.lit(c)]
            cells.append(F.struct(F.concat_ws(".", *parts).alias("feature"), value.alias("value")))
        part = df.select(USER, F.inline(F.filter(F.array(*cells), lambda x: x["value"].isNotNull())))
        out = part if out is None else out.unionByName(part)
    return out


PLACES = ["city", "country", "continent"]


def first_seen_place_codes(spark, root):
    """Each order's city, country and continent as numbers in the order of their first booking.

    Codes stay the same as later orders arrive, unlike codes by name. A missing place is a place.
    """
    rows = stored(distinct_orders(spark, root, ("orderid", "order_time", *PLACES)), "distinct_orders")
    out = rows
    for c in PLACES:
        codes = encoders.first_seen_codes(rows, c, ["order_time", "orderid"]).withColumnRenamed("code", f"{c}_code")
        out = out.join(codes, F.col(c).eqNullSafe(F.col("value"))).drop("value")
    return out.select("orderid", *[f"{c}_code" for c in PLACES])


def _first_seen_sql() -> str:
    firsts = ", ".join(f"{c}_f AS (SELECT {c}, row_number() OVER (ORDER BY min((order_time, orderid))) - 1 AS code FROM o GROUP BY {c})"
                       for c in PLACES)
    joins = " ".join(f"JOIN {c}_f ON o.{c} IS NOT DISTINCT FROM {c}_f.{c}" for c in PLACES)
    codes = ", ".join(f"CAST({c}_f.code AS INTEGER) AS {c}_code" for c in PLACES)
    return (f"WITH o AS (SELECT DISTINCT orderid, order_time, {', '.join(PLACES)} FROM order_history), {firsts} "
            f"SELECT o.orderid, {codes} FROM o {joins}")


FIRST_SEEN_PLACE_CODES_SQL = _first_seen_sql()


def weekly_retention(spark, root):
    """How many of the users who started in a given week are still active in later weeks."""
    week = F.date_trunc("week", F.timestamp_seconds("action_time")).cast("date")
    seen = read_table(spark, root, "user_actions", [USER, "action_time"]).select(USER, week.alias("seen")).distinct()
    started = seen.groupBy(USER).agg(F.min("seen").alias("cohort"))
    cohorts = started.groupBy("cohort").agg(F.count(F.lit(1)).alias("users"))
    active = seen.join(started, USER).groupBy("cohort", "seen").agg(F.count(F.lit(1)).alias("active"))
    return active.join(cohorts, "cohort").select(
        "cohort", F.floor(F.datediff("seen", "cohort") / 7).cast("int").alias("week"), "users", "active",
        (F.col("active") / F.col("users")).alias("share"))


WEEKLY_RETENTION_SQL = """
WITH s AS (SELECT DISTINCT userid, CAST(date_trunc('week', make_timestamp(action_time * 1000000)) AS DATE) AS seen FROM user_actions),
c AS (SELECT userid, min(seen) AS cohort FROM s GROUP BY 1), u AS (SELECT cohort, count(*) AS users FROM c GROUP BY 1)
SELECT cohort, CAST((seen - cohort) // 7 AS INTEGER) AS week, users, count(*) AS active, count(*) / any_value(users) AS share
FROM s JOIN c USING (userid) JOIN u USING (cohort) GROUP BY cohort, seen, users
"""
