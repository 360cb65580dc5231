"""Mouse-track jobs: parse packed tracks, quarantine malformed ones and compute
per-track motion features for telling humans from bots.

All features are map-side column expressions over each track's point array
(see :mod:`kiln.operators.tracks`); only the final writes shuffle nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators import tracks as T
from kiln.session import fresh_path
from kiln.sources.tables import read_table


def parsed_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Well-formed tracks as one row each with their point array."""
    raw = read_table(spark, root, "mouse_tracks", ["id", "trajectory", "aim", "label"])
    return T.well_formed(T.parse_tracks(raw))


def track_parse(spark, root):
    """One row per point of every well-formed track, from the typed table that this job writes.
    The ids of malformed tracks are written beside it, as ``quarantine``."""
    out = fresh_path(spark, "tracks")
    parsed = T.parse_tracks(read_table(spark, root, "mouse_tracks", ["id", "trajectory", "aim", "label"]))
    T.malformed(parsed).write.parquet(f"{out}/quarantine")
    T.points(T.well_formed(parsed)).write.parquet(f"{out}/points")
    return spark.read.parquet(f"{out}/points")


def padded_track_points(spark, root, length: int = 300):
    """Every track as ``length`` points [x, y, t] in file order: cut there, or filled up with zeros."""
    own = F.transform("points", lambda p: F.array(p["x"], p["y"], p["t"]))
    rest = F.array_repeat(F.array(*[F.lit(0.0)] * 3), length)
    return parsed_tracks(spark, root).select("id", "label", F.slice(F.concat(own, rest), 1, length).alias("points"))


def track_axis_stats(spark, root):
    """Per track and axis, count and summary statistics of x, y and t."""
    return T.axis_stats(parsed_tracks(spark, root))


def track_delta_stats(spark, root):
    """Per track and axis, statistics of the step differences."""
    return T.delta_stats(parsed_tracks(spark, root))


def track_variation_backtracks(spark, root):
    """Per track and axis, mean absolute step change per point and backward / forward steps."""
    return T.variation_backtracks(parsed_tracks(spark, root))


def track_slope_stats(spark, root):
    """Per track, statistics of the step slopes dy/dx."""
    return T.slope_stats(parsed_tracks(spark, root))


def distinct_point_ratio(spark, root):
    """Per track, distinct (x, y) positions divided by points."""
    return T.distinct_point_ratio(parsed_tracks(spark, root))


def target_offset(spark, root):
    """Per track, the target and the offset of the last point from it."""
    return T.target_offset(parsed_tracks(spark, root))


def overall_motion(spark, root):
    """Per track and axis, displacement, duration, velocity and acceleration measure."""
    return T.overall_motion(parsed_tracks(spark, root))


def segment_motion(spark, root):
    """Per track, the motion measures over the start, middle and end segments."""
    return T.segment_motion(parsed_tracks(spark, root))


def step_distance_stats(spark, root):
    """Per track, statistics of Euclidean step lengths."""
    return T.step_distance_stats(parsed_tracks(spark, root))


def log_speed_stats(spark, root):
    """Per track, statistics of log speed, log acceleration and log angle."""
    return T.log_speed_stats(parsed_tracks(spark, root))


def log_motion_changes(spark, root):
    """Per track, how log speed, log acceleration and log angle change from step to step, and their kurtosis."""
    return T.log_motion_changes(parsed_tracks(spark, root))


def target_approach_stats(spark, root):
    """Per track, statistics of the step change in distance to the target."""
    return T.target_approach_stats(parsed_tracks(spark, root))


def target_angle_stats(spark, root):
    """Per track, statistics of a log-angle measure of each point relative to the target."""
    return T.target_angle_stats(parsed_tracks(spark, root))


def track_polyfit(spark, root):
    """Per track, fitted values and residual sum of squares of a degree-6 polynomial of t on x."""
    return T.polyfit(parsed_tracks(spark, root), 6)


def track_zscore(spark, root):
    """Each axis standardised within its track by mean and population standard deviation."""
    return T.zscore(parsed_tracks(spark, root))


def track_robust_scale(spark, root):
    """Each axis scaled within its track by median and mean absolute deviation."""
    return T.robust_scale(parsed_tracks(spark, root))


# --- SQL statements of the same results ----------------------------------------------------------

def _num(expr: str, i: int) -> str:
    return f"TRY_CAST(trim(string_split(trim({expr}), ',')[{i}]) AS DOUBLE)"


POINTS_SQL = f"""
WITH pc AS (
  SELECT id, label, aim, list_filter(string_split(trajectory, ';'), lambda p: trim(p) <> '') AS ps FROM mouse_tracks
), good AS (
  SELECT id, label, ps, {_num('aim', 1)} AS gx, {_num('aim', 2)} AS gy FROM pc
  WHERE len(ps) > 0 AND len(string_split(trim(aim), ',')) = 2 AND {_num('aim', 1)} IS NOT NULL AND {_num('aim', 2)} IS NOT NULL
    AND list_bool_and(list_transform(ps, lambda p: len(string_split(trim(p), ',')) = 3
        AND {_num('p', 1)} IS NOT NULL AND {_num('p', 2)} IS NOT NULL AND {_num('p', 3)} IS NOT NULL))
), u AS (SELECT id, label, gx, gy, unnest(ps) AS p, generate_subscripts(ps, 1) AS i FROM good),
pts AS (SELECT id, CAST(i - 1 AS INTEGER) AS pos, {_num('p', 1)} AS x, {_num('p', 2)} AS y, {_num('p', 3)} AS t,
               gx, gy, label FROM u),
d AS (SELECT *, x - lag(x) OVER w AS dx, y - lag(y) OVER w AS dy, t - lag(t) OVER w AS dt,
             count(*) OVER (PARTITION BY id) AS n
      FROM pts WINDOW w AS (PARTITION BY id ORDER BY pos))
"""

TRACK_PARSE_SQL = POINTS_SQL + "SELECT id, pos, x, y, t, gx, gy, label FROM pts"


def _axis_union(body: str, axes=("x", "y", "t")) -> str:
    return " UNION ALL ".join(body.format(a=a) for a in axes)


TRACK_AXIS_STATS_SQL = POINTS_SQL + ", m AS (SELECT *, " + ", ".join(
    f"avg({a}) OVER (PARTITION BY id) AS m{a}" for a in "xyt") + " FROM pts) " + _axis_union("""
SELECT id, '{a}' AS axis, count(*) AS n, avg({a}) AS mean, min({a}) AS min, max({a}) AS max, max({a}) - min({a}) AS range,
       median({a}) AS median, avg(abs({a} - m{a})) AS mad, var_samp({a}) AS var, stddev_samp({a}) AS std,
       arg_min({a}, pos) AS first, arg_max({a}, pos) AS last FROM m GROUP BY id""")

TRACK_DELTA_STATS_SQL = POINTS_SQL + _axis_union("""
SELECT id, '{a}' AS axis, min(d{a}) AS d_min, max(d{a}) AS d_max, avg(d{a}) AS d_mean,
       coalesce(var_pop(d{a}), 0.0) AS d_var_pop, var_samp(d{a}) AS d_var FROM d GROUP BY id""")

TRACK_VARIATION_BACKTRACKS_SQL = POINTS_SQL + _axis_union("""
SELECT id, '{a}' AS axis, coalesce(sum(abs(d{a})), 0) / count(*) AS variation,
       count(*) FILTER (WHERE d{a} < 0) AS back, count(*) FILTER (WHERE d{a} > 0) AS forth,
       least(count(*) FILTER (WHERE d{a} < 0), count(*) FILTER (WHERE d{a} > 0)) AS turn_min FROM d GROUP BY id""")

TRACK_SLOPE_STATS_SQL = POINTS_SQL + """
, s AS (SELECT id, CASE WHEN n = 1 THEN 0.0 WHEN dx = 0 THEN 0.0 ELSE dy / dx END AS s FROM d WHERE pos > 0 OR n = 1)
SELECT id, count(*) FILTER (WHERE s <> 0) AS nonzero, min(s) AS s_min, max(s) AS s_max, max(s) - min(s) AS s_range,
       avg(s) AS s_mean, var_pop(s) AS s_var_pop FROM s GROUP BY id
"""

DISTINCT_POINT_RATIO_SQL = POINTS_SQL + """
SELECT id, CAST(count(DISTINCT (x, y)) AS DOUBLE) / count(*) AS ratio FROM pts GROUP BY id
"""

TARGET_OFFSET_SQL = POINTS_SQL + """
SELECT id, any_value(gx) AS gx, any_value(gy) AS gy, arg_max(x, pos) - any_value(gx) AS off_x,
       arg_max(y, pos) - any_value(gy) AS off_y,
       sqrt(power(arg_max(x, pos) - any_value(gx), 2) + power(arg_max(y, pos) - any_value(gy), 2)) AS dist
FROM pts GROUP BY id
"""

OVERALL_MOTION_SQL = POINTS_SQL + """
, e AS (SELECT id, arg_min(x, pos) AS x0, arg_max(x, pos) AS x1, arg_min(y, pos) AS y0, arg_max(y, pos) AS y1,
               abs(arg_max(t, pos) - arg_min(t, pos)) AS dur FROM pts GROUP BY id)
""" + " UNION ALL ".join(f"""
SELECT id, '{a}' AS axis, {a}1 - {a}0 AS disp, dur AS duration,
       CASE WHEN dur <> 0 THEN ({a}1 - {a}0) / dur END AS velocity,
       CASE WHEN dur <> 0 THEN 2 * ({a}1 - {a}0) / sqrt(dur) END AS accel FROM e""" for a in "xy")

SEGMENT_MOTION_SQL = POINTS_SQL + """
, nn AS (SELECT id, count(*) AS n FROM pts GROUP BY id),
seg AS (
  SELECT id, 'start' AS segment, 0 AS lo, 4 AS hi FROM nn WHERE n > 10
  UNION ALL SELECT id, 'middle', CAST(floor(n / 2) + 1 - 2 AS INTEGER), CAST(floor(n / 2) + 1 + 2 AS INTEGER) FROM nn WHERE n > 10
  UNION ALL SELECT id, 'end', n - 5, n - 1 FROM nn WHERE n > 10
  UNION ALL SELECT id, s, 0, n - 1 FROM nn, (VALUES ('start'), ('middle'), ('end')) v(s) WHERE n <= 10
),
e AS (SELECT seg.id, seg.segment, a.x AS x0, b.x AS x1, a.y AS y0, b.y AS y1, abs(b.t - a.t) AS dur
      FROM seg JOIN pts a ON a.id = seg.id AND a.pos = seg.lo JOIN pts b ON b.id = seg.id AND b.pos = seg.hi)
""" + " UNION ALL ".join(f"""
SELECT id, '{a}' AS axis, segment, {a}1 - {a}0 AS disp, dur AS duration,
       CASE WHEN dur <> 0 THEN ({a}1 - {a}0) / dur END AS velocity,
       CASE WHEN dur <> 0 THEN 2 * ({a}1 - {a}0) / sqrt(dur) END AS accel FROM e""" for a in "xy")

STEP_DISTANCE_STATS_SQL = POINTS_SQL + """
, s AS (SELECT id, sqrt(dx * dx + dy * dy) AS dist FROM d)
SELECT id, min(dist) AS dist_min, max(dist) AS dist_max, avg(dist) AS dist_mean, var_samp(dist) AS dist_var
FROM s GROUP BY id
"""

_LOG_MEASURES_SQL = POINTS_SQL + """
, s AS (SELECT id, pos, ln(1 + sqrt(dx * dx + dy * dy)) - CASE WHEN 1 + dt > 0 THEN ln(1 + dt) END AS s, dt,
               CASE WHEN 1 + dy > 0 THEN ln(1 + dy) END - CASE WHEN 1 + dx > 0 THEN ln(1 + dx) END AS g
        FROM d WHERE pos > 0),
a AS (SELECT id, pos, s, g, CASE WHEN s > -1 THEN ln(1 + s) END - CASE WHEN 1 + dt > 0 THEN ln(1 + dt) END AS a FROM s),
l AS (SELECT id, pos, 'speed' AS measure, s AS v FROM a UNION ALL SELECT id, pos, 'accel', a FROM a
      UNION ALL SELECT id, pos, 'angle', g FROM a),
ids AS (SELECT DISTINCT id FROM pts), ms AS (SELECT * FROM (VALUES ('speed'), ('accel'), ('angle')) m(measure))
"""

LOG_SPEED_STATS_SQL = _LOG_MEASURES_SQL + """
, r AS (SELECT *, row_number() OVER (PARTITION BY id, measure ORDER BY pos DESC) AS rk FROM l WHERE v IS NOT NULL)
SELECT ids.id, ms.measure, min(r.v) AS v_min, max(r.v) AS v_max, avg(r.v) AS v_mean, median(r.v) AS v_median,
       var_samp(r.v) AS v_var, avg(r.v) FILTER (WHERE r.rk <= 5) AS last5_mean
FROM ids CROSS JOIN ms LEFT JOIN r ON r.id = ids.id AND r.measure = ms.measure GROUP BY ids.id, ms.measure
"""

LOG_MOTION_CHANGES_SQL = _LOG_MEASURES_SQL + """
, c AS (SELECT *, v - lag(v) OVER (PARTITION BY id, measure ORDER BY pos) AS d FROM l)
SELECT ids.id, ms.measure, median(c.d) AS d_median, avg(c.d) AS d_mean, var_samp(c.d) AS d_var, max(c.d) AS d_max,
       CASE WHEN count(c.v) < 4 THEN NULL WHEN min(c.v) = max(c.v) THEN 0.0 ELSE kurtosis(c.v) END AS kurt
FROM ids CROSS JOIN ms LEFT JOIN c ON c.id = ids.id AND c.measure = ms.measure GROUP BY ids.id, ms.measure
"""

TARGET_APPROACH_STATS_SQL = POINTS_SQL + """
, r AS (SELECT id, pos, n, sqrt(power(x - gx, 2) + power(y - gy, 2)) AS r FROM d),
c AS (SELECT id, pos, n, r - lag(r) OVER (PARTITION BY id ORDER BY pos) AS c FROM r)
SELECT id, CASE WHEN max(n) = 1 THEN -1.0 ELSE min(c) END AS c_min, CASE WHEN max(n) = 1 THEN -1.0 ELSE max(c) END AS c_max,
       CASE WHEN max(n) = 1 THEN -1.0 ELSE avg(c) END AS c_mean, var_samp(c) AS c_var,
       CASE WHEN max(n) = 1 THEN -1.0 ELSE arg_max(c, pos) END AS c_last
FROM c GROUP BY id
"""

TARGET_ANGLE_STATS_SQL = POINTS_SQL + """
, h AS (SELECT id, pos, CASE WHEN 1 + y - gy > 0 AND 1 + x - gx > 0 THEN ln(1 + y - gy) - ln(1 + x - gx) END AS h FROM pts),
dh AS (SELECT id, pos, h, h - lag(h) OVER (PARTITION BY id ORDER BY pos) AS dh FROM h)
SELECT id, arg_max_null(h, pos) AS h_last, avg(h) AS h_mean, var_samp(h) AS h_var, min(h) AS h_min, max(h) AS h_max,
       coalesce(arg_max(dh, pos) FILTER (WHERE dh IS NOT NULL), -1.0) AS dh_last, avg(dh) AS dh_mean,
       var_samp(dh) AS dh_var, min(dh) AS dh_min, max(dh) AS dh_max
FROM dh GROUP BY id
"""

TRACK_ZSCORE_SQL = POINTS_SQL + """
, m AS (SELECT *, """ + ", ".join(f"avg({a}) OVER (PARTITION BY id) AS m{a}, stddev_pop({a}) OVER (PARTITION BY id) AS s{a}"
                                  for a in "xyt") + """ FROM pts)
SELECT id, pos, """ + ", ".join(f"CASE WHEN s{a} = 0 THEN 0.0 ELSE ({a} - m{a}) / s{a} END AS z{a}" for a in "xyt") + " FROM m"

TRACK_ROBUST_SCALE_SQL = POINTS_SQL + """
, m AS (SELECT *, """ + ", ".join(f"avg({a}) OVER (PARTITION BY id) AS m{a}, median({a}) OVER (PARTITION BY id) AS md{a}"
                                  for a in "xyt") + """ FROM pts),
a AS (SELECT *, """ + ", ".join(f"avg(abs({a} - m{a})) OVER (PARTITION BY id) AS ad{a}" for a in "xyt") + """ FROM m)
SELECT id, pos, """ + ", ".join(f"CASE WHEN ad{a} = 0 THEN 0.0 ELSE ({a} - md{a}) / ad{a} END AS r{a}" for a in "xyt") + " FROM a"
