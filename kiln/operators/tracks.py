"""Pointer-trajectory features.

A track arrives as one row: a packed ``x,y,t;x,y,t;...;`` string and a target
``gx,gy``. :func:`parse_tracks` turns it into an ordered array of points in the
same row. Every per-track statistic below is then a column expression over
that array (Spark's higher-order array functions), so a track's features are
computed where the row already is: no shuffle, no per-row Python, and a
track's size is bounded by its own row. Point-level outputs use ``posexplode``
at the end.

Points keep file order; ``pos`` is 0-based and never re-sorted by time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.functions.moments import array_moments

AXES = ("x", "y", "t")


# --- parsing -------------------------------------------------------------------------------------

def _numbers(s: Column, k: int) -> tuple[Column, Column]:
    """Split ``s`` on commas into ``k`` doubles; also return whether it is well formed."""
    parts = F.split(F.trim(s), ",")
    vals = [F.try_element_at(parts, F.lit(i + 1)) for i in range(k)]
    nums = [F.trim(v).try_cast("double") for v in vals]
    ok = F.size(parts) == k
    for n in nums:
        ok = ok & n.isNotNull()
    return F.array(*nums), ok


def parse_tracks(tracks: DataFrame, id_col: str = "id", track: str = "trajectory", target: str = "aim",
                 label: str | None = "label") -> DataFrame:
    """Parse packed tracks into ``points`` (array of struct x, y, t), ``gx``, ``gy``
    and ``ok`` (False when any piece or the target is malformed).

    Empty pieces (the one after the final ``;``) are dropped; white space
    around numbers is ignored.
    """
    pieces = F.filter(F.split(F.col(track), ";"), lambda p: F.trim(p) != "")
    parsed = F.transform(pieces, lambda p: F.struct(
        F.size(F.split(F.trim(p), ",")).alias("k"),
        *[F.trim(F.try_element_at(F.split(F.trim(p), ","), F.lit(i + 1))).try_cast("double").alias(a)
          for i, a in enumerate(AXES)]))
    good = F.forall(parsed, lambda s: (s.k == 3) & s.x.isNotNull() & s.y.isNotNull() & s.t.isNotNull())
    g, g_ok = _numbers(F.col(target), 2)
    cols = [F.col(id_col).alias("id")]
    if label:
        cols.append(F.col(label).cast("int").alias("label"))
    return tracks.select(
        *cols,
        F.transform(parsed, lambda s: F.struct(s.x.alias("x"), s.y.alias("y"), s.t.alias("t"))).alias("points"),
        g[0].alias("gx"), g[1].alias("gy"),
        (good & g_ok & (F.size(pieces) > 0)).alias("ok"),
    )


def well_formed(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("ok")).drop("ok")


def malformed(parsed: DataFrame) -> DataFrame:
    return parsed.filter(~F.col("ok")).select("id")


def points(parsed: DataFrame) -> DataFrame:
    """One row per point: id, pos (0-based), x, y, t, gx, gy and the label if present."""
    extra = ["label"] if "label" in parsed.columns else []
    return parsed.select("id", "gx", "gy", *extra, F.posexplode("points").alias("pos", "p")).select(
        "id", F.col("pos").cast("int"), "p.x", "p.y", "p.t", "gx", "gy", *extra)


# --- array statistics ----------------------------------------------------------------------------
#
# Helpers take column *names* of arrays already materialised by an earlier
# projection. A statistic that needs the mean (variance, deviations) reads a
# ``<name>_mean`` column computed in a previous step instead of nesting the
# mean inside its lambda, which would re-evaluate it for every element.
# Spark keeps such staged projections apart because they reference
# non-trivial expressions more than once.

def _c(name: str) -> Column:
    return F.col(name)


def _field(c: str):
    return lambda p: p[c]


def arr_sum(a: Column) -> Column:
    return F.aggregate(a, F.lit(0.0), lambda acc, v: acc + v)


def arr_mean(a: Column) -> Column:
    return F.when(F.size(a) > 0, arr_sum(a) / F.size(a))


def arr_median(a: Column) -> Column:
    s = F.array_sort(a)
    n = F.size(a)
    lo = F.try_element_at(s, F.greatest(F.floor((n + 1) / 2), F.lit(1)).cast("int"))
    hi = F.try_element_at(s, F.greatest(F.ceil((n + 1) / 2), F.lit(1)).cast("int"))
    return F.when(n > 0, (lo + hi) / 2)


def arr_last(a: Column) -> Column:
    return F.try_element_at(a, F.greatest(F.size(a), F.lit(1)))


def arr_first(a: Column) -> Column:
    return F.try_element_at(a, F.lit(1))


def deltas(a: Column) -> Column:
    """Step differences ``a[i] - a[i-1]``; empty for a single value. ``a`` should be a column reference."""
    return F.transform(F.slice(a, F.lit(2), F.greatest(F.size(a) - 1, F.lit(0))),
                       lambda v, i: v - F.element_at(a, i + 1))


def non_null(a: Column) -> Column:
    return F.filter(a, lambda v: v.isNotNull())


def with_arrays(df: DataFrame, arrays: dict[str, Column]) -> DataFrame:
    """Materialise named arrays, then their count and mean, in two projections."""
    df = df.withColumns(arrays)
    return df.withColumns({f"{k}_mean": arr_mean(_c(k)) for k in arrays})


def sq_dev(name: str) -> Column:
    m = _c(f"{name}_mean")
    return F.aggregate(_c(name), F.lit(0.0), lambda acc, v: acc + (v - m) * (v - m))


def abs_dev(name: str) -> Column:
    m = _c(f"{name}_mean")
    return F.aggregate(_c(name), F.lit(0.0), lambda acc, v: acc + F.abs(v - m))


def var(name: str, ddof: int = 1) -> Column:
    n = F.size(_c(name))
    return F.when(n > ddof, sq_dev(name) / (n - ddof))


def mad(name: str) -> Column:
    """Mean absolute deviation from the mean."""
    n = F.size(_c(name))
    return F.when(n > 0, abs_dev(name) / n)


def last_k_mean(name: str, k: int = 5) -> Column:
    a = _c(name)
    n = F.size(a)
    return F.when(n > 0, arr_mean(F.slice(a, F.greatest(n - k + 1, F.lit(1)), F.lit(k))))


def axes(parsed: DataFrame) -> DataFrame:
    """Add the x, y and t arrays (named ``ax_x`` ...) and their step differences (``d_x`` ...)."""
    df = parsed.withColumns({f"ax_{c}": F.transform(F.col("points"), _field(c)) for c in AXES})
    return df.withColumns({f"d_{c}": deltas(_c(f"ax_{c}")) for c in AXES})


Rows = list[tuple[dict[str, str], dict[str, Column]]]


def emit(df: DataFrame, rows: Rows, wide: bool = False, prefix: str = "") -> DataFrame:
    """Long form: one row per label set (for example per axis) with the value columns.
    Wide form: every value as its own column ``<prefix>_<labels>_<name>``."""
    if wide:
        return df.select("id", *wide_columns(rows, prefix))
    structs = [F.struct(*[F.lit(v).alias(k) for k, v in labels.items()], *[c.alias(k) for k, c in values.items()])
               for labels, values in rows]
    return df.select("id", F.explode(F.array(*structs)).alias("r")).select("id", "r.*")


def wide_columns(rows: Rows, prefix: str) -> list[Column]:
    out = []
    for labels, values in rows:
        stem = "_".join([prefix, *labels.values()]).strip("_")
        out += [c.cast("double").alias(f"{stem}_{k}") for k, c in values.items()]
    return out


# --- per-track features --------------------------------------------------------------------------
#
# Each ``*_parts`` function adds the staged columns it needs to ``df`` and
# returns the feature expressions; the public functions emit them in long
# form, and :func:`feature_table` chains all parts into one wide projection.

def axis_parts(df: DataFrame) -> tuple[DataFrame, Rows]:
    df = df.withColumns({f"ax_{c}": F.transform(F.col("points"), _field(c)) for c in AXES})
    df = df.withColumns({f"ax_{c}_mean": arr_mean(_c(f"ax_{c}")) for c in AXES})
    df = df.withColumns({f"v_{c}": var(f"ax_{c}") for c in AXES})
    rows = []
    for c in AXES:
        a = _c(f"ax_{c}")
        v = _c(f"v_{c}")
        rows.append(({"axis": c}, {
            "n": F.size(a).cast("long"), "mean": _c(f"ax_{c}_mean"), "min": F.array_min(a), "max": F.array_max(a),
            "range": F.array_max(a) - F.array_min(a), "median": arr_median(a), "mad": mad(f"ax_{c}"),
            "var": v, "std": F.sqrt(v), "first": arr_first(a), "last": arr_last(a)}))
    return df, rows


def axis_stats(parsed: DataFrame) -> DataFrame:
    """Per track and axis: count, mean, min, max, range, median, mean absolute deviation,
    sample variance and std, first and last value."""
    return emit(*axis_parts(parsed))


def delta_parts(df: DataFrame) -> tuple[DataFrame, Rows]:
    df = axes(df)
    df = df.withColumns({f"d_{c}_mean": arr_mean(_c(f"d_{c}")) for c in AXES})
    rows = []
    for c in AXES:
        d = _c(f"d_{c}")
        rows.append(({"axis": c}, {
            "d_min": F.array_min(d), "d_max": F.array_max(d), "d_mean": _c(f"d_{c}_mean"),
            "d_var_pop": F.coalesce(var(f"d_{c}", 0), F.lit(0.0)), "d_var": var(f"d_{c}", 1)}))
    return df, rows


def delta_stats(parsed: DataFrame) -> DataFrame:
    """Per track and axis: min, max, mean, population and sample variance of step differences."""
    return emit(*delta_parts(parsed))


def variation_parts(df: DataFrame) -> tuple[DataFrame, Rows]:
    df = axes(df)
    rows = []
    for c in AXES:
        d = _c(f"d_{c}")
        back = F.size(F.filter(d, lambda v: v < 0)).cast("long")
        forth = F.size(F.filter(d, lambda v: v > 0)).cast("long")
        rows.append(({"axis": c}, {
            "variation": F.aggregate(d, F.lit(0.0), lambda acc, v: acc + F.abs(v)) / F.size("points"),
            "back": back, "forth": forth, "turn_min": F.least(back, forth)}))
    return df, rows


def variation_backtracks(parsed: DataFrame) -> DataFrame:
    """Per track and axis: sum of absolute steps divided by points, and backward / forward step counts."""
    return emit(*variation_parts(parsed))


def slope_parts(df: DataFrame) -> tuple[DataFrame, Rows]:
    df = axes(df)
    s = F.zip_with(_c("d_x"), _c("d_y"), lambda a, b: F.when(a == 0, F.lit(0.0)).otherwise(b / a))
    df = with_arrays(df, {"slope": F.when(F.size("points") <= 1, F.array(F.lit(0.0))).otherwise(s)})
    a = _c("slope")
    return df, [({}, {
        "nonzero": F.size(F.filter(a, lambda v: v != 0)).cast("long"), "s_min": F.array_min(a),
        "s_max": F.array_max(a), "s_range": F.array_max(a) - F.array_min(a), "s_mean": _c("slope_mean"),
        "s_var_pop": var("slope", 0)})]


def slope_stats(parsed: DataFrame) -> DataFrame:
    """Step slopes dy/dx (0 where dx = 0; a single point has the one slope 0): non-zero count,
    min, max, range, mean and population variance."""
    return emit(*slope_parts(parsed))


def distinct_parts(df: DataFrame) -> tuple[DataFrame, Rows]:
    xy = F.transform(F.col("points"), lambda p: F.struct(p.x, p.y))
    return df, [({}, {"ratio": (F.size(F.array_distinct(xy)) / F.size("points")).cast("double")})]


def distinct_point_ratio(parsed: DataFrame) -> DataFrame:
    """Distinct (x, y) positions divided by points."""
    return emit(*distinct_parts(parsed))


def offset_parts(df: DataFrame) -> tuple[DataFrame, Rows]:
    last = arr_last(F.col("points"))
    df = df.withColumns({"off_x": last.x - F.col("gx"), "off_y": last.y - F.col("gy")})
    return df, [({}, {"gx": _c("gx"), "gy": _c("gy"), "off_x": _c("off_x"), "off_y": _c("off_y"),
                      "dist": F.sqrt(_c("off_x") * _c("off_x") + _c("off_y") * _c("off_y"))})]


def target_offset(parsed: DataFrame) -> DataFrame:
    """Target, offset of the last point from it and that distance."""
    return emit(*offset_parts(parsed))


def _motion(first: Column, last: Column, c: str) -> dict[str, Column]:
    disp = (last[c] - first[c]).cast("double")
    dur = F.abs(last["t"] - first["t"]).cast("double")
    return {"disp": disp, "duration": dur,
            "velocity": F.when(dur != 0, disp / dur),
            "accel": F.when(dur != 0, 2 * disp / F.sqrt(dur))}


def motion_parts(df: DataFrame) -> tuple[DataFrame, Rows]:
    df = df.withColumns({"_first": arr_first(F.col("points")), "_last": arr_last(F.col("points"))})
    return df, [({"axis": c}, _motion(_c("_first"), _c("_last"), c)) for c in ("x", "y")]


def overall_motion(parsed: DataFrame) -> DataFrame:
    """Per track and axis: displacement, duration, velocity and 2 x displacement / sqrt(duration)."""
    return emit(*motion_parts(parsed))


def segment_parts(df: DataFrame) -> tuple[DataFrame, Rows]:
    p = F.col("points")
    n = F.size(p)
    m = F.floor(n / 2) + 1
    bounds = {"start": (F.lit(0), F.lit(4)), "middle": (m - 2, m + 2), "end": (n - 5, n - 1)}
    ends = {"_first": arr_first(p), "_last": arr_last(p), "_n": n}
    for seg, (lo, hi) in bounds.items():
        ends[f"_{seg}_a"] = F.when(n > 10, F.try_element_at(p, F.greatest(lo + 1, F.lit(1)).cast("int")))
        ends[f"_{seg}_b"] = F.when(n > 10, F.try_element_at(p, F.greatest(hi + 1, F.lit(1)).cast("int")))
    df = df.withColumns(ends)
    rows = []
    for c in ("x", "y"):
        whole = _motion(_c("_first"), _c("_last"), c)
        for seg in bounds:
            part = _motion(_c(f"_{seg}_a"), _c(f"_{seg}_b"), c)
            rows.append(({"axis": c, "segment": seg},
                         {k: F.when(_c("_n") > 10, part[k]).otherwise(whole[k]) for k in part}))
    return df, rows


def segment_motion(parsed: DataFrame) -> DataFrame:
    """overall_motion over the start, middle and end five points (tracks of more than ten points);
    shorter tracks repeat the whole-track values."""
    return emit(*segment_parts(parsed))


def with_step_distances(df: DataFrame) -> DataFrame:
    df = axes(df)
    return with_arrays(df, {"dist": F.zip_with(_c("d_x"), _c("d_y"), lambda a, b: F.sqrt(a * a + b * b))})


def distance_parts(df: DataFrame) -> tuple[DataFrame, Rows]:
    df = with_step_distances(df)
    d = _c("dist")
    return df, [({}, {"dist_min": F.array_min(d), "dist_max": F.array_max(d), "dist_mean": _c("dist_mean"),
                      "dist_var": var("dist", 1)})]


def step_distance_stats(parsed: DataFrame) -> DataFrame:
    """Min, max, mean and sample variance of Euclidean step lengths."""
    return emit(*distance_parts(parsed))


def _ln1p_pos(v: Column) -> Column:
    return F.when(1 + v > 0, F.log1p(v))


MEASURES = ("speed", "accel", "angle")


def with_log_measures(df: DataFrame) -> DataFrame:
    """Per-step log speed, log acceleration and log angle (NULL where undefined), as
    arrays ``speed``, ``accel``, ``angle`` plus their non-NULL values ``nn_*``."""
    df = with_step_distances(df)
    df = df.withColumn("speed", F.zip_with(_c("dist"), _c("d_t"), lambda d, t: F.log1p(d) - _ln1p_pos(t)))
    df = df.withColumns({
        "accel": F.zip_with(_c("speed"), _c("d_t"), lambda v, t: F.when(v > -1, F.log1p(v)) - _ln1p_pos(t)),
        "angle": F.zip_with(_c("d_x"), _c("d_y"), lambda x, y: _ln1p_pos(y) - _ln1p_pos(x)),
    })
    return with_arrays(df, {f"nn_{m}": non_null(_c(m)) for m in MEASURES})


def log_parts(df: DataFrame) -> tuple[DataFrame, Rows]:
    df = with_log_measures(df)
    rows = []
    for name in MEASURES:
        k = f"nn_{name}"
        v = _c(k)
        rows.append(({"measure": name}, {
            "v_min": F.array_min(v), "v_max": F.array_max(v), "v_mean": _c(f"{k}_mean"), "v_median": arr_median(v),
            "v_var": var(k, 1), "last5_mean": last_k_mean(k, 5)}))
    return df, rows


def log_speed_stats(parsed: DataFrame) -> DataFrame:
    """Per track and measure (speed, accel, angle): min, max, mean, median, sample
    variance and the mean of the last five values, NULLs skipped."""
    return emit(*log_parts(parsed))


def log_motion_changes(parsed: DataFrame) -> DataFrame:
    """Per track and measure, statistics of the change from one step to the next, where both have a
    value, and the kurtosis of the measure itself."""
    df = with_log_measures(parsed)
    df = with_arrays(df, {f"ch_{m}": non_null(deltas(_c(m))) for m in MEASURES})
    rows = []
    for name in MEASURES:
        k, v = f"ch_{name}", _c(f"nn_{name}")
        flat = (F.size(v) >= 4) & (F.array_min(v) == F.array_max(v))
        rows.append(({"measure": name}, {
            "d_median": arr_median(_c(k)), "d_mean": _c(f"{k}_mean"), "d_var": var(k, 1), "d_max": F.array_max(_c(k)),
            "kurt": F.when(flat, F.lit(0.0)).otherwise(array_moments(v)["kurt"])}))
    return emit(df, rows)


def approach_parts(df: DataFrame) -> tuple[DataFrame, Rows]:
    df = df.withColumn("_r", F.transform(F.col("points"), lambda p: F.sqrt(
        (p.x - F.col("gx")) * (p.x - F.col("gx")) + (p.y - F.col("gy")) * (p.y - F.col("gy")))))
    df = with_arrays(df, {"chg": deltas(_c("_r"))})
    c = _c("chg")
    one = F.size("points") == 1
    return df, [({}, {
        "c_min": F.when(one, F.lit(-1.0)).otherwise(F.array_min(c)),
        "c_max": F.when(one, F.lit(-1.0)).otherwise(F.array_max(c)),
        "c_mean": F.when(one, F.lit(-1.0)).otherwise(_c("chg_mean")),
        "c_var": var("chg", 1),
        "c_last": F.when(one, F.lit(-1.0)).otherwise(arr_last(c))})]


def target_approach_stats(parsed: DataFrame) -> DataFrame:
    """Step change in distance to the target: min, max, mean, sample variance and last; -1 for one point."""
    return emit(*approach_parts(parsed))


def angle_parts(df: DataFrame) -> tuple[DataFrame, Rows]:
    df = df.withColumn("h", F.transform(F.col("points"), lambda p: F.when(
        (1 + p.y - F.col("gy") > 0) & (1 + p.x - F.col("gx") > 0),
        F.log1p(p.y - F.col("gy")) - F.log1p(p.x - F.col("gx")))))
    df = df.withColumn("dh", deltas(_c("h")))
    df = with_arrays(df, {"hv": non_null(_c("h")), "dv": non_null(_c("dh"))})
    hv, dv = _c("hv"), _c("dv")
    return df, [({}, {
        "h_last": arr_last(_c("h")), "h_mean": _c("hv_mean"), "h_var": var("hv", 1),
        "h_min": F.array_min(hv), "h_max": F.array_max(hv),
        "dh_last": F.coalesce(arr_last(dv), F.lit(-1.0)), "dh_mean": _c("dv_mean"),
        "dh_var": var("dv", 1), "dh_min": F.array_min(dv), "dh_max": F.array_max(dv)})]


def target_angle_stats(parsed: DataFrame) -> DataFrame:
    """Statistics of ln(1 + y - gy) - ln(1 + x - gx) per point and of its step change."""
    return emit(*angle_parts(parsed))


#: Feature groups of the wide per-track table, by column prefix.
FEATURE_PARTS = {
    "axis": axis_parts, "delta": delta_parts, "var": variation_parts, "slope": slope_parts,
    "distinct": distinct_parts, "target": offset_parts, "motion": motion_parts, "segment": segment_parts,
    "step": distance_parts, "log": log_parts, "approach": approach_parts, "angle": angle_parts,
}


def feature_table(parsed: DataFrame, keep: tuple[str, ...] = ("label",)) -> DataFrame:
    """One wide row per track with every feature group, in a single projection chain (no shuffle)."""
    df = parsed
    cols: list[Column] = []
    for prefix, part in FEATURE_PARTS.items():
        df, rows = part(df)
        cols += wide_columns(rows, prefix)
    return df.select("id", *[k for k in keep if k in df.columns], *cols)


def _scaled(parsed: DataFrame, centre: str, prefix: str) -> DataFrame:
    df = parsed.withColumns({f"ax_{c}": F.transform(F.col("points"), _field(c)) for c in AXES})
    df = df.withColumns({f"ax_{c}_mean": arr_mean(_c(f"ax_{c}")) for c in AXES})
    stats = {}
    for c in AXES:
        if centre == "mean":
            stats[f"ctr_{c}"] = _c(f"ax_{c}_mean")
            stats[f"scl_{c}"] = F.sqrt(var(f"ax_{c}", 0))
        else:
            stats[f"ctr_{c}"] = arr_median(_c(f"ax_{c}"))
            stats[f"scl_{c}"] = mad(f"ax_{c}")
    df = df.withColumns(stats)
    scaled = F.transform(F.col("points"), lambda p: F.struct(*[
        F.when(_c(f"scl_{c}") == 0, F.lit(0.0)).otherwise((p[c] - _c(f"ctr_{c}")) / _c(f"scl_{c}")).alias(f"{prefix}{c}")
        for c in AXES]))
    return df.select("id", F.posexplode(scaled).alias("pos", "s")).select(
        "id", F.col("pos").cast("int"), *[F.col(f"s.{prefix}{c}") for c in AXES])


def zscore(parsed: DataFrame) -> DataFrame:
    """Each point's axes standardised by the track's mean and population standard deviation."""
    return _scaled(parsed, "mean", "z")


def robust_scale(parsed: DataFrame) -> DataFrame:
    """Each point's axes centred on the track median and divided by the mean absolute deviation."""
    return _scaled(parsed, "median", "r")


# --- polynomial fit -------------------------------------------------------------------------------

POLYFIT_TYPE = "struct<fitted: array<double>, rss: double>"


def polyfit(parsed: DataFrame, degree: int = 6) -> DataFrame:
    """Per track, the values at each point's x (in point order) of the least-squares
    polynomial of t on x (x centred and scaled for conditioning), and the residual
    sum of squares; NULL where the track has at most ``degree`` distinct x.

    Solving a small dense least-squares problem per row has no SQL equivalent, so
    it runs as an Arrow-batched pandas UDF on the point arrays already in each row:
    map-side, with no shuffle.
    """
    from pyspark.sql.functions import pandas_udf

    # Defined inside so the worker receives the code itself, not a module reference.
    @pandas_udf(POLYFIT_TYPE)
    def fit(xs, ts):
        import numpy as np
        import pandas as pd

        fitted, rss = [], []
        for x, t in zip(xs, ts):
            x = np.asarray(x, dtype=float)
            t = np.asarray(t, dtype=float)
            if len(np.unique(x)) <= degree:
                fitted.append(None)
                rss.append(None)
                continue
            z = (x - x.mean()) / (x.std() or 1.0)
            v = np.vander(z, degree + 1)
            coef, *_ = np.linalg.lstsq(v, t, rcond=None)
            f = v @ coef
            fitted.append(f.tolist())
            rss.append(float(((t - f) ** 2).sum()))
        return pd.DataFrame({"fitted": fitted, "rss": rss})

    df = parsed.withColumns({"ax_x": F.transform(F.col("points"), _field("x")),
                             "ax_t": F.transform(F.col("points"), _field("t"))})
    return df.select("id", fit("ax_x", "ax_t").alias("r")).select("id", "r.fitted", "r.rss")
