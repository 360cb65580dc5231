"""Event-sequence features of an app event log.

The input is a log of ``(user, type, time)`` rows: type 1 opens the app,
2-4 are browsing, 5-9 an ordered purchase funnel, time is epoch seconds.
Rows that are exact copies count as separate events. Within a user the order
is ``(time, type)``; ``pos`` is the 1-based rank.

Two kinds of input are used:

* ``actions`` - the raw log. Features that only need per-user extremes or
  counts (first/last times per type, calendar parts, type profile) are a
  single grouped aggregate with map-side partial aggregation: a heavy user is
  reduced inside every map task before anything is shuffled.
* ``seq`` - the result of :func:`sequence`, which adds ``pos``, ``n`` and
  ``gap`` with the skew-safe :func:`kiln.operators.sequence.ordered`.
  Features that depend on rank or on the previous event take it.

Features defined per ``(user, type)`` are computed wide in one aggregate and
then unpivoted with ``stack``, so every type costs one more aggregate buffer
slot rather than another pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.functions.calendar import hour_band
from kiln.operators.sequence import DEFAULT_ROWS_PER_TASK, attach, ordered

USER, TYPE, TIME = "userid", "action_type", "action_time"
ALL_TYPES = tuple(range(1, 10))


def sequence(actions: DataFrame, rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Ordered events with ``pos``, ``n`` and ``gap`` (seconds since the previous event)."""
    seq = ordered(
        actions.select(USER, TYPE, TIME),
        keys=[USER], order=[TIME, TYPE], spread=TIME, lags=[TIME],
        rows_per_task=rows_per_task,
    )
    return seq.withColumn("gap", F.col(TIME) - F.col(f"prev_{TIME}")).drop(f"prev_{TIME}")


def with_user_values(seq: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    """Attach per-user aggregates (for example the last event time) to every event."""
    vals = seq.groupBy(USER).agg(*[e.alias(k) for k, e in exprs.items()])
    return attach(seq, vals, [USER])


def unpivot(wide: DataFrame, keys: list[str], label: str, values: list, cols: dict[str, str],
            label_type: str = "int") -> DataFrame:
    """Turn ``wide`` into one row per key and label value.

    ``cols`` maps an output column to a template with ``{v}`` for the label value.
    """
    names = list(cols)
    parts = []
    for v in values:
        parts.append(f"CAST({v!r} AS {label_type})" if isinstance(v, str) else f"CAST({v} AS {label_type})")
        parts.extend(f"`{cols[c].format(v=v)}`" for c in names)
    expr = f"stack({len(values)}, {', '.join(parts)}) AS ({label}, {', '.join(names)})"
    return wide.select(*keys, F.expr(expr))


def _at(pos_expr: Column, value: str) -> Column:
    return F.max(F.when(F.col("pos") == pos_expr, F.col(value)))


# --- features over the ordered sequence -------------------------------------------------------

def event_gaps(seq: DataFrame) -> DataFrame:
    """Every event with its rank and the seconds since the user's previous event."""
    return seq.select(
        USER, F.col("pos").cast("int").alias("pos"), TYPE, TIME, "gap",
        F.pmod(F.col("gap"), F.lit(86400)).cast("long").alias("gap_wrapped"),
    )


def gap_stats(seq: DataFrame) -> DataFrame:
    """Mean, sample variance, min, max and population std of a user's gaps."""
    g = F.col("gap")
    return seq.groupBy(USER).agg(
        F.avg(g).alias("gap_mean"), F.var_samp(g).alias("gap_var"),
        F.min(g).alias("gap_min"), F.max(g).alias("gap_max"),
        F.stddev_pop(g).alias("gap_std_pop"),
    )


def edge_gaps(seq: DataFrame) -> DataFrame:
    """The first real gap, the last four gaps and mean / population variance of the last three.

    Users with at most four events repeat their last gap; a single event gives zeros.
    """
    n = F.col("n")
    agg = seq.groupBy(USER).agg(
        F.max("n").alias("n"),
        _at(F.lit(2), "gap").alias("g2"),
        *[_at(n - k + 1, "gap").alias(f"t{k}") for k in range(1, 5)],
    )
    n = F.col("n")
    first = F.when(n == 1, F.lit(0)).otherwise(F.col("g2")).cast("long")
    last = {
        k: (F.when(n == 1, F.lit(0)).when(n <= 4, F.col("t1")).otherwise(F.col(f"t{k}"))).cast("long")
        for k in range(1, 5)
    }
    out = agg.select(USER, first.alias("first_gap"), *[last[k].alias(f"last_gap_{k}") for k in range(1, 5)])
    l1, l2, l3 = (F.col(f"last_gap_{k}").cast("double") for k in (1, 2, 3))
    mean = (l1 + l2 + l3) / 3
    var = ((l1 - mean) * (l1 - mean) + (l2 - mean) * (l2 - mean) + (l3 - mean) * (l3 - mean)) / 3
    return out.withColumn("last3_mean", mean).withColumn("last3_var_pop", var)


def nth_events(seq: DataFrame, head: int = 4, tail: int = 7, span: bool = False) -> DataFrame:
    """Type and time of the first ``head`` and last ``tail`` events; NULL where absent."""
    n = F.col("n")
    cols = []
    for k in range(1, head + 1):
        cols += [_at(F.lit(k), TYPE).alias(f"first_{k}_type"), _at(F.lit(k), TIME).alias(f"first_{k}_time")]
    for k in range(1, tail + 1):
        cols += [_at(n - k + 1, TYPE).alias(f"last_{k}_type"), _at(n - k + 1, TIME).alias(f"last_{k}_time")]
    if span:
        cols.append((F.max(TIME) - F.min(TIME)).alias("_span"))
    return seq.groupBy(USER).agg(*cols)


def nth_event_deltas(seq: DataFrame, eps: float = 1e-4) -> DataFrame:
    """Differences between adjacent edge events (plus ``eps``), also divided by the activity span."""
    nth = nth_events(seq, span=True)
    d = {}
    for k in range(1, 7):
        d[f"tail_d_{k}"] = F.col(f"last_{k}_time") - F.col(f"last_{k + 1}_time") + eps
    for k in range(1, 4):
        d[f"head_d_{k}"] = F.col(f"first_{k}_time") - F.col(f"first_{k + 1}_time") + eps
    d["tail_total"] = F.col("last_1_time") - F.col("last_7_time") + eps
    span = F.col("_span").cast("double")
    ratios = {f"{k}_r": F.try_divide(v.cast("double"), span) for k, v in d.items()}
    return nth.select(
        USER, *[v.cast("double").alias(k) for k, v in d.items()],
        *[v.alias(k) for k, v in ratios.items()],
        F.try_divide(d["head_d_1"].cast("double"), d["tail_d_1"].cast("double")).alias("first_over_last"),
    )


def recent_gap_parts(seq: DataFrame) -> DataFrame:
    """The last two gaps as whole days and leftover seconds."""
    n = F.col("n")
    agg = seq.groupBy(USER).agg(_at(n, "gap").alias("g1"), _at(n - 1, "gap").alias("g2"))
    out = [USER]
    for k in (1, 2):
        g = F.col(f"g{k}")
        days = F.floor(g / 86400).cast("long")
        out += [days.alias(f"gap_{k}_days"), (g - days * 86400).cast("long").alias(f"gap_{k}_secs")]
    return agg.select(*out)


def time_to_first_target(seq: DataFrame, targets=(5, 6), wide: bool = False) -> DataFrame:
    """Seconds and steps from the first event to the first event of each target type
    (or to the last event when the target never occurs)."""
    ev = F.struct(F.col("pos"), F.col(TIME).alias("t"), F.col(TYPE).alias("k"))
    aggs = [F.min(F.when(F.col("pos") == 1, ev)).alias("first"), F.max(ev).alias("last")]
    aggs += [F.min(F.when(F.col(TYPE) == t, ev)).alias(f"hit{t}") for t in targets]
    agg = seq.groupBy(USER).agg(*aggs)
    rows = []
    for t in targets:
        end = F.coalesce(F.col(f"hit{t}"), F.col("last"))
        steps = (end.pos - 1).cast("int")
        secs = (end.t - F.col("first").t).cast("long")
        rows.append(F.struct(
            F.lit(t).alias("target"), secs.alias("seconds"), steps.alias("steps"),
            F.try_divide(secs.cast("double"), steps.cast("double")).alias("per_step"),
            (end.k * 10 + F.col("first").k).cast("int").alias("code"),
            F.col(f"hit{t}").isNotNull().alias("reached"),
        ))
    if wide:
        out = agg.select(USER, *[r.alias(f"r{t}") for r, t in zip(rows, targets)])
        return out.select(USER, *[F.col(f"r{t}.{c}").cast("double").alias(f"to{t}_{c}") for t in targets
                                  for c in ("seconds", "steps", "per_step", "code", "reached")])
    return agg.select(USER, F.explode(F.array(*rows)).alias("r")).select(USER, "r.*")


def steps_since_last(seq: DataFrame, wide: bool = False) -> DataFrame:
    """Events after the last one of each type, and steps from the last type 5 to the last type 6."""
    k = F.col(TYPE)
    agg = seq.groupBy(USER).agg(F.max("n").alias("n"),
                                *[F.max(F.when(k == v, F.col("pos"))).alias(f"p{v}") for v in ALL_TYPES])
    wdf = agg.select(
        USER,
        *[(F.col("n") - F.col(f"p{v}")).cast("int").alias(f"s{v}") for v in ALL_TYPES],
        *[F.coalesce(F.col("n") - F.col(f"p{v}") + 1, F.lit(0)).cast("int").alias(f"i{v}") for v in ALL_TYPES],
        (F.col("p6") - F.col("p5")).cast("int").alias("steps_5_to_6"),
    )
    if wide:
        return wdf
    return unpivot(wdf, [USER, "steps_5_to_6"], TYPE, list(ALL_TYPES), {"steps": "s{v}", "steps_incl": "i{v}"}).select(
        USER, TYPE, "steps", "steps_incl", "steps_5_to_6")


def time_since_last(seq: DataFrame, wide: bool = False) -> DataFrame:
    """Seconds from the last event of each type to the user's last event.

    ``secs_skip_final`` first drops the final event when it has that type.
    """
    k, t = F.col(TYPE), F.col(TIME)
    agg = seq.groupBy(USER).agg(
        F.max(t).alias("tmax"),
        *[F.max(F.when(k == v, t)).alias(f"a{v}") for v in ALL_TYPES],
        *[F.max(F.when((k == v) & (F.col("pos") < F.col("n")), t)).alias(f"b{v}") for v in ALL_TYPES],
    )
    wdf = agg.select(
        USER,
        *[F.coalesce(F.col("tmax") - F.col(f"a{v}"), F.lit(0)).cast("long").alias(f"s{v}") for v in ALL_TYPES],
        *[(F.col("tmax") - F.col(f"b{v}")).cast("long").alias(f"f{v}") for v in ALL_TYPES],
    )
    if wide:
        return wdf.select(USER, *[F.col(c).alias(f"since_{c}") for c in wdf.columns if c != USER])
    return unpivot(wdf, [USER], TYPE, list(ALL_TYPES), {"secs": "s{v}", "secs_skip_final": "f{v}"})


def recurrence_stats(seq: DataFrame, types=(1, 5, 6, 7, 8), rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Steps between consecutive events of the same type, per (user, type)."""
    sub = seq.filter(F.col(TYPE).isin(list(types))).select(USER, TYPE, "pos")
    rep = ordered(sub, keys=[USER, TYPE], order=["pos"], spread="pos", lags=["pos"],
                  rows_per_task=rows_per_task, pos="_rpos", n="_rn")
    d = F.col("pos") - F.col("prev_pos")
    return (rep.filter(F.col("prev_pos").isNotNull())
            .groupBy(USER, TYPE).agg(
                F.avg(d).alias("rec_mean"), F.min(d).cast("int").alias("rec_min"),
                F.max(d).cast("int").alias("rec_max"), F.var_samp(d).alias("rec_var")))


def gaps_since_last(seq: DataFrame, types=tuple(range(2, 10)), wide: bool = False) -> DataFrame:
    """Statistics of the gaps from the last event of each type (its own gap included) to the end."""
    k = F.col(TYPE)
    anchored = with_user_values(seq, {f"anc{v}": F.max(F.when(k == v, F.col("pos"))) for v in types})
    g = F.col("gap").cast("double")
    aggs = []
    for v in types:
        sel = F.when(F.col("pos") >= F.col(f"anc{v}"), g)
        aggs += [F.min(sel).alias(f"mn{v}"), F.max(sel).alias(f"mx{v}"), F.avg(sel).alias(f"av{v}"),
                 F.var_samp(sel).alias(f"vr{v}"), F.count(sel).alias(f"c{v}")]
    agg = anchored.groupBy(USER).agg(*aggs)
    cols = [USER]
    for v in types:
        has = F.col(f"c{v}") > 0
        mean = F.when(has, F.col(f"av{v}")).otherwise(0.0)
        var = F.when(has, F.coalesce(F.col(f"vr{v}"), F.lit(0.0))).otherwise(0.0)
        cols += [F.when(has, F.col(f"mn{v}")).otherwise(0.0).alias(f"g_min{v}"),
                 F.when(has, F.col(f"mx{v}")).otherwise(0.0).alias(f"g_max{v}"),
                 mean.alias(f"g_mean{v}"), var.alias(f"g_var{v}"),
                 (mean * var if v == 9 else F.lit(None).cast("double")).alias(f"mxv{v}")]
    wide_df = agg.select(*cols)
    if wide:
        return wide_df.select(USER, *[F.col(c).alias(f"gl_{c}") for c in wide_df.columns
                                      if c != USER and not (c.startswith("mxv") and c != "mxv9")])
    return unpivot(wide_df, [USER], TYPE, list(types), {
        "g_min": "g_min{v}", "g_max": "g_max{v}", "g_mean": "g_mean{v}", "g_var": "g_var{v}", "mean_x_var": "mxv{v}"})


def mean_gap_by_type(seq: DataFrame, wide: bool = False) -> DataFrame:
    """Mean gap leading into events of each type; 0 where the user has none."""
    k = F.col(TYPE)
    agg = seq.groupBy(USER).agg(*[F.coalesce(F.avg(F.when(k == v, F.col("gap"))), F.lit(0.0)).alias(f"m{v}")
                                  for v in ALL_TYPES])
    if wide:
        return agg.select(USER, *[F.col(f"m{v}").alias(f"mean_gap_{v}") for v in ALL_TYPES])
    return unpivot(agg, [USER], TYPE, list(ALL_TYPES), {"mean_gap": "m{v}"})


def _days_back() -> Column:
    return F.floor((F.col("_tmax") - F.col(TIME)) / 86400) + 1


def decayed_sums(seq: DataFrame) -> DataFrame:
    """Type codes summed with weights 1/d and 1/(e^d - 1), d = whole days before the last event + 1."""
    ev = with_user_values(seq, {"_tmax": F.max(TIME)})
    d = _days_back().cast("double")
    k = F.col(TYPE).cast("double")
    return ev.groupBy(USER).agg(F.sum(k / d).alias("sum_inv"), F.sum(k / F.expm1(d)).alias("sum_expm1"))


def trailing_counts(seq: DataFrame, days=(1, 2, 3, 5, 7, 15), types=tuple(range(1, 9)), wide: bool = False) -> DataFrame:
    """Count of each type within the last D days of the user's own activity, for every D."""
    ev = with_user_values(seq, {"_tmax": F.max(TIME)})
    d = _days_back()
    k = F.col(TYPE)
    agg = ev.groupBy(USER).agg(*[
        F.count_if((k == v) & (d <= D)).alias(f"c{v}_{D}") for v in types for D in days])
    if wide:
        return agg.select(USER, *[F.col(f"c{v}_{D}").alias(f"trail_{v}_{D}") for v in types for D in days])
    parts = []
    for v in types:
        for D in days:
            parts += [str(v), str(D), f"c{v}_{D}"]
    expr = f"stack({len(types) * len(days)}, {', '.join(parts)}) AS ({TYPE}, days, cnt)"
    return agg.select(USER, F.expr(expr)).select(
        USER, F.col(TYPE).cast("int"), F.col("days").cast("int"), F.col("cnt").cast("long"))


def padded_sequences(seq: DataFrame, length: int = 50) -> DataFrame:
    """The last ``length`` event types, left-padded with zeros. Only those events are collected,
    so the per-user list is bounded whatever the user's history."""
    tail = seq.filter(F.col("pos") > F.col("n") - length)
    agg = tail.groupBy(USER).agg(F.array_sort(F.collect_list(F.struct("pos", F.col(TYPE).alias("k")))).alias("s"))
    types = F.transform(F.col("s"), lambda x: x.k)
    pad = F.array_repeat(F.lit(0), F.lit(length) - F.size(types))
    return agg.select(USER, F.concat(pad, types).alias("seq"))


def event_sequence(seq: DataFrame) -> DataFrame:
    """The user's whole ordered type list, its concatenation and length.

    The output row holds every event of the user, so its size grows with the
    heaviest user's history; use :func:`padded_sequences` for a bounded view.
    """
    agg = seq.groupBy(USER).agg(
        F.array_sort(F.collect_list(F.struct("pos", F.col(TYPE).cast("string").alias("k")))).alias("s"))
    types = F.transform(F.col("s"), lambda x: x.k)
    return agg.select(USER, types.alias("types")).select(
        USER, "types", F.array_join("types", "").alias("joined"), F.size("types").alias("length"))


# --- features over the raw log (one grouped aggregate each) ---------------------------------

def last_touch_deltas(actions: DataFrame, pairs=((1, 5), (5, 6), (5, 7), (6, 7), (7, 8), (4, 6))) -> DataFrame:
    """Last time of each type and ``last(a) - last(b)`` for type pairs; each type judged alone."""
    agg = actions.groupBy(USER).agg(
        *[F.max(F.when(F.col(TYPE) == k, F.col(TIME))).alias(f"last_t_{k}") for k in ALL_TYPES])
    return agg.select("*", *[(F.col(f"last_t_{a}") - F.col(f"last_t_{b}")).alias(f"d_{a}_{b}") for a, b in pairs])


def first_touch_deltas(actions: DataFrame, pairs=((1, 5), (5, 6), (4, 6), (6, 7), (7, 8))) -> DataFrame:
    """First time of each type and ``first(b) - first(a)`` for type pairs."""
    agg = actions.groupBy(USER).agg(
        *[F.min(F.when(F.col(TYPE) == k, F.col(TIME))).alias(f"first_t_{k}") for k in ALL_TYPES])
    return agg.select("*", *[(F.col(f"first_t_{b}") - F.col(f"first_t_{a}")).alias(f"f_{a}_{b}") for a, b in pairs])


def type_spans(actions: DataFrame, wide: bool = False) -> DataFrame:
    """Last minus first time of each type, and of the whole history."""
    t, k = F.col(TIME), F.col(TYPE)
    agg = actions.groupBy(USER).agg(
        *[(F.max(F.when(k == v, t)) - F.min(F.when(k == v, t))).alias(f"span{v}") for v in ALL_TYPES],
        (F.max(t) - F.min(t)).alias("whole_span"),
    )
    if wide:
        return agg
    return unpivot(agg, [USER, "whole_span"], TYPE, list(ALL_TYPES), {"span": "span{v}"}).select(
        USER, TYPE, "span", "whole_span")


def last_day_count(actions: DataFrame) -> DataFrame:
    """Events on the user's last active UTC calendar day.

    Counts per (user, day) are reduced map-side first; the second aggregate
    picks the latest day, so no per-user value is joined back to the events.
    """
    per_day = actions.groupBy(USER, F.to_date(F.timestamp_seconds(F.col(TIME))).alias("d")).agg(
        F.count(F.lit(1)).alias("c"))
    return per_day.groupBy(USER).agg(F.max("d").alias("last_date"), F.max_by("c", "d").alias("last_day_events"))


def boundary_calendar(actions: DataFrame) -> DataFrame:
    """Month, ISO week, weekday and hour band of the first and last events (UTC)."""
    agg = actions.groupBy(USER).agg(F.min(TIME).alias("t0"), F.max(TIME).alias("t1"))
    cols = [USER]
    for name, c in (("first", "t0"), ("last", "t1")):
        ts = F.timestamp_seconds(F.col(c))
        cols += [F.month(ts).alias(f"{name}_month"), F.weekofyear(ts).alias(f"{name}_week"),
                 (F.weekday(ts) + 1).alias(f"{name}_weekday"), hour_band(F.hour(ts)).alias(f"{name}_hour_band")]
    out = agg.select(*cols)
    return out.withColumn("month_diff", F.col("first_month") - F.col("last_month")).withColumn(
        "same_weekday", (F.col("first_weekday") == F.col("last_weekday")).cast("int"))


def type_profile(actions: DataFrame, wide: bool = False) -> DataFrame:
    """Count and share of each type, the total and the funnel (types 5-9) count."""
    k = F.col(TYPE)
    agg = actions.groupBy(USER).agg(
        *[F.count_if(k == v).alias(f"c{v}") for v in ALL_TYPES],
        F.count(F.lit(1)).alias("total"), F.count_if(k.between(5, 9)).alias("funnel"))
    wdf = agg.select(USER, "total", "funnel", *[F.col(f"c{v}") for v in ALL_TYPES],
                      *[(F.col(f"c{v}") / F.col("total")).alias(f"s{v}") for v in ALL_TYPES])
    if wide:
        return wdf
    return unpivot(wdf, [USER, "total", "funnel"], TYPE, list(ALL_TYPES), {"cnt": "c{v}", "share": "s{v}"}).select(
        USER, TYPE, "cnt", "share", "total", "funnel")


def activity_span(actions: DataFrame) -> DataFrame:
    """Event count and last minus first time; -1 for a single event."""
    agg = actions.groupBy(USER).agg(F.count(F.lit(1)).alias("events"), F.min(TIME).alias("t0"), F.max(TIME).alias("t1"))
    return agg.select(USER, "events",
                      F.when(F.col("events") == 1, F.lit(-1)).otherwise(F.col("t1") - F.col("t0")).cast("long").alias("span"))
