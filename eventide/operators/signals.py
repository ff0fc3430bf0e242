"""Step signals of value tags: each reading's value holds until the tag's next reading.

The signal of a tag is a set of segments ``[t, t_next)`` holding ``x``; the last
reading holds to the end of the reporting period and nothing exists before the
first. Reports integrate segments over hours, windows or events, or sample them
on a grid. Segments come from one window per tag; everything after that is
explodes and aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.columns import (
    finite_number,
    MS_PER_DAY,
    MS_PER_HOUR,
    MS_PER_MINUTE,
    floor_to,
    ms_to_date,
    ms_to_timestamp,
)
from eventide.operators.config import join_config
from eventide.operators.periods import split_intervals
from eventide.operators.readings import dealt, dedupe_split, numeric_readings, readings_of_tags, spread
from eventide.operators.timeline import carry_and_next, carry_last, neighbor_time


def value_tag_readings(readings: DataFrame, value_config: DataFrame) -> DataFrame:
    """Usable numeric readings of any configured value tag: ``(id, seq, t, x)``."""
    tagged = readings_of_tags(readings, value_config)
    return numeric_readings(tagged).select("id", "seq", "t", "x")


def value_tag_signal(
    records: DataFrame, value_config: DataFrame, widths: DataFrame | None = None, tasks: int | None = None
) -> DataFrame:
    """The same rows as :func:`value_tag_readings`, built from good records in one shuffle.

    Records of configured value tags (a broadcast semi-join) are shuffled once
    by tag and de-duplicated on that partitioning, which the per-tag windows
    downstream reuse.
    """
    tagged = readings_of_tags(records, value_config).where(finite_number("v").isNotNull())
    return dedupe_split(tagged, "id", widths, tasks).select("id", "seq", "t", finite_number("v").alias("x"))


def _tag_order():
    return Window.partitionBy("id").orderBy("t", "seq")


def step_segments(signal: DataFrame, end: int, widths: DataFrame | None = None, tasks: int | None = None) -> DataFrame:
    """Adds ``seg_end``: the next reading's time, or ``end`` after the last reading.

    ``widths`` (``id, bucket_ms``) splits hot tags into time buckets.
    """
    nxt = neighbor_time(signal, "id", "_next", "next", widths, tasks=tasks)
    return nxt.withColumn("seg_end", F.coalesce(F.col("_next"), F.lit(end))).drop("_next")


def hourly_time_weighted_mean(signal: DataFrame, start: int, end: int, widths: DataFrame | None = None) -> DataFrame:
    """Per tag and UTC hour in ``[start, end)``: covered time and time-weighted mean."""
    segs = step_segments(signal, end, widths).select(
        "id", "x", F.greatest(F.col("t"), F.lit(start)).alias("lo"), F.least(F.col("seg_end"), F.lit(end)).alias("hi")
    ).where(F.col("hi") > F.col("lo"))
    pieces = split_intervals(segs, MS_PER_HOUR)
    return (
        pieces.groupBy("id", "bucket")
        .agg(F.sum("piece_ms").alias("covered_ms"), F.sum(F.col("x") * F.col("piece_ms")).alias("_integral"))
        .where(F.col("covered_ms") > 0)
        .select(
            "id",
            ms_to_timestamp("bucket").alias("hour"),
            "covered_ms",
            (F.col("_integral") / F.col("covered_ms")).alias("tw_mean"),
        )
    )


def _trailing_in_partitions(rows: DataFrame, part: list[str], window_ms: int) -> DataFrame:
    """The trailing mean of every row, computed within partitions ``part``.

    A window reaches back over at most one edge of a grid of ``window_ms``. Its integral is what lies before that
    edge plus what lies after it, and nothing is subtracted: a value counts only in windows that it stands in.
    """
    order = Window.partitionBy(*part).orderBy("t", "seq")
    cell = Window.partitionBy(*part, "_g").orderBy("t", "seq")
    # Sums to the end of a cell run backwards: a frame that ends with the partition is added up anew for every row.
    back = Window.partitionBy(*part, "_g").orderBy(F.desc("t"), F.desc("seq"))
    edge = F.col("_g") * window_ms
    held = F.col("_px") * (F.col("t") - F.greatest("_pt", edge))
    holds = F.col("x") * (F.least("_nt", edge + window_ms) - F.col("t"))
    sums = (
        rows.withColumn("_g", F.floor(F.col("t") / window_ms).cast("bigint"))
        .withColumn("_px", F.lag("x").over(order))
        .withColumn("_pt", F.lag("t").over(order))
        .withColumn("_nt", F.lead("t").over(order))
        # From the cell's start to the reading, and from the reading to the cell's end.
        .withColumn("_since", F.sum(F.coalesce(held, F.lit(0.0))).over(cell.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_until", F.sum(holds).over(back.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_next", F.struct(F.col("_nt").alias("t"), F.lead("_g").over(order).alias("g"), F.lead("_until").over(order).alias("until")))
    )
    first = F.min(F.struct("t", "seq", F.col("_g").alias("g"), F.col("_until").alias("until"))).over(Window.partitionBy(*part))
    last_before = F.max(F.struct("t", "seq", "x", F.col("_next").alias("next"))).over(
        Window.partitionBy(*part).orderBy("t").rangeBetween(Window.unboundedPreceding, -window_ms)
    )
    lo = F.col("t") - window_ms
    # The first reading inside the window, which counts here if it stands before the edge.
    inner = F.when(F.col("_k").isNull(), F.struct("_first.t", "_first.g", "_first.until")).otherwise(F.col("_k.next"))
    until_edge = F.when(F.col("_inner.g") == F.col("_g") - 1, F.col("_inner.until")).otherwise(F.lit(0.0))
    from_lo = F.coalesce(F.col("_k.x") * (F.least("_inner.t", edge) - lo), F.lit(0.0))
    covered = F.greatest(F.col("t") - F.greatest(lo, F.col("_first.t")), F.lit(0))
    return (
        sums.withColumn("_first", first)
        .withColumn("_k", last_before)
        .withColumn("_inner", inner)
        .withColumn("covered_ms", covered.cast("bigint"))
        .withColumn("tw_mean_1h", F.try_divide(F.col("_since") + until_edge + from_lo, covered.cast("double")))
    )


def trailing_mean(
    signal: DataFrame, window_ms: int = MS_PER_HOUR, widths: DataFrame | None = None, tasks: int | None = None
) -> DataFrame:
    """At every reading, the time-weighted mean of the signal over ``[t - window_ms, t)``.

    The last reading at or before the window's left edge comes from a range frame over time; no self-join.

    With ``widths`` (``id, bucket_ms``) a hot tag is cut into buckets at least
    ``window_ms`` wide. Each bucket's partition also receives, as context, the
    previous bucket's readings within ``window_ms`` of the edge and the last
    reading before those, which is all its look-back can reach; only the
    bucket's own readings are reported.
    """
    cols = ["id", "seq", "t", "covered_ms", "tw_mean_1h"]
    if widths is None:
        return _trailing_in_partitions(signal, ["id"], window_ms).select(*cols)
    min_width = 1 << max(0, (window_ms - 1).bit_length())
    width = F.greatest(F.col("bucket_ms"), F.lit(min_width))
    rows = signal.join(F.broadcast(widths), "id", "left").withColumn(
        "_w", F.when(F.col("bucket_ms").isNull(), F.lit(None).cast("bigint")).otherwise(width)
    ).drop("bucket_ms")
    rows = rows.withColumn("_b", F.when(F.col("_w").isNull(), F.lit(0)).otherwise(F.floor(F.col("t") / F.col("_w"))).cast("bigint"))
    own = rows.withColumn("_p", F.col("_b")).withColumn("_own", F.lit(True))
    edge_of_next = (F.col("_b") + 1) * F.col("_w")
    context = (
        rows.where(F.col("_w").isNotNull() & (F.col("t") >= edge_of_next - window_ms))
        .withColumn("_p", F.col("_b") + 1)
        .withColumn("_own", F.lit(False))
    )
    # Last reading before the context of each partition, from per-bucket summaries.
    reading = F.struct("t", "seq", "x")
    summary = rows.where(F.col("_w").isNotNull()).groupBy("id", "_b", "_w").agg(
        F.max(reading).alias("_last"),
        F.max(F.when(F.col("t") < edge_of_next - window_ms, reading)).alias("_last_before_ctx"),
    )
    wb = Window.partitionBy("id").orderBy("_b")
    before = F.last("_last", ignorenulls=True).over(wb.rowsBetween(Window.unboundedPreceding, -1))
    carry_next = summary.select(
        "id",
        (F.col("_b") + 1).alias("_p"),
        F.coalesce(F.col("_last_before_ctx"), before).alias("_c"),
    )
    carry_gap = summary.select("id", "_b", "_last", F.lead("_b").over(wb).alias("_nb")).where(
        F.col("_nb").isNull() | (F.col("_nb") > F.col("_b") + 1)
    ).select("id", F.col("_nb").alias("_p"), F.col("_last").alias("_c")).where(F.col("_p").isNotNull())
    carried = carry_next.unionByName(carry_gap).where(F.col("_c").isNotNull()).select(
        "id", "_p", F.col("_c.t").alias("t"), F.col("_c.seq").alias("seq"), F.col("_c.x").alias("x"), F.lit(False).alias("_own")
    )
    parts = (
        own.select("id", "_p", "t", "seq", "x", "_own")
        .unionByName(context.select("id", "_p", "t", "seq", "x", "_own"))
        .unionByName(carried)
    )
    return _trailing_in_partitions(dealt(parts, tasks, "id", "_p"), ["id", "_p"], window_ms).where("_own").select(*cols)


def resample(
    signal: DataFrame,
    start: int,
    minutes: int,
    step_ms: int = MS_PER_MINUTE,
    widths: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """The held value and its age at every grid instant at or after a tag's first reading."""
    grid_end = start + step_ms * minutes
    segs = step_segments(signal, grid_end, widths, tasks)
    first_m = F.greatest(F.lit(start), F.col("t") + F.pmod(-F.col("t"), F.lit(step_ms)))
    last_m = F.least(F.lit(grid_end - step_ms), floor_to(F.col("seg_end") - 1, step_ms))
    return (
        segs.where(F.col("seg_end") > F.col("t"))
        .select("id", "t", "x", first_m.alias("m0"), last_m.alias("m1"))
        .where(F.col("m1") >= F.col("m0"))
        .select("id", "t", "x", F.explode(F.sequence("m0", "m1", F.lit(step_ms))).alias("m"))
        .select("id", ms_to_timestamp("m").alias("minute"), F.col("x").alias("value"), (F.col("m") - F.col("t")).alias("age_ms"))
    )


def sample_durations(signal: DataFrame, widths: DataFrame | None = None) -> DataFrame:
    """Time since the tag's previous usable reading, for every reading but the first."""
    prev = neighbor_time(signal, "id", "_prev", "prev", widths)
    return prev.select("id", "seq", "t", (F.col("t") - F.col("_prev")).alias("dt_ms")).where(F.col("dt_ms").isNotNull())


def daily_min_max(signal: DataFrame, start: int, end: int) -> DataFrame:
    inside = signal.where((F.col("t") >= start) & (F.col("t") < end))
    return inside.groupBy("id", ms_to_date("t").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.min("x").alias("min_value"), F.max("x").alias("max_value")
    )


def approx_daily_quantiles(signal: DataFrame, start: int, end: int, accuracy: int = 10_000) -> DataFrame:
    """Daily readings count and approximate 50/90/99th percentiles per tag (a mergeable sketch)."""
    inside = signal.where((F.col("t") >= start) & (F.col("t") < end))
    q = F.percentile_approx("x", [0.5, 0.9, 0.99], accuracy)
    return inside.groupBy("id", ms_to_date("t").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), q.alias("_q")
    ).select("id", "day", "readings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def _config_signal(signal: DataFrame, value_configs: DataFrame) -> DataFrame:
    """The signal of each value config's tag: ``(value_config_id, group_id, seq, t, x)``."""
    cfg = value_configs.select("value_config_id", "group_id", F.col("tag_uuid").alias("id"))
    return join_config(signal, cfg, "id").select("value_config_id", "group_id", "seq", "t", "x")


def value_at_event_start(
    signal: DataFrame, events: DataFrame, value_configs: DataFrame, widths: DataFrame | None = None
) -> DataFrame:
    """As-of join: each config's value at the start of each event of its group.

    Events become probe rows on the config's timeline, sorted after readings
    at the same time; the last reading before a probe is a running ``last``.
    One shuffle by config, no join of readings against events. ``widths``
    (``value_config_id, bucket_ms``) splits hot configs into time buckets.
    """
    cfg = value_configs.select("value_config_id", "group_id")
    probes = join_config(
        events.select(F.col("state_config_id").alias("group_id"), "ts_start"), cfg, "group_id"
    ).select(
        "value_config_id",
        "group_id",
        F.col("ts_start").alias("t"),
        F.lit(None).cast("bigint").alias("seq"),
        F.lit(1).alias("kind"),
        F.lit(None).cast("double").alias("x"),
    )
    points = _config_signal(signal, value_configs).withColumn("kind", F.lit(0)).unionByName(probes)
    reading = F.when(F.col("kind") == 0, F.struct("x", "t"))
    with_last = carry_last(points, "value_config_id", ["t", "kind", "seq"], reading, "_last", widths)
    return with_last.where(F.col("kind") == 1).select(
        F.col("group_id").alias("state_config_id"),
        F.col("t").alias("ts_start"),
        "value_config_id",
        F.col("_last.x").alias("value"),
        F.col("_last.t").alias("value_t"),
    )


def value_mean_by_state(
    signal: DataFrame,
    events: DataFrame,
    value_configs: DataFrame,
    start: int,
    end: int,
    widths: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Time-weighted mean of each config's signal over the time its group spent in each state.

    Readings and event starts are merged into one timeline per config; each
    stretch between consecutive points holds the last value and the last state.
    ``widths`` (``value_config_id, bucket_ms``) splits hot configs into time buckets.
    """
    cfg = value_configs.select("value_config_id", "group_id")
    starts = join_config(
        events.select(F.col("state_config_id").alias("group_id"), "ts_start", "event_name"), cfg, "group_id"
    ).select(
        "value_config_id",
        F.col("ts_start").alias("t"),
        F.lit(0).alias("kind"),
        F.lit(None).cast("bigint").alias("seq"),
        F.lit(None).cast("double").alias("x"),
        "event_name",
    )
    readings = _config_signal(signal, value_configs).select(
        "value_config_id", "t", F.lit(1).alias("kind"), "seq", "x", F.lit(None).cast("string").alias("event_name")
    )
    # The next point's time ends each stretch; ties in time give empty stretches.
    points = carry_and_next(
        starts.unionByName(readings), "value_config_id", ["t", "kind", "seq"], {"_x": "x", "_state": "event_name"}, widths, tasks
    )
    stretches = (
        points.withColumn("_next", F.coalesce(F.col("next_t"), F.lit(end)))
        .select(
            "value_config_id",
            "_x",
            "_state",
            F.greatest(F.col("t"), F.lit(start)).alias("lo"),
            F.least(F.col("_next"), F.lit(end)).alias("hi"),
        )
        .where(F.col("_x").isNotNull() & F.col("_state").isNotNull() & (F.col("hi") > F.col("lo")))
    )
    span = F.col("hi") - F.col("lo")
    return (
        stretches.groupBy("value_config_id", F.col("_state").alias("event_name"))
        .agg(F.sum(span).alias("covered_ms"), F.sum(F.col("_x") * span).alias("_integral"))
        .select("value_config_id", "event_name", "covered_ms", (F.col("_integral") / F.col("covered_ms")).alias("tw_mean"))
    )


def phases_around_faults(
    events: DataFrame, start: int, end: int, lead_ms: int, fault: str = "Fault", tasks: int | None = None
) -> DataFrame:
    """Each group's time as events named ``before``, ``normal`` or the fault's own name.

    Outside faults an instant is ``before`` if a fault that starts in ``[start, end)`` follows within
    ``lead_ms``, and ``normal`` otherwise. A new event starts where one does and ``lead_ms`` before each fault.
    """
    starts = events.select("state_config_id", F.col("ts_start").alias("t"), "event_name", F.lit(0).alias("kind"))
    counted = (F.col("event_name") == fault) & F.col("t").between(start, end - 1)
    leads = starts.where(counted).select(
        "state_config_id", (F.col("t") - lead_ms).alias("t"), F.lit(None).cast("string").alias("event_name"), F.lit(1).alias("kind")
    )
    group = Window.partitionBy("state_config_id")
    # A lead begins inside the event that has started by then; before the first event there is none.
    name = F.last("event_name", ignorenulls=True).over(group.orderBy("t", "kind").rowsBetween(Window.unboundedPreceding, 0))
    # Backwards in time, so that the frame only grows from row to row.
    next_fault = F.min(F.when(counted, F.col("t"))).over(group.orderBy(-F.col("t")).rangeBetween(Window.unboundedPreceding, -1))
    phase = (
        F.when(F.col("_name") == fault, fault)
        .when(F.col("_next_fault") - F.col("t") <= lead_ms, "before")
        .otherwise("normal")
    )
    return (
        spread(starts.unionByName(leads), tasks, "state_config_id")
        .withColumn("_name", name)
        .withColumn("_next_fault", next_fault)
        .where(F.col("_name").isNotNull())
        .select("state_config_id", F.col("t").alias("ts_start"), phase.alias("event_name"))
        .distinct()
    )


def shift_before_faults(
    signal: DataFrame,
    events: DataFrame,
    value_configs: DataFrame,
    start: int,
    end: int,
    lead_ms: int = 10 * MS_PER_MINUTE,
    widths: DataFrame | None = None,
    tasks: int | None = None,
    event_tasks: int | None = None,
) -> DataFrame:
    """Each config's mean in the ``lead_ms`` before its group's faults, beside its mean at other times without a fault."""
    phases = phases_around_faults(events, start, end, lead_ms, tasks=event_tasks)
    means = value_mean_by_state(signal, phases, value_configs, start, end, widths, tasks)
    by_config = means.groupBy("value_config_id").agg(
        *[F.max(F.when(F.col("event_name") == p, F.col(c))).alias(f"{p}_{c}") for p in ("before", "normal") for c in ("covered_ms", "tw_mean")]
    )
    faults = (
        events.where((F.col("event_name") == "Fault") & F.col("ts_start").between(start, end - 1))
        .groupBy("state_config_id")
        .agg(F.count(F.lit(1)).alias("faults"))
    )
    configs = value_configs.select("value_config_id", F.col("group_id").alias("state_config_id"))
    return configs.join(faults, "state_config_id").join(by_config, "value_config_id", "left").select(
        "value_config_id",
        "state_config_id",
        "faults",
        F.coalesce("before_covered_ms", F.lit(0)).cast("bigint").alias("before_ms"),
        F.col("before_tw_mean").alias("before_mean"),
        F.coalesce("normal_covered_ms", F.lit(0)).cast("bigint").alias("normal_ms"),
        F.col("normal_tw_mean").alias("normal_mean"),
    )


def tag_pairs(value_config: DataFrame) -> DataFrame:
    """Every two different value tags of one group, the smaller first: ``(state_config_id, tag_a, tag_b)``."""
    tags = value_config.select("state_config_id", "tag_uuid").where("state_config_id IS NOT NULL AND tag_uuid IS NOT NULL").distinct()
    a = tags.withColumnRenamed("tag_uuid", "tag_a")
    return a.join(tags.withColumnRenamed("tag_uuid", "tag_b"), "state_config_id").where(F.col("tag_a") < F.col("tag_b"))


def value_changes(minutes: DataFrame, start: int, step_ms: int = MS_PER_MINUTE) -> DataFrame:
    """The rows of :func:`resample` at which a reading's value first shows; until the tag's next such row it stays the same."""
    return minutes.where((F.col("age_ms") < step_ms) | (F.col("minute") == ms_to_timestamp(F.lit(start))))


def rank_correlations(minutes: DataFrame, pairs: DataFrame, tasks: int | None = None, held_to: int | None = None) -> DataFrame:
    """Spearman's rank correlation of each pair of tags over the minutes at which both have a value.

    ``minutes`` is a table of ``(id, minute, value)``. With ``held_to`` (epoch ms) it needs only the minutes at
    which a value changes (see :func:`value_changes`): each value counts until the tag's next one, the last until
    then. It is shuffled once, by pair; a pair has at most one row for each minute of the period. NULL where a
    tag's values are all equal.
    """
    sides = F.explode(F.array(*[F.struct(F.col(tag).alias("id"), F.lit(tag).alias("side")) for tag in ("tag_a", "tag_b")]))
    roles = pairs.select("*", sides.alias("_s")).select("state_config_id", "tag_a", "tag_b", "_s.*")
    pair = ["state_config_id", "tag_a", "tag_b"]
    both = (
        dealt(join_config(minutes, roles, "id"), tasks, *pair)
        .groupBy(*pair, "minute")
        .agg(*[F.max(F.when(F.col("side") == tag, F.col("value"))).alias(tag[-1]) for tag in ("tag_a", "tag_b")])
        .withColumn("n", F.lit(1))
    )
    if held_to is not None:
        by_time = Window.partitionBy(*pair).orderBy("minute")
        until = F.coalesce(F.unix_millis(F.lead("minute").over(by_time)), F.lit(held_to))
        held = {tag: F.last(tag, ignorenulls=True).over(by_time) for tag in ("a", "b")}
        both = both.withColumns(held | {"n": ((until - F.unix_millis("minute")) / MS_PER_MINUTE).cast("bigint")})

    def centred_rank(value: str) -> Column:
        # Equal values share the mean of their ranks. This is twice its distance from the mean of all ranks.
        order = Window.partitionBy(*pair).orderBy(value)
        up_to, equal = F.sum("n").over(order), F.sum("n").over(order.rangeBetween(Window.currentRow, Window.currentRow))
        every = F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        return (2 * up_to - equal - every).cast("double")

    ranked = both.where("a IS NOT NULL AND b IS NOT NULL").withColumn("_ra", centred_rank("a")).withColumn("_rb", centred_rank("b"))

    def together(x: str, y: str) -> Column:
        return F.sum(F.col("n") * F.col(x) * F.col(y))

    correlation = F.try_divide(together("_ra", "_rb"), F.sqrt(together("_ra", "_ra")) * F.sqrt(together("_rb", "_rb")))
    bounded = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation))
    return ranked.groupBy(*pair).agg(F.sum("n").alias("minutes"), F.when(correlation.isNotNull(), bounded).alias("correlation"))


def anomaly_scores(
    signal: DataFrame, train_start: int, train_end: int, score_end: int, min_readings: int = 10, z_limit: float = 4.0
) -> DataFrame:
    """Readings far from their tag's usual level at that hour of day.

    Per (tag, UTC hour of day) the mean and population deviation of the
    training readings form the model; readings after training are scored.
    """
    hod = (F.pmod(F.col("t"), F.lit(MS_PER_DAY)) / F.lit(MS_PER_HOUR)).cast("int")
    train = signal.where((F.col("t") >= train_start) & (F.col("t") < train_end))
    model = (
        train.groupBy("id", hod.alias("hod"))
        .agg(F.count(F.lit(1)).alias("n"), F.avg("x").alias("mu"), F.stddev_pop("x").alias("sigma"))
        .where((F.col("n") >= min_readings) & (F.col("sigma") > 0))
        .select("id", "hod", "mu", "sigma")
    )
    scored = signal.where((F.col("t") >= train_end) & (F.col("t") < score_end)).withColumn("hod", hod)
    z = (F.col("x") - F.col("mu")) / F.col("sigma")
    return (
        join_config(scored, model, ["id", "hod"], measured=False)
        .select("id", "seq", "t", F.col("x").alias("value"), z.alias("z"))
        .where(F.abs(F.col("z")) > z_limit)
    )


def changepoint_segments(hourly: DataFrame, lookback_hours: int = 6, threshold: float = 3.0) -> DataFrame:
    """Segments of stable level in each tag's hourly time-weighted mean.

    An hour opens a new segment when its mean lies more than ``threshold``
    standard deviations from the mean of the preceding ``lookback_hours``
    hours of the current signal (a windowed z-test). Consecutive hours between
    change points form one segment, reported with its time-weighted level.
    """
    w = Window.partitionBy("id").orderBy("hour")
    back = w.rowsBetween(-lookback_hours, -1)
    mu = F.avg("tw_mean").over(back)
    sd = F.stddev_pop("tw_mean").over(back)
    n_back = F.count("tw_mean").over(back)
    shift = (n_back >= 2) & (F.abs(F.col("tw_mean") - mu) > threshold * F.greatest(sd, F.lit(1e-9)))
    flagged = hourly.withColumn("_cp", F.when(shift, 1).otherwise(0))
    seg = flagged.withColumn("segment", F.sum("_cp").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return seg.groupBy("id", "segment").agg(
        F.min("hour").alias("segment_start"),
        (F.max(F.unix_millis("hour")) + MS_PER_HOUR).alias("_end_ms"),
        F.count(F.lit(1)).alias("hours"),
        (F.sum(F.col("tw_mean") * F.col("covered_ms")) / F.sum("covered_ms")).alias("level"),
    ).select(
        "id",
        "segment",
        "segment_start",
        ms_to_timestamp("_end_ms").alias("segment_end"),
        "hours",
        "level",
    )


__all__ = [
    "anomaly_scores",
    "approx_daily_quantiles",
    "changepoint_segments",
    "daily_min_max",
    "hourly_time_weighted_mean",
    "phases_around_faults",
    "rank_correlations",
    "resample",
    "sample_durations",
    "shift_before_faults",
    "step_segments",
    "tag_pairs",
    "trailing_mean",
    "value_at_event_start",
    "value_changes",
    "value_mean_by_state",
    "value_tag_readings",
]
