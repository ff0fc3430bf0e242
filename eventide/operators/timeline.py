"""Value timelines split into time buckets, so one hot config never sorts in one task.

A value config's timeline (see ``eventide.operators.values``) is a scan in
``(t, seq, kind)`` order: the held value, the previous point's time, the latest
event start and the running sums of the open epoch all flow forward. To spread
a config with a large share of all readings over many tasks:

1. **Widths.** Points are counted per config (an aggregation). Only configs
   above ``target_rows`` get a bucket width, chosen so a bucket holds about
   ``target_rows`` points; the rest stay in one bucket. The width table has at
   most ``points / target_rows`` rows, a proven bound, and is broadcast.
2. **Local pass.** Points are shuffled once by ``(config, bucket)``. One window
   per bucket computes what can be known locally, and an aggregation (on the
   same partitioning) summarizes each bucket: its last value, last time,
   latest boundary, closing count and the partial sums of its open tail. Parts
   that depend on the value carried into the bucket are kept separate, since
   sums are linear in that value.
3. **Carry pass.** A window over the small summary table resolves, for every
   bucket, what flows in from earlier buckets: held value, previous time,
   event start, epoch number and the open epoch's sums (a segmented scan that
   restarts at buckets containing a closing boundary).
4. **Finish.** The carries are joined back on ``(config, bucket)`` (the point
   side keeps its partitioning) and the running sums are completed per bucket
   and local epoch.

With no config above the target every bucket is the whole timeline and the
result is the plain single-window computation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.columns import event_key
from eventide.operators.readings import dealt, time_bucket

BOUNDARY = 0
VALUE = 2

# Points per bucket a split config aims at; large enough that summaries stay
# tiny next to the data, small enough for the several sorts that one task holds.
TARGET_ROWS = 500_000
# Smallest bucket width: a second (in epoch ms).
MIN_WIDTH_MS = 1_000
# Time slice in which rows are counted to find how dense a key gets.
SLICE_MS = 3_600_000


def tag_volume(records: DataFrame) -> DataFrame:
    """Rows per tag id and the most in any hour: ``(id, n, dense)``; reads only ``id`` and ``t``."""
    hours = records.groupBy("id", F.floor(F.col("t") / SLICE_MS).alias("_hour")).agg(F.count(F.lit(1)).alias("_n"))
    return hours.groupBy("id").agg(F.sum("_n").alias("n"), F.max("_n").alias("dense"))


def task_count(rows: int | None, target_rows: int = TARGET_ROWS) -> int | None:
    """Into how many tasks to deal ``rows`` so that a task's memory does not grow with them.

    None for so few that any number does; Spark then chooses. Otherwise a task gets half of
    ``target_rows`` on average, beside the one large key or bucket it may hold.
    """
    return None if (rows or 0) <= 2 * target_rows else -(-2 * rows // target_rows)


def _width(target_rows: int) -> Column:
    """Bucket width in ms at which even the densest hour leaves about ``target_rows`` in a bucket.

    It follows from how many rows lie close together and not from the first and last
    time, so a stray time far off adds a bucket and stretches none. Rounded down to a
    power of two so that buckets align across runs.
    """
    raw = F.lit(float(SLICE_MS)) * F.lit(target_rows) / F.col("dense")
    return F.pow(F.lit(2.0), F.floor(F.log2(F.greatest(raw, F.lit(float(MIN_WIDTH_MS)))))).cast("bigint")


def config_volume(volume: DataFrame, targets: DataFrame) -> DataFrame:
    """Rows that feed each value config and the most in any hour: ``(value_config_id, n, dense)``.

    ``volume`` is :func:`tag_volume`; ``targets`` routes tags to configs
    (``values.timeline_targets``). A config's volume is the sum over the tags
    that feed it (its value tag and its group's state tag).
    """
    return (
        targets.select("tag_uuid", "value_config_id")
        .join(volume.withColumnRenamed("id", "tag_uuid"), "tag_uuid")
        .groupBy("value_config_id")
        .agg(F.sum("n").alias("n"), F.sum("dense").alias("dense"))
    )


def _sum_if(cond: Column, value: Column) -> Column:
    return F.sum(F.when(cond, value))


def bucketed_value_rows(
    routed: DataFrame, widths: DataFrame, close_all: bool = True, tasks: int | None = None
) -> DataFrame:
    """Values rows of routed, not yet de-duplicated points (see
    ``values.routed_points``), computed per time bucket with carried-in state.

    ``widths`` comes from :func:`key_widths`. ``close_all`` false means only
    slot-0 configs close and restart at boundaries (the others still take the
    latest boundary as their event). Returns the detailed rows of
    ``values.running_results``.
    """
    from eventide.operators.values import configured_result, dedupe_points

    with_bucket = (
        routed.join(F.broadcast(widths), "value_config_id", "left")
        .withColumn("b", time_bucket())
        .drop("bucket_ms")
    )
    pts = dedupe_points(with_bucket, ["value_config_id", "b"], tasks)

    is_edge = F.col("kind") == BOUNDARY
    closes = is_edge & (F.lit(close_all) | (F.col("slot") == 0))
    active = (F.col("kind") == VALUE) | closes
    w = Window.partitionBy("value_config_id", "b").orderBy("t", "seq", "kind")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("value_config_id", "b")
    l_epoch = F.coalesce(F.sum(closes.cast("int")).over(before), F.lit(0))
    local = pts.select(
        "value_config_id",
        "b",
        "group_id",
        "aggregation",
        "slot",
        "t",
        "seq",
        "kind",
        "x",
        active.alias("_active"),
        closes.alias("_closes"),
        F.max(F.when(is_edge, F.col("t"))).over(before).alias("l_es"),
        F.last(F.when(active, F.col("t")), ignorenulls=True).over(before).alias("l_prev_t"),
        F.last("x", ignorenulls=True).over(before).alias("l_held"),
        l_epoch.alias("l_epoch"),
        # Closing boundaries after the row: bucket total minus those up to it. (A
        # frame reaching to the partition's end is re-aggregated per row in Spark,
        # quadratic in the bucket size; a whole-partition total is computed once.)
        (F.sum(closes.cast("int")).over(whole) - l_epoch - closes.cast("int")).alias("_closes_after"),
    )

    # Per-bucket summary (same partitioning: no exchange).
    tail = F.col("_active") & ~F.col("_closes") & (F.col("_closes_after") == 0)
    known = tail & F.col("l_held").isNotNull()
    unknown = tail & F.col("l_held").isNull()
    local_dt = F.col("t") - F.col("l_prev_t")
    summary = local.groupBy("value_config_id", "b").agg(
        F.sum(F.col("_closes").cast("int")).alias("n_close"),
        F.max(F.when(is_edge, F.col("t"))).alias("last_es"),
        F.max(F.when(F.col("kind") == VALUE, F.struct("t", "seq", "x"))).alias("_last_value"),
        F.max(F.when(F.col("_active"), F.col("t"))).alias("last_t"),
        _sum_if(known, F.col("l_held") * local_dt).alias("s_k"),
        _sum_if(known, local_dt).alias("d_k"),
        F.count(F.when(known, 1)).alias("c_k"),
        F.min(F.when(known, F.col("l_held"))).alias("min_k"),
        F.max(F.when(known, F.col("l_held"))).alias("max_k"),
        _sum_if(unknown & F.col("l_prev_t").isNotNull(), local_dt).alias("d_u"),
        F.min(F.when(unknown & F.col("l_prev_t").isNull(), F.col("t"))).alias("first_t"),
        F.count(F.when(unknown, 1)).alias("c_u"),
    )

    # Carry pass over buckets (small table).
    wb = Window.partitionBy("value_config_id").orderBy("b")
    prior = wb.rowsBetween(Window.unboundedPreceding, -1)
    upto = wb.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carry = (
        summary.withColumn("carry_x", F.last(F.col("_last_value.x"), ignorenulls=True).over(prior))
        .withColumn("carry_t", F.last("last_t", ignorenulls=True).over(prior))
        .withColumn("carry_es", F.last("last_es", ignorenulls=True).over(prior))
        .withColumn("carry_epoch", F.coalesce(F.sum("n_close").over(prior), F.lit(0)))
    )
    has_x = F.col("carry_x").isNotNull()
    first_dt = F.when(F.col("first_t").isNotNull() & F.col("carry_t").isNotNull(), F.col("first_t") - F.col("carry_t"))
    d_u = F.coalesce(F.col("d_u"), F.lit(0)) + F.coalesce(first_dt, F.lit(0))
    zero = F.lit(0)
    carry = (
        carry.withColumn("t_s", F.coalesce(F.col("s_k"), zero) + F.when(has_x, F.col("carry_x") * d_u).otherwise(zero))
        .withColumn("t_d", F.coalesce(F.col("d_k"), zero) + F.when(has_x, d_u).otherwise(zero))
        .withColumn("t_c", F.col("c_k") + F.when(has_x, F.col("c_u")).otherwise(zero))
        .withColumn("t_min", F.least("min_k", F.when(has_x & (F.col("c_u") > 0), F.col("carry_x"))))
        .withColumn("t_max", F.greatest("max_k", F.when(has_x & (F.col("c_u") > 0), F.col("carry_x"))))
        .withColumn("_reset", F.sum(F.when(F.col("n_close") > 0, 1).otherwise(0)).over(upto))
    )
    seg = Window.partitionBy("value_config_id", "_reset").orderBy("b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carry = (
        carry.withColumn("o_s", F.sum("t_s").over(seg))
        .withColumn("o_d", F.sum("t_d").over(seg))
        .withColumn("o_c", F.sum("t_c").over(seg))
        .withColumn("o_min", F.min("t_min").over(seg))
        .withColumn("o_max", F.max("t_max").over(seg))
    )
    carry = carry.select(
        "value_config_id",
        "b",
        "carry_x",
        "carry_t",
        "carry_es",
        "carry_epoch",
        F.coalesce(F.lag("o_s").over(wb), zero.cast("double")).alias("carry_s"),
        F.coalesce(F.lag("o_d").over(wb), zero.cast("bigint")).alias("carry_d"),
        F.coalesce(F.lag("o_c").over(wb), zero.cast("bigint")).alias("carry_c"),
        F.lag("o_min").over(wb).alias("carry_min"),
        F.lag("o_max").over(wb).alias("carry_max"),
    )

    # Finish: join carries back and complete the running sums per bucket and local epoch.
    rows = (
        local.join(carry, ["value_config_id", "b"])
        .withColumn("held", F.coalesce("l_held", "carry_x"))
        .withColumn("dt", F.col("t") - F.coalesce("l_prev_t", "carry_t"))
        .withColumn("event_start", F.coalesce("l_es", "carry_es"))
        .where(F.col("_active") & F.col("held").isNotNull() & F.col("dt").isNotNull())
    )
    wl = (
        Window.partitionBy("value_config_id", "b", "l_epoch")
        .orderBy("t", "seq", "kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    first_epoch = F.col("l_epoch") == 0
    s = F.sum(F.col("held") * F.col("dt")).over(wl) + F.when(first_epoch, F.col("carry_s")).otherwise(0.0)
    d = F.sum("dt").over(wl) + F.when(first_epoch, F.col("carry_d")).otherwise(0)
    c = F.count(F.lit(1)).over(wl) + F.when(first_epoch, F.col("carry_c")).otherwise(0)
    mn = F.least(F.min("held").over(wl), F.when(first_epoch, F.col("carry_min")))
    mx = F.greatest(F.max("held").over(wl), F.when(first_epoch, F.col("carry_max")))
    mean = F.try_divide(s, d.cast("double"))
    result = configured_result(F.col("aggregation"), s, d, mn, mx)
    return rows.select(
        "value_config_id",
        event_key("group_id", "event_start").alias("events_id"),
        result.alias("value_result"),
        F.col("t").alias("last_updated"),
        c.cast("int").alias("value_count"),
        is_edge.alias("is_final"),
        F.col("seq").alias("reading_seq"),
        mn.alias("min_value"),
        mx.alias("max_value"),
        mean.alias("mean_value"),
        "group_id",
        "event_start",
    )


def key_widths(volume: DataFrame, key: str, target_rows: int = TARGET_ROWS) -> DataFrame:
    """``(key, bucket_ms)`` for keys with more than ``target_rows`` rows.

    ``volume`` has ``key, n, dense`` (see :func:`tag_volume`); at most
    ``rows / target_rows`` keys qualify, so the result is small by construction.
    """
    return volume.where(F.col("n") > target_rows).select(key, _width(target_rows).alias("bucket_ms"))


def neighbor_time(
    df: DataFrame,
    key: str,
    out: str,
    direction: str = "next",
    widths: DataFrame | None = None,
    order: list[str] | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Adds ``out``: the ``t`` of the next (or previous) row of the same ``key`` in
    ``order`` (default ``(t, seq)``; it must start with ``t``).

    Without ``widths`` this is one ``lead``/``lag`` window per key. With
    ``widths`` (keys to split, see :func:`key_widths`) rows are windowed per
    (key, time bucket); the row at a bucket's edge takes its neighbor from a
    small per-bucket table of first and last times, so a hot key is spread over
    many tasks.
    """
    step = F.lead if direction == "next" else F.lag
    order = order or ["t", "seq"]
    if widths is None:
        return df.withColumn(out, step("t").over(Window.partitionBy(key).orderBy(*order)))
    with_b = df.join(F.broadcast(widths), key, "left").withColumn("_b", time_bucket()).drop("bucket_ms")
    with_b = dealt(with_b, tasks, key, "_b")
    local = with_b.withColumn(out, step("t").over(Window.partitionBy(key, "_b").orderBy(*order)))
    wb = Window.partitionBy(key).orderBy("_b")
    edges = with_b.groupBy(key, "_b").agg(F.min("t").alias("_first"), F.max("t").alias("_last"))
    edge = F.lead("_first").over(wb) if direction == "next" else F.lag("_last").over(wb)
    edges = edges.select(key, "_b", edge.alias("_edge"))
    return local.join(edges, [key, "_b"]).withColumn(out, F.coalesce(F.col(out), F.col("_edge"))).drop("_b", "_edge")


def carry_last(
    df: DataFrame,
    key: str,
    order: list[str],
    value: Column,
    out: str,
    widths: DataFrame | None = None,
) -> DataFrame:
    """Adds ``out``: the last non-null ``value`` of the same ``key`` at or before
    each row in ``order`` (a running ``last`` that ignores nulls).

    Without ``widths`` this is one window per key. With ``widths`` (``key,
    bucket_ms``; rows bucketed by ``t``) each bucket runs its own window and a
    row with nothing before it in its bucket takes the last value of the
    nearest earlier bucket from a small per-bucket summary.
    """
    upto = Window.unboundedPreceding, Window.currentRow
    if widths is None:
        w = Window.partitionBy(key).orderBy(*order).rowsBetween(*upto)
        return df.withColumn(out, F.last(value, ignorenulls=True).over(w))
    with_b = (
        df.withColumn("_v", value)
        .join(F.broadcast(widths), key, "left")
        .withColumn("_b", time_bucket())
        .drop("bucket_ms")
        .repartition(key, "_b")
    )
    w = Window.partitionBy(key, "_b").orderBy(*order).rowsBetween(*upto)
    local = with_b.withColumn(out, F.last("_v", ignorenulls=True).over(w))
    ordered = F.struct(*[F.col(c) for c in order], F.col("_v").alias("_v"))
    # Every bucket (also those without a value) gets the last value before it.
    summary = with_b.groupBy(key, "_b").agg(F.max(F.when(F.col("_v").isNotNull(), ordered)).alias("_s"))
    prior = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    edges = summary.select(key, "_b", F.last(F.col("_s._v"), ignorenulls=True).over(prior).alias("_edge"))
    return (
        local.join(edges, [key, "_b"])
        .withColumn(out, F.coalesce(F.col(out), F.col("_edge")))
        .drop("_b", "_v", "_edge")
    )


def carry_and_next(
    df: DataFrame, key: str, order: list[str], carried: dict[str, str], widths: DataFrame | None = None, tasks: int | None = None
) -> DataFrame:
    """Adds the last non-null value of several columns, as :func:`carry_last`, and ``next_t``, the next row's ``t``.

    ``carried`` maps the new names to the columns. All of it comes from one shuffle and one order of the rows.
    """
    part = [key]
    if widths is not None:
        df = df.join(F.broadcast(widths), key, "left").withColumn("_b", time_bucket()).drop("bucket_ms")
        part = [key, "_b"]
    df = dealt(df, tasks, *part)
    rows = Window.partitionBy(*part).orderBy(*order)
    upto = rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = {out: F.last(c, ignorenulls=True).over(upto) for out, c in carried.items()}
    local = df.withColumns(last | {"next_t": F.lead("t").over(rows)})
    if widths is None:
        return local
    ordered = {out: F.when(F.col(c).isNotNull(), F.struct(*order, F.col(c).alias("_v"))) for out, c in carried.items()}
    summary = df.groupBy(*part).agg(F.min("t").alias("_first"), *[F.max(v).alias(f"_s{out}") for out, v in ordered.items()])
    buckets = Window.partitionBy(key).orderBy("_b")
    prior = buckets.rowsBetween(Window.unboundedPreceding, -1)
    edges = summary.select(
        *part,
        F.lead("_first").over(buckets).alias("_enext_t"),
        *[F.last(F.col(f"_s{out}._v"), ignorenulls=True).over(prior).alias(f"_e{out}") for out in carried],
    )
    added = [*carried, "next_t"]
    whole = local.join(edges, part).withColumns({out: F.coalesce(out, f"_e{out}") for out in added})
    return whole.drop("_b", *[f"_e{out}" for out in added])
