"""Time-weighted value results per state event.

For each value config the points of its timeline are its value readings and
the state readings (event boundaries) of its group, ordered by
``(t, seq, kind)`` with boundaries first on a tie. Between consecutive points
the value last read holds (a step signal); the newest reading has no weight in
the row it triggers.

* The first value reading seeds the timeline and yields nothing; boundaries
  before it yield nothing.
* Each later value reading yields a running row (``is_final`` false).
* Each boundary yields a closing row (``is_final`` true) and starts a new epoch
  that holds the last value from the boundary's time.

``value_result`` is ``sum(held*dt)/sum(dt)`` (NULL when no time passed) for
``mean``, and the smallest or largest held value for ``min`` and ``max``;
``value_count`` is the number of held segments.

The plan is one shuffle by value config and sorts within it: ``held``, ``dt``
and the epoch number come from one window, the running sums from a second one
whose partitioning (config, epoch) the first already satisfies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.columns import event_key, finite_number
from eventide.operators.config import join_config
from eventide.operators.readings import dedupe_clustered, spread

# Points of equal time and reading come in this order.
BOUNDARY = 0
CARRIED = 1
VALUE = 2

CLOSE_ALL = "all"
CLOSE_FIRST_SLOT = "first"


def value_points(readings: DataFrame, boundaries: DataFrame, value_configs: DataFrame) -> DataFrame:
    """The timeline of every value config.

    ``readings``: usable readings ``(seq, id, v, t)``. ``boundaries``: event
    starts ``(group_id, seq, t)``. ``value_configs``: ``value_config_id,
    group_id, tag_uuid, aggregation, slot``.

    Columns: ``value_config_id, group_id, aggregation, slot, t, seq, kind, x``
    with ``x`` the reading's value (NULL on boundaries).
    """
    cfg = value_configs.select("value_config_id", "group_id", "tag_uuid", "aggregation", "slot")
    numeric = readings.select("seq", F.col("id").alias("tag_uuid"), "t", finite_number("v").alias("x")).where(
        F.col("x").isNotNull()
    )
    values = join_config(numeric, cfg, "tag_uuid").select(
        "value_config_id", "group_id", "aggregation", "slot", "t", "seq", F.lit(VALUE).alias("kind"), "x"
    )
    edges = join_config(boundaries.select("group_id", "seq", "t"), cfg.drop("tag_uuid"), "group_id").select(
        "value_config_id",
        "group_id",
        "aggregation",
        "slot",
        "t",
        "seq",
        F.lit(BOUNDARY).alias("kind"),
        F.lit(None).cast("double").alias("x"),
    )
    return values.unionByName(edges)


def timeline_targets(groups: DataFrame, value_configs: DataFrame) -> DataFrame:
    """Where each tag's readings go: one row per (tag, value config, role).

    A value tag feeds its config as values (``kind`` 1); a group's state tag
    feeds every value config of the group as boundaries (``kind`` 0). The table
    is config-sized and is broadcast to the reading scan.
    """
    cfg = value_configs.select("value_config_id", "group_id", "tag_uuid", "aggregation", "slot")
    as_values = cfg.withColumn("kind", F.lit(VALUE))
    as_edges = (
        groups.select("group_id", F.col("tag_uuid").alias("_state_tag"))
        .join(cfg.drop("tag_uuid"), "group_id")
        .select("value_config_id", "group_id", F.col("_state_tag").alias("tag_uuid"), "aggregation", "slot", F.lit(BOUNDARY).alias("kind"))
    )
    return as_values.unionByName(as_edges)


def routed_points(records: DataFrame, targets: DataFrame) -> DataFrame:
    """Good records routed to the configs they feed (a broadcast join with
    :func:`timeline_targets`), before de-duplication.

    Columns: ``value_config_id, group_id, aggregation, slot, kind, seq, id, t_text, t, v``.
    """
    routed = join_config(records, targets.withColumnRenamed("tag_uuid", "id"), "id")
    return routed.where(
        ((F.col("kind") == VALUE) & finite_number("v").isNotNull())
        | ((F.col("kind") == BOUNDARY) & F.col("v").isNotNull())
    )


POINT_COLUMNS = ["value_config_id", "group_id", "aggregation", "slot", "t", "seq", "kind", "x"]


def dedupe_points(routed: DataFrame, cluster_by: list[str], tasks: int | None = None) -> DataFrame:
    """One point per (config, reading): routed records shuffled once by
    ``cluster_by`` and de-duplicated on that partitioning."""
    deduped = dedupe_clustered(routed, cluster_by, carry=["group_id", "aggregation", "slot", "kind"], tasks=tasks)
    return deduped.withColumn("x", F.when(F.col("kind") == VALUE, finite_number("v")))


def timeline_points(records: DataFrame, targets: DataFrame) -> DataFrame:
    """The timeline of every value config from one scan of good records,
    shuffled once by config (the layout of :func:`value_points`)."""
    return dedupe_points(routed_points(records, targets), ["value_config_id"]).select(*POINT_COLUMNS)


def _timeline_window():
    return Window.partitionBy("value_config_id").orderBy("t", "seq", "kind")


def value_segments(points: DataFrame, close: str = CLOSE_ALL) -> DataFrame:
    """Each point after the seed with the segment that ends at it.

    Adds ``event_start`` (latest boundary strictly before the point), ``held``
    (value holding over the segment), ``dt`` (segment length) and ``epoch``
    (closing boundaries strictly before the point). Points before or at the
    seed are dropped. With ``close="first"`` only slot-0 configs close at
    boundaries; other configs accumulate from their seed onwards.
    """
    w = _timeline_window()
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    is_boundary = F.col("kind") == BOUNDARY
    points = points.withColumn("event_start", F.max(F.when(is_boundary, F.col("t"))).over(before))
    if close == CLOSE_FIRST_SLOT:
        points = points.where((F.col("kind") == VALUE) | (F.col("slot") == 0))
    elif close != CLOSE_ALL:
        raise ValueError(f"unknown closing mode: {close!r}")
    return (
        points.withColumn("held", F.last("x", ignorenulls=True).over(before))
        .withColumn("dt", F.col("t") - F.lag("t").over(w))
        .withColumn("epoch", F.coalesce(F.sum(is_boundary.cast("int")).over(before), F.lit(0)))
        .where(F.col("held").isNotNull())
    )


def _mean(weighted: Column, duration: Column, low: Column, high: Column) -> Column:
    return F.try_divide(weighted, duration.cast("double"))


def _min(weighted: Column, duration: Column, low: Column, high: Column) -> Column:
    return low


def _max(weighted: Column, duration: Column, low: Column, high: Column) -> Column:
    return high


# Aggregations a value config can name, each a builder over the running
# held-value statistics of its epoch: sum(held * dt), sum(dt), min, max.
AGGREGATES = {"mean": _mean, "min": _min, "max": _max}


def configured_result(method: Column, weighted: Column, duration: Column, low: Column, high: Column) -> Column:
    """The result of the aggregation ``method`` names, as one ``CASE`` over :data:`AGGREGATES`."""
    out = None
    for name, build in AGGREGATES.items():
        branch = build(weighted, duration, low, high)
        out = F.when(method == name, branch) if out is None else out.when(method == name, branch)
    return out


def running_results(segments: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Running aggregates per (config, epoch) at every point: the values rows."""
    w = (
        Window.partitionBy("value_config_id", "epoch")
        .orderBy("t", "seq", "kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    weighted = F.sum(F.col("held") * F.col("dt")).over(w)
    duration = F.sum("dt").over(w)
    mean = _mean(weighted, duration, None, None)
    result = configured_result(F.col("aggregation"), weighted, duration, F.min("held").over(w), F.max("held").over(w))
    return segments.select(
        "value_config_id",
        event_key("group_id", "event_start").alias("events_id"),
        result.alias("value_result"),
        F.col("t").alias("last_updated"),
        F.count(F.lit(1)).over(w).cast("int").alias("value_count"),
        (F.col("kind") == BOUNDARY).alias("is_final"),
        F.col("seq").alias("reading_seq"),
        F.min("held").over(w).alias("min_value"),
        F.max("held").over(w).alias("max_value"),
        mean.alias("mean_value"),
        "group_id",
        "event_start",
        *(keep or []),
    )


VALUES_COLUMNS = ["value_config_id", "events_id", "value_result", "last_updated", "value_count", "is_final", "reading_seq"]


def event_value_results(
    readings: DataFrame,
    boundaries: DataFrame,
    value_configs: DataFrame,
    close: str = CLOSE_ALL,
    detail: bool = False,
) -> DataFrame:
    """Every running and closing value row (the ``values`` table).

    With ``detail`` the rows also carry ``min_value, max_value, mean_value,
    group_id, event_start`` for reports built on them.
    """
    rows = running_results(value_segments(value_points(readings, boundaries, value_configs), close))
    return rows if detail else rows.select(*VALUES_COLUMNS)


def final_results(detailed_rows: DataFrame, tasks: int | None = None) -> DataFrame:
    """Closing rows, the last per ``(value_config_id, events_id)``, without ``Unknown``.

    ``events_id`` stands for the group and the event's start. Grouping by these too keeps rows that
    are dealt by event where they are, also for a join with the events.
    """
    closing = detailed_rows.where(F.col("is_final") & (F.col("events_id") != "Unknown"))
    key = ["group_id", "event_start", "value_config_id", "events_id"]
    last = F.max_by(F.struct(*[c for c in closing.columns if c not in key]), F.struct("last_updated", "reading_seq"))
    return spread(closing, tasks, *key[:2]).groupBy(*key).agg(last.alias("_r")).select(*key, "_r.*")


def event_final_aggregates(detailed_rows: DataFrame, events: DataFrame, tasks: int | None = None) -> DataFrame:
    """Final result of each value config in each finished event, beside the event."""
    finals = final_results(detailed_rows, tasks)
    finished = events.where(F.col("ts_end").isNotNull()).select(
        F.col("state_config_id").alias("group_id"), F.col("ts_start").alias("event_start"), "event_name", "ts_end"
    )
    return finals.join(spread(finished, tasks, "group_id", "event_start"), ["group_id", "event_start"]).select(
        F.col("group_id").alias("state_config_id"),
        "events_id",
        "event_name",
        F.col("event_start").alias("ts_start"),
        "ts_end",
        "value_config_id",
        "value_result",
        "value_count",
        "min_value",
        "max_value",
        "mean_value",
    )


def latest_value_per_event(rows: DataFrame) -> DataFrame:
    """The latest values row per ``(value_config_id, events_id)``, final or running."""
    last = F.max_by(
        F.struct("value_result", "value_count", "last_updated", "is_final"),
        F.struct("last_updated", "is_final", "reading_seq"),
    )
    return rows.groupBy("value_config_id", "events_id").agg(last.alias("_r")).select(
        "value_config_id", "events_id", "_r.value_result", "_r.value_count", "_r.last_updated", "_r.is_final"
    )


def reanchor(readings: DataFrame, value_configs: DataFrame, anchor: int) -> DataFrame:
    """Each config's last held value moved to ``anchor``, to seed a next run.

    A config whose last reading lies after the anchor cannot be moved back:
    it is reported with ``held_value`` and ``anchored_at`` NULL.
    """
    cfg = value_configs.select("value_config_id", "tag_uuid")
    numeric = readings.select("seq", F.col("id").alias("tag_uuid"), "t", finite_number("v").alias("x")).where(
        F.col("x").isNotNull()
    )
    per_config = join_config(numeric, cfg, "tag_uuid").groupBy("value_config_id").agg(
        F.max_by(F.when(F.col("t") <= anchor, F.struct("x", "t")), F.when(F.col("t") <= anchor, F.struct("t", "seq"))).alias("_last"),
        F.max("t").alias("_max_t"),
    )
    movable = F.col("_max_t") <= anchor
    return per_config.where(F.col("_last").isNotNull()).select(
        "value_config_id",
        F.when(movable, F.col("_last.x")).alias("held_value"),
        F.col("_last.t").alias("held_since"),
        F.when(movable, F.lit(anchor)).cast("bigint").alias("anchored_at"),
    )


def _replay_from(points: DataFrame) -> DataFrame:
    """Value rows of ``points`` (which carry a per-config ``start``) with
    ``last_updated >= start``, without replaying history before the epoch open at ``start``.

    History enters only through two aggregates per config: the last boundary
    ``E`` before ``start`` and the value held when ``E`` opened its epoch. The
    timeline is rebuilt from ``E`` with a synthetic seed carrying that value,
    so the running sums restart exactly as in the full computation.
    """
    order = F.struct("t", "seq", "kind")
    last_edge = (
        points.where((F.col("kind") == BOUNDARY) & (F.col("t") < F.col("start")))
        .groupBy("value_config_id")
        .agg(F.max(order).alias("_edge"))
    )
    with_edge = join_config(points, last_edge, "value_config_id", "left", measured=False)
    before_edge = F.col("_edge").isNotNull() & (order < F.col("_edge"))
    carried = (
        with_edge.where(before_edge & (F.col("kind") == VALUE))
        .groupBy("value_config_id", "group_id", "aggregation", "slot", "start", "_edge")
        .agg(F.max_by("x", order).alias("x"))
        .select(
            "value_config_id",
            "group_id",
            "aggregation",
            "slot",
            "start",
            F.col("_edge.t").alias("t"),
            F.col("_edge.seq").alias("seq"),
            F.lit(CARRIED).alias("kind"),
            "x",
        )
    )
    kept = with_edge.where(~before_edge).drop("_edge")
    rows = running_results(value_segments(kept.unionByName(carried)), keep=["start"])
    return rows.where(F.col("last_updated") >= F.col("start"))


def backfill_window(
    readings: DataFrame, boundaries: DataFrame, value_configs: DataFrame, start: int, end: int
) -> DataFrame:
    """The value rows whose ``last_updated`` lies in ``[start, end)``, recomputed
    from the aggregates history leaves at ``start`` (see :func:`_replay_from`)."""
    points = value_points(readings, boundaries, value_configs).where(F.col("t") < end)
    rows = _replay_from(points.withColumn("start", F.lit(start).cast("bigint")))
    return rows.select(*VALUES_COLUMNS)


def recompute_from(
    readings: DataFrame, boundaries: DataFrame, value_configs: DataFrame, starts: DataFrame
) -> DataFrame:
    """Value rows with ``last_updated`` at or after each group's ``start``
    (``starts``: ``group_id, start``), for a live job that received late readings."""
    cfg = join_config(value_configs, starts.select("group_id", "start"), "group_id")
    points = value_points(readings, boundaries, cfg.drop("start"))
    points = join_config(points, cfg.select("value_config_id", "start"), "value_config_id")
    return _replay_from(points).select(*VALUES_COLUMNS)


def slot_pivot(
    events: DataFrame, finals: DataFrame, value_configs: DataFrame, slots: int = 10, tasks: int | None = None
) -> DataFrame:
    """One row per finished event with the final result of each slot as a column.

    A slot shows the config with the smallest id among the group's configs on
    that slot. The pivot values are fixed (``0 .. slots-1``), so Spark needs no
    pass to discover them.
    """
    chosen = (
        value_configs.where((F.col("slot") >= 0) & (F.col("slot") < slots))
        .groupBy("group_id", "slot")
        .agg(F.min("value_config_id").alias("value_config_id"))
    )
    results = finals.select(F.col("state_config_id").alias("group_id"), "ts_start", "value_config_id", "value_result")
    per_slot = spread(join_config(results, chosen, ["group_id", "value_config_id"]), tasks, "group_id", "ts_start")
    wide = per_slot.groupBy("group_id", "ts_start").pivot("slot", list(range(slots))).agg(F.first("value_result"))
    finished = events.where(F.col("ts_end").isNotNull()).withColumnRenamed("state_config_id", "group_id")
    out = spread(finished, tasks, "group_id", "ts_start").join(wide, ["group_id", "ts_start"], "left")
    return out.select(
        F.col("group_id").alias("state_config_id"),
        "event_name",
        "ts_start",
        "ts_end",
        *[F.col(str(i)).cast("double").alias(f"slot_{i}") for i in range(slots)],
    )


def event_over_event_change(finals: DataFrame, tasks: int | None = None) -> DataFrame:
    """Each final result against the previous same-named event of the same config."""
    w = Window.partitionBy("value_config_id", "event_name").orderBy("ts_start")
    return spread(finals, tasks, "value_config_id", "event_name").select(
        "value_config_id",
        "events_id",
        "event_name",
        "value_result",
        F.lag("events_id").over(w).alias("prev_events_id"),
        F.lag("value_result").over(w).alias("prev_result"),
    ).withColumn("change", F.col("value_result") - F.col("prev_result"))

