"""Learned and graph reports: components, Markov chains, clusters and forecasts."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators.config import join_config
from eventide.operators.graph import connected_components
from eventide.operators.periods import state_share_per_group
from eventide.session import materialize


def tag_group_components(state_config: DataFrame, value_config: DataFrame) -> DataFrame:
    """Connected components of groups linked by a shared tag, named after their smallest group.

    Each group is linked to the smallest group of each of its tags, so a tag shared
    by many groups adds one edge for each and not one for each pair.
    """
    membership = (
        state_config.select(F.col("id").alias("group_id"), "tag_uuid")
        .unionByName(value_config.select(F.col("state_config_id").alias("group_id"), "tag_uuid"))
        .where(F.col("group_id").isNotNull())
        .distinct()
    )
    first = membership.groupBy("tag_uuid").agg(F.min("group_id").alias("first_id"))
    components = connected_components(membership.join(first, "tag_uuid"), "group_id", "first_id")
    labels = (
        membership.select("group_id")
        .distinct()
        .join(components.withColumnRenamed("node", "group_id"), "group_id", "left")
        .withColumn("component", F.coalesce("component", "group_id"))
    )
    sizes = labels.groupBy("component").agg(F.count("*").alias("size"))
    return labels.join(sizes, "component").select("group_id", "component", "size")


_STATIONARY_SCHEMA = T.StructType(
    [
        T.StructField("state_config_id", T.LongType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("share", T.DoubleType()),
    ]
)


def _stationary(pdf: pd.DataFrame) -> pd.DataFrame:
    """Limit of the lazy chain ``pi <- (pi + pi P) / 2`` from the uniform start, one group."""
    names = sorted(set(pdf["from_name"].dropna()) | set(pdf["to_name"].dropna()) | set(pdf["name"].dropna()))
    index = {n: i for i, n in enumerate(names)}
    k = len(names)
    counts = np.zeros((k, k))
    edges = pdf.dropna(subset=["from_name", "to_name"])
    for a, b, c in zip(edges["from_name"], edges["to_name"], edges["transitions"]):
        counts[index[a], index[b]] += c
    out_total = counts.sum(axis=1)
    p = np.where(out_total[:, None] > 0, counts / np.where(out_total == 0, 1, out_total)[:, None], np.eye(k))
    pi = np.full(k, 1.0 / k)
    for _ in range(1_000_000):
        nxt = 0.5 * pi + 0.5 * (pi @ p)
        if np.max(np.abs(nxt - pi)) < 1e-15:
            pi = nxt
            break
        pi = nxt
    return pd.DataFrame({"state_config_id": pdf["state_config_id"].iloc[0], "event_name": names, "share": pi})


def state_stationary_distribution(events: DataFrame, counts: DataFrame) -> DataFrame:
    """Long-run share of each state per group from its transition counts.

    The per-group chain is tiny (states squared), so each group is solved in
    one pandas task; the groups themselves are spread over the cluster.
    """
    names = events.select("state_config_id", F.col("event_name").alias("name")).distinct()
    rows = names.select(
        "state_config_id",
        "name",
        F.lit(None).cast("string").alias("from_name"),
        F.lit(None).cast("string").alias("to_name"),
        F.lit(None).cast("bigint").alias("transitions"),
    ).unionByName(
        counts.select(
            "state_config_id", F.lit(None).cast("string").alias("name"), "from_name", "to_name", "transitions"
        )
    )
    return rows.groupBy("state_config_id").applyInPandas(_stationary, _STATIONARY_SCHEMA)


def next_state_prediction(counts: DataFrame) -> DataFrame:
    """Most likely next state per group and current state, with its probability."""
    w = Window.partitionBy("state_config_id", "from_name")
    ranked = counts.withColumn("support", F.sum("transitions").over(w)).withColumn(
        "_r", F.row_number().over(w.orderBy(F.col("transitions").desc(), F.col("to_name").asc()))
    )
    return ranked.where(F.col("_r") == 1).select(
        "state_config_id",
        "from_name",
        F.col("to_name").alias("next_name"),
        (F.col("transitions") / F.col("support")).alias("probability"),
        "support",
    )


def machine_state_clusters(
    events: DataFrame, start: int, end: int, k: int = 4, seed: int = 7, features: int = 32
) -> DataFrame:
    """Operating profiles: k-means over each machine's time shares of its states.

    Every state counts: names are hashed into ``features`` numbered features, each the
    share of time in its names. So the number of different names may grow with the
    fleet. The dominant state is each machine's own largest share. Clustering runs in
    Spark ML, distributed over machines.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    shares = materialize(state_share_per_group(events, start, end), "state-shares")
    feature = F.pmod(F.xxhash64("event_name"), F.lit(features))
    numbers = list(range(features))
    wide = (
        shares.withColumn("_feature", feature)
        .groupBy("state_config_id")
        .pivot("_feature", numbers)
        .agg(F.sum("share"))
        .fillna(0.0, subset=[str(n) for n in numbers])
    )
    vectors = VectorAssembler(inputCols=[str(n) for n in numbers], outputCol="features").transform(wide)
    k = min(k, vectors.count())
    if k >= 2:
        clustered = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(vectors).transform(vectors)
    else:
        # One machine (or none) forms a single profile.
        clustered = vectors.withColumn("cluster", F.lit(0))
    largest = F.max(F.struct("share", F.col("event_name").alias("name"))).alias("_largest")
    return clustered.join(shares.groupBy("state_config_id").agg(largest), "state_config_id").select(
        "state_config_id",
        F.col("cluster").cast("int").alias("cluster"),
        F.col("_largest.name").alias("dominant_state"),
        F.col("_largest.share").alias("dominant_share"),
    )


def _utc_day(col: str):
    return F.floor(F.col(col) / F.lit(86_400_000)).cast("bigint")


def event_duration_forecast(events: DataFrame, history: int = 5) -> DataFrame:
    """Forecast each event's duration when it opens, from history known at that moment.

    The forecast is the mean duration of the same machine's last ``history``
    finished events with the same label. Without any, it is the fleet-wide
    mean duration of that label over events that ended on earlier UTC days: a
    small (label, day) table, accumulated over days and joined back, so no
    window spans all events of a label. ``actual_ms`` is given for finished
    events, so forecasts can be scored against it.
    """
    finished = F.col("ts_end").isNotNull()
    with_d = events.withColumn("actual_ms", F.when(finished, F.col("ts_end") - F.col("ts_start")))
    by_machine = Window.partitionBy("state_config_id", "event_name").orderBy("ts_start").rowsBetween(-history, -1)
    daily = (
        with_d.where(finished)
        .groupBy("event_name", _utc_day("ts_end").alias("day"))
        .agg(F.sum("actual_ms").alias("_s"), F.count(F.lit(1)).alias("_n"))
    )
    upto = Window.partitionBy("event_name").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    label_mean = F.sum("_s").over(upto) / F.sum("_n").over(upto)
    known = daily.select("event_name", F.col("day").alias("from_day"), label_mean.alias("_label_mean"))
    # Each day on which events start takes the mean as of the latest earlier day, however long ago:
    # both kinds of days are put in one order and the mean is carried forward.
    keyed = with_d.withColumn("day", _utc_day("ts_start"))
    days = keyed.select("event_name", "day").distinct()
    steps = known.select("event_name", F.col("from_day").alias("day"), F.lit(1).alias("_after"), "_label_mean").unionByName(
        days.select("event_name", "day", F.lit(0).alias("_after"), F.lit(None).cast("double").alias("_label_mean"))
    )
    carried = Window.partitionBy("event_name").orderBy("day", "_after").rowsBetween(Window.unboundedPreceding, -1)
    prior = (
        steps.withColumn("_label_mean", F.last("_label_mean", ignorenulls=True).over(carried))
        .where("_after = 0")
        .drop("_after")
    )
    joined = join_config(keyed, prior, ["event_name", "day"], "left", measured=False)
    return joined.select(
        "state_config_id",
        "event_name",
        "ts_start",
        F.coalesce(F.avg("actual_ms").over(by_machine), F.col("_label_mean")).alias("forecast_ms"),
        "actual_ms",
    )
