"""Checks of the source database's constraints, cascades and the events table's shape."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.config import AGGREGATIONS, DISCRETE, THRESHOLDS, threshold_spec


def _violations(df: DataFrame, table: str, rules: dict) -> DataFrame:
    """One row per (row, broken rule): rules map a name to a boolean column."""
    flagged = df.select(
        F.col("id").alias("row_id"),
        F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()]).alias("_rules"),
    )
    return flagged.select(
        F.lit(table).alias("table_name"), "row_id", F.explode(F.array_compact("_rules")).alias("rule")
    )


def _duplicated(df: DataFrame, keys: list[str]):
    return F.count(F.lit(1)).over(Window.partitionBy(*keys)) > 1


def constraint_violations(state_config: DataFrame, value_config: DataFrame, event_store: DataFrame) -> DataFrame:
    """Every config or stored-event row that breaks a declared or relied-on constraint."""
    parents = state_config.select(F.col("id").alias("_parent")).distinct().withColumn("_exists", F.lit(True))

    sc = state_config.withColumn("_dup_id", _duplicated(state_config, ["id"]))
    sc_rules = {
        "not_null": F.col("tag_uuid").isNull() | F.col("method").isNull(),
        "primary_key": F.col("_dup_id"),
        "unknown_method": ~F.coalesce(F.col("method").isin(DISCRETE, THRESHOLDS), F.lit(False)),
        "threshold_config": (F.col("method") == THRESHOLDS) & threshold_spec(F.col("config")).isNull(),
    }

    vc = (
        value_config.withColumn("_dup_id", _duplicated(value_config, ["id"]))
        .withColumn(
            "_shared",
            F.col("slot").isNotNull()
            & (F.count(F.lit(1)).over(Window.partitionBy("state_config_id", "slot")) > 1),
        )
        .join(parents, F.col("state_config_id") == F.col("_parent"), "left")
    )
    vc_rules = {
        "not_null": F.col("state_config_id").isNull()
        | F.col("tag_uuid").isNull()
        | F.col("aggregation").isNull()
        | F.col("slot").isNull(),
        "primary_key": F.col("_dup_id"),
        "foreign_key": F.col("state_config_id").isNotNull() & F.col("_exists").isNull(),
        "slot_range": (F.col("slot") < 0) | (F.col("slot") > 9),
        "shared_slot": F.col("_shared"),
        "unknown_aggregation": ~F.coalesce(F.col("aggregation").isin(*AGGREGATIONS), F.lit(False)),
    }

    es = (
        event_store.withColumn("_dup_id", _duplicated(event_store, ["id"]))
        .withColumn("_dup_key", _duplicated(event_store, ["state_config_id", "ts_start"]))
        .join(parents, F.col("state_config_id") == F.col("_parent"), "left")
    )
    es_rules = {
        "primary_key": F.col("_dup_id"),
        "foreign_key": F.col("state_config_id").isNotNull() & F.col("_exists").isNull(),
        "unique": F.col("_dup_key"),
    }
    return (
        _violations(sc, "state_config", sc_rules)
        .unionByName(_violations(vc, "value_config", vc_rules))
        .unionByName(_violations(es, "event_store", es_rules))
        .distinct()
    )


def cascade_prune(state_config: DataFrame, value_config: DataFrame, event_store: DataFrame) -> DataFrame:
    """Rows a delete of their state config would cascade to (dangling references)."""
    parents = state_config.select(F.col("id").alias("state_config_id")).where(F.col("state_config_id").isNotNull()).distinct()
    vc = value_config.join(parents, "state_config_id", "left_anti").select(
        F.lit("value_config").alias("table_name"), F.col("id").alias("row_id"), "state_config_id"
    )
    es = event_store.join(parents, "state_config_id", "left_anti").select(
        F.lit("event_store").alias("table_name"), F.col("id").alias("row_id"), "state_config_id"
    )
    return vc.unionByName(es)


def prune_dangling(child: DataFrame, state_config: DataFrame) -> DataFrame:
    """``child`` without the rows whose state config no longer exists."""
    parents = state_config.select(F.col("id").alias("state_config_id")).distinct()
    return child.join(parents, "state_config_id", "left_semi")


def event_table_integrity(events: DataFrame) -> DataFrame:
    """Rows of an events table that break tiling per group."""
    w = Window.partitionBy("state_config_id").orderBy("ts_start")
    nxt = F.lead("ts_start").over(w)
    has_next = F.lead(F.lit(1)).over(w).isNotNull()
    checked = events.select(
        "state_config_id", "ts_start", "ts_end", nxt.alias("_next"), has_next.alias("_has_next")
    )
    rules = F.array(
        F.when(F.col("ts_end") < F.col("ts_start"), F.lit("reversed")),
        F.when(F.col("ts_end").isNull() & F.col("_has_next"), F.lit("open_not_last")),
        F.when(F.col("ts_end") > F.col("_next"), F.lit("overlap")),
        F.when(F.col("ts_end") < F.col("_next"), F.lit("gap")),
    )
    return checked.select("state_config_id", "ts_start", F.explode(F.array_compact(rules)).alias("problem"))
