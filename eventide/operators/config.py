"""Tag configuration: the catalog of tag roles and the valid groups and value configs.

A group (machine) is a ``state_config`` row: one state tag and an event
method. Its value tags are the ``value_config`` rows that point at it.
Configuration tables are small next to the readings, but they still grow with
the fleet, so joins to them go through :func:`join_config`, which broadcasts
only below a checked row count.
"""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DISCRETE = "discrete"
THRESHOLDS = "thresholds"
AGGREGATIONS = ("mean", "min", "max")  # the names eventide.operators.values.AGGREGATES implements

# Largest configuration side (rows) that is broadcast to every task. Beyond it
# the join is a regular shuffle join.
BROADCAST_MAX_ROWS = 2_000_000


def join_config(
    big: DataFrame, small: DataFrame, on: Column | list | str, how: str = "inner",
    max_rows: int = BROADCAST_MAX_ROWS, measured: bool = True,
) -> DataFrame:
    """Join a reading-sized side to a config-sized side.

    With ``measured`` the config side is counted first (a scan of a small
    table) and broadcast only when within ``max_rows``; otherwise Spark plans a
    shuffle join. Pass ``measured=False`` when the small side is itself derived
    from readings: counting it would run that derivation twice, so the choice
    is left to adaptive execution, which broadcasts only from the measured
    size of the finished shuffle stage.
    """
    if measured and _row_count(small) <= max_rows:
        small = F.broadcast(small)
    return big.join(small, on, how)


_COUNTS: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def _row_count(df: DataFrame) -> int:
    """Row count of a config-sized frame, remembered as long as the frame itself is in use.

    Several operators of one job join the same frame. A later job reads its tables
    anew and so counts anew, however the tables have grown.
    """
    if df not in _COUNTS:
        _COUNTS[df] = df.count()
    return _COUNTS[df]


def tag_catalog(state_config: DataFrame, value_config: DataFrame) -> DataFrame:
    """One row per tag role, states and values together, as stored (distinct union)."""
    states = state_config.select(
        F.col("id").alias("group_id"),
        "tag_uuid",
        F.lit("event_type").alias("category"),
        "method",
        "config",
        F.lit(None).cast("int").alias("slot"),
        F.lit(None).cast("bigint").alias("value_config_id"),
    )
    values = value_config.select(
        F.col("state_config_id").alias("group_id"),
        "tag_uuid",
        F.lit("value_type").alias("category"),
        F.col("aggregation").alias("method"),
        "config",
        "slot",
        F.col("id").alias("value_config_id"),
    )
    return states.unionByName(values).distinct()


def discrete_groups(state_config: DataFrame) -> DataFrame:
    """Groups whose events are cut by a state label: ``(group_id, tag_uuid)``."""
    return state_config.where(F.col("method") == DISCRETE).select(
        F.col("id").alias("group_id"), "tag_uuid"
    )


def valid_value_configs(value_config: DataFrame, groups: DataFrame) -> DataFrame:
    """Value configs of the given groups with a supported aggregation.

    Columns: ``value_config_id, group_id, tag_uuid, aggregation, slot``.
    """
    return (
        value_config.where(F.col("aggregation").isin(*AGGREGATIONS))
        .join(groups.select(F.col("group_id").alias("state_config_id")).distinct(), "state_config_id", "left_semi")
        .select(
            F.col("id").alias("value_config_id"),
            F.col("state_config_id").alias("group_id"),
            "tag_uuid",
            "aggregation",
            "slot",
        )
    )


_NUMERIC_ARRAY = r"^ARRAY<(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))>$"


def threshold_spec(config: Column) -> Column:
    """Parsed ``{"bounds": [...], "labels": [...]}`` or NULL when invalid.

    Valid means: a JSON object; ``bounds`` a list of numbers, strictly
    ascending; ``labels`` a list of strings, one longer than ``bounds``.
    """
    doc = F.try_parse_json(config)
    bounds_v = F.try_variant_get(doc, "$.bounds", "variant")
    labels_v = F.try_variant_get(doc, "$.labels", "variant")
    bounds_type = F.schema_of_variant(bounds_v)
    labels_type = F.schema_of_variant(labels_v)
    bounds = F.try_variant_get(doc, "$.bounds", "array<double>")
    labels = F.try_variant_get(doc, "$.labels", "array<string>")
    n = F.size(bounds)
    bounds_ok = (bounds_type.rlike(_NUMERIC_ARRAY) | ((bounds_type == "ARRAY<VOID>") & (n == 0))) & F.forall(
        bounds, lambda b: b.isNotNull()
    )
    ascending = (n <= 1) | F.forall(F.sequence(F.lit(1), n - 1), lambda i: bounds[i] > bounds[i - 1])
    labels_ok = (labels_type == "ARRAY<STRING>") & F.forall(labels, lambda s: s.isNotNull()) & (
        F.size(labels) == n + 1
    )
    valid = F.schema_of_variant(doc).startswith("OBJECT<") & bounds_ok & ascending & labels_ok
    return F.when(F.coalesce(valid, F.lit(False)), F.struct(bounds.alias("bounds"), labels.alias("labels")))


def threshold_groups(state_config: DataFrame) -> DataFrame:
    """Groups cut into bands of a numeric state: ``(group_id, tag_uuid, bounds, labels)``."""
    return (
        state_config.where(F.col("method") == THRESHOLDS)
        .select(F.col("id").alias("group_id"), "tag_uuid", threshold_spec(F.col("config")).alias("spec"))
        .where(F.col("spec").isNotNull())
        .select("group_id", "tag_uuid", "spec.bounds", "spec.labels")
    )


def configured_tags(state_config: DataFrame, value_config: DataFrame) -> DataFrame:
    """Distinct tag ids of any state or value config: ``(tag_uuid)``."""
    return state_config.select("tag_uuid").unionByName(value_config.select("tag_uuid")).where(
        F.col("tag_uuid").isNotNull()
    ).distinct()
