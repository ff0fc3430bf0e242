"""One output for event changes and value results, and its routing to the two sinks.

``combined_rows`` puts both kinds of rows into one table with one schema. ``split_rejects`` sets aside rows that
no sink could store. ``route_events`` and ``route_values`` give each sink its rows in the sink's own columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EVENT_CATEGORY = "event_type"
VALUE_CATEGORY = "value_type"

# ``caused_at`` is the time of the reading that caused the row.
COMBINED_SCHEMA = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("change", T.StringType()),
        T.StructField("state_config_id", T.LongType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("ts_start", T.LongType()),
        T.StructField("ts_end", T.LongType()),
        T.StructField("value_config_id", T.LongType()),
        T.StructField("events_id", T.StringType()),
        T.StructField("value_result", T.DoubleType()),
        T.StructField("value_count", T.IntegerType()),
        T.StructField("reading_seq", T.LongType()),
        T.StructField("caused_at", T.LongType()),
    ]
)


def combined_rows(changelog: DataFrame, value_rows: DataFrame) -> DataFrame:
    """Event changes and value rows (with their ``group_id``) as one table; columns that don't apply are NULL.

    A value row's ``ts_start`` is the time of the reading that caused it.
    """
    changes = changelog.withColumns(
        {"category": F.lit(EVENT_CATEGORY), "caused_at": F.coalesce("ts_end", "ts_start")}
    )
    results = value_rows.select(
        F.lit(VALUE_CATEGORY).alias("category"),
        F.when(F.col("is_final"), "closing").otherwise("running").alias("change"),
        F.col("group_id").alias("state_config_id"),
        F.col("last_updated").alias("ts_start"),
        "value_config_id",
        "events_id",
        "value_result",
        "value_count",
        "reading_seq",
        F.col("last_updated").alias("caused_at"),
    )
    return changes.unionByName(results, allowMissingColumns=True).select(*COMBINED_SCHEMA.names)


def split_rejects(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows that the sinks can store, and the others with a ``reason``: no known category, no machine or no start."""
    known = F.coalesce(F.col("category").isin(EVENT_CATEGORY, VALUE_CATEGORY), F.lit(False))
    reason = (
        F.when(~known, "category").when(F.col("state_config_id").isNull(), "machine").when(F.col("ts_start").isNull(), "start")
    )
    return rows.where(reason.isNull()), rows.withColumn("reason", reason).where(F.col("reason").isNotNull())


def route_events(rows: DataFrame) -> DataFrame:
    """Events as their last change leaves them, one row for each ``(state_config_id, ts_start)``."""
    order = F.struct("caused_at", "reading_seq", F.col("change") == "open")
    last = F.max_by(F.struct("event_name", "ts_end"), order).alias("last")
    events = rows.where(F.col("category") == EVENT_CATEGORY).groupBy("state_config_id", "ts_start").agg(last)
    return events.select("state_config_id", "last.event_name", "ts_start", "last.ts_end")


def route_values(rows: DataFrame) -> DataFrame:
    """The rows of the values table."""
    return rows.where(F.col("category") == VALUE_CATEGORY).select(
        "value_config_id",
        "events_id",
        "value_result",
        F.col("ts_start").alias("last_updated"),
        "value_count",
        (F.col("change") == "closing").alias("is_final"),
        "reading_seq",
    )
