"""Writing job results to tables so that a rerun changes nothing.

* ``write_table``: a whole result in place of the last one. While it is written, readers find neither.
* ``merge_events_into``: the events table upserted on ``(state_config_id, ts_start)``.
* ``replace_days``: a values table partitioned by UTC day, with only the
  recomputed days replaced; ``store_backfilled_day`` does it for a day recomputed from history.
* ``append_missing``: only rows whose key the table lacks.
* ``write_pruned_config``: config and stored events without cascaded rows.
* ``read_jdbc_table`` / ``upsert_events_jdbc``: the same over JDBC, for
  configuration kept in a relational database.

Every writer takes its target location as an argument and writes a new
snapshot under it; nothing is deleted that the writer did not create.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from eventide.functions.columns import MS_PER_DAY, ms_to_date
from eventide.operators import events as events_ops
from eventide.operators import integrity
from eventide.plans import batch
from eventide.session import checkpoint_root
from eventide.sources.tables import EVENT_STORE_SCHEMA, EVENTS_SCHEMA


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the table at ``path`` with ``df`` (rerunning yields the same table)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def merge_events_into(spark: SparkSession, stored_path: str, new_events: DataFrame, out_path: str) -> DataFrame:
    """Upsert ``new_events`` into the events table at ``stored_path``, writing the
    merged table to ``out_path``; merging the same events again is a no-op."""
    stored = spark.read.schema(EVENT_STORE_SCHEMA).parquet(stored_path)
    merged = events_ops.merge_events(stored, new_events)
    write_table(merged, out_path)
    return spark.read.schema(EVENTS_SCHEMA).parquet(out_path)


def replace_days(
    spark: SparkSession, rows: DataFrame, path: str, time_col: str = "last_updated", days: Sequence[date] = ()
) -> None:
    """Write ``rows`` into a table partitioned by UTC ``day`` of ``time_col``, replacing the days present in ``rows``.

    ``days`` names the days that ``rows`` are the whole result of: those without a row end up empty.
    """
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    written = Observation()
    dated = rows.withColumn("day", ms_to_date(time_col)).observe(written, F.collect_set("day").alias("days"))
    try:
        dated.write.mode("overwrite").partitionBy("day").parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    for day in set(days) - set(written.get["days"]) if days else ():
        spark.createDataFrame([], rows.schema).write.mode("overwrite").parquet(os.path.join(path, f"day={day}"))


def store_backfilled_day(spark: SparkSession, tables_dir: str, path: str, day: date) -> None:
    """Recompute the value rows of one UTC day from history and put them in place of that day's rows in a values table."""
    start = int(datetime(day.year, day.month, day.day, tzinfo=timezone.utc).timestamp()) * 1000
    rows = batch.backfill_values_for_day(spark, tables_dir, (start, start + MS_PER_DAY))
    replace_days(spark, rows, path, days=[day])


def append_missing(spark: SparkSession, rows: DataFrame, path: str, key: str | Sequence[str] = "seq") -> None:
    """Append the rows whose ``key`` (one column or several) the table at ``path`` doesn't hold yet.

    So a rerun adds nothing. NULL keys are equal. Value rows have the key ``(value_config_id, reading_seq, is_final)``.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rows.limit(0).write.mode("append").parquet(path)  # makes a table that isn't there
    stored = spark.read.schema(rows.schema).parquet(path).select(*[F.col(k).alias(f"_stored_{k}") for k in keys])
    same = [F.col(k).eqNullSafe(F.col(f"_stored_{k}")) for k in keys]
    rows.join(stored, same, "left_anti").write.mode("append").parquet(path)


def write_pruned_config(
    state_config: DataFrame, value_config: DataFrame, event_store: DataFrame, out_dir: str
) -> None:
    """Write value_config and event_store without rows whose state config is gone."""
    write_table(integrity.prune_dangling(value_config, state_config), os.path.join(out_dir, "value_config.parquet"))
    write_table(integrity.prune_dangling(event_store, state_config), os.path.join(out_dir, "event_store.parquet"))


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """A configuration table read over JDBC (a bounded, snapshot read).

    Config tables are small, so filters run in Spark rather than in the
    database (``pushDownPredicate`` off): text columns of some databases
    (large-object types) cannot be compared in SQL.
    """
    return spark.read.jdbc(url, table, properties={"pushDownPredicate": "false", **(properties or {})})


def upsert_events_jdbc(
    spark: SparkSession,
    new_events: DataFrame,
    url: str,
    table: str,
    properties: dict | None = None,
    batch_size: int = 1000,
    retries: int = 3,
) -> None:
    """Upsert events into a JDBC table keyed on ``(state_config_id, ts_start)``.

    The merge is computed by Spark (stored rows whose key has no new event,
    plus all new events) and written back with ``truncate``, which keeps the
    target's definition; rerunning with the same events leaves the same rows.
    The merged rows are materialized before the target is truncated, so a
    failed write is retried (up to ``retries`` times) from the same rows;
    ``batch_size`` rows go per JDBC round trip.
    """
    props = {"batchsize": str(batch_size), **(properties or {})}
    stored = read_jdbc_table(spark, url, table, props).select(
        F.monotonically_increasing_id().alias("id"), "state_config_id", "event_name", "ts_start", "ts_end"
    )
    checkpoint_root(spark)
    # Written to the shared checkpoint folder, so truncating the source cannot lose it.
    merged = events_ops.merge_events(stored, new_events).checkpoint(eager=True)
    for attempt in range(retries + 1):
        try:
            merged.write.mode("overwrite").option("truncate", "true").jdbc(url, table, properties=props)
            return
        except Exception:
            if attempt == retries:
                raise
