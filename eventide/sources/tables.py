"""Explicit schemas and readers for the stored tables.

Every read passes a fixed schema (no inference), so a scan is planned from the
schema alone and Parquet prunes columns and pushes filters down.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MEASUREMENTS_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("shard", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("v", T.StringType()),
        T.StructField("q", T.BooleanType()),
        T.StructField("t", T.StringType()),
        T.StructField("arrival", T.TimestampType()),
    ]
)

PAYLOADS_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("shard", T.StringType()),
        T.StructField("partition_key", T.StringType()),
        T.StructField("arrival", T.TimestampType()),
        T.StructField("data", T.StringType()),
    ]
)

STATE_CONFIG_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("tag_uuid", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("config", T.StringType()),
    ]
)

VALUE_CONFIG_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("state_config_id", T.LongType()),
        T.StructField("tag_uuid", T.StringType()),
        T.StructField("aggregation", T.StringType()),
        T.StructField("config", T.StringType()),
        T.StructField("slot", T.IntegerType()),
    ]
)

EVENT_STORE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("state_config_id", T.LongType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("ts_start", T.LongType()),
        T.StructField("ts_end", T.LongType()),
    ]
)

EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("state_config_id", T.LongType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("ts_start", T.LongType()),
        T.StructField("ts_end", T.LongType()),
    ]
)

VALUES_SCHEMA = T.StructType(
    [
        T.StructField("value_config_id", T.LongType()),
        T.StructField("events_id", T.StringType()),
        T.StructField("value_result", T.DoubleType()),
        T.StructField("last_updated", T.LongType()),
        T.StructField("value_count", T.IntegerType()),
        T.StructField("is_final", T.BooleanType()),
        T.StructField("reading_seq", T.LongType()),
    ]
)

TABLE_SCHEMAS = {
    "measurements": MEASUREMENTS_SCHEMA,
    "payloads": PAYLOADS_SCHEMA,
    "state_config": STATE_CONFIG_SCHEMA,
    "value_config": VALUE_CONFIG_SCHEMA,
    "event_store": EVENT_STORE_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table with its fixed schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Tables:
    """The input tables of one folder, read lazily with fixed schemas."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)
