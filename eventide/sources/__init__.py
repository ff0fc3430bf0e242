"""Readers for stored tables and the raw payload stream."""

from eventide.sources.payloads import decode_payloads, payload_shape, typed_readings
from eventide.sources.tables import (
    EVENTS_SCHEMA,
    MEASUREMENTS_SCHEMA,
    PAYLOADS_SCHEMA,
    VALUES_SCHEMA,
    Tables,
    read_table,
    table_path,
)

__all__ = [
    "EVENTS_SCHEMA",
    "MEASUREMENTS_SCHEMA",
    "PAYLOADS_SCHEMA",
    "VALUES_SCHEMA",
    "Tables",
    "decode_payloads",
    "payload_shape",
    "read_table",
    "table_path",
    "typed_readings",
]
