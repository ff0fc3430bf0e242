"""Column expressions shared by every operator.

All of them are built-in Spark expressions, so they stay inside whole-stage
codegen and are pushed into scans where Catalyst can.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch-millisecond constants of the period the reports cover.
MS_PER_SECOND = 1_000
MS_PER_MINUTE = 60_000
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000

# A text number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent. Hex, thousands separators, NaN and Infinity are
# not numbers here.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DIGITS_PATTERN = r"^[0-9]+$"


def digit_time(t: Column | str) -> Column:
    """Epoch ms from text made only of decimal digits; NULL for anything else.

    ISO-8601 text, negative numbers, exponents and empty text are rejected
    rather than guessed at. Digit strings too long for a long become NULL.
    """
    t = F.col(t) if isinstance(t, str) else t
    return F.when(t.rlike(DIGITS_PATTERN), t.try_cast("bigint"))


def finite_number(v: Column | str) -> Column:
    """The value of a text number after trimming, as a double; NULL unless finite.

    ``" 42 "`` is 42.0; ``NaN``, ``-inf``, ``1,5``, ``0x1F``, ``12.3.4`` and
    values that overflow a double (``1e309``) are NULL.
    """
    v = F.col(v) if isinstance(v, str) else v
    trimmed = F.trim(v)
    as_double = trimmed.try_cast("double")
    finite = as_double.isNotNull() & ~F.isnan(as_double) & (F.abs(as_double) < F.lit(float("inf")))
    return F.when(trimmed.rlike(NUMBER_PATTERN) & finite, as_double)


def event_key(group_id: Column | str, event_start: Column | str) -> Column:
    """The text that links a value result to its event: ``<group>_<start>``.

    ``Unknown`` before the group's first state reading. ``concat`` (not
    ``concat_ws``) so that a NULL start yields NULL and falls to ``Unknown``.
    """
    g = F.col(group_id) if isinstance(group_id, str) else group_id
    s = F.col(event_start) if isinstance(event_start, str) else event_start
    return F.coalesce(F.concat(g.cast("string"), F.lit("_"), s.cast("string")), F.lit("Unknown"))


def ms_to_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds to a (session time zone) timestamp."""
    ms = F.col(ms) if isinstance(ms, str) else ms
    return F.timestamp_millis(ms)


def ms_to_date(ms: Column | str) -> Column:
    """UTC calendar day of an epoch-ms instant (exact integer arithmetic)."""
    ms = F.col(ms) if isinstance(ms, str) else ms
    return F.date_from_unix_date(((ms - F.pmod(ms, F.lit(MS_PER_DAY))) / F.lit(MS_PER_DAY)).cast("int"))


def floor_to(ms: Column | str, step_ms: int) -> Column:
    """Start of the ``step_ms``-long bucket (aligned to the epoch) holding ``ms``."""
    ms = F.col(ms) if isinstance(ms, str) else ms
    return ms - F.pmod(ms, F.lit(step_ms))


def timestamp_to_ms(ts: Column | str) -> Column:
    """Timestamp to epoch milliseconds, truncating sub-millisecond digits."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_millis(ts.cast("timestamp"))
