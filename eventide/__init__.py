"""eventide: machine state events and time-weighted sensor aggregates on Spark.

Sensor readings arrive as an interleaved stream of (tag id, value, quality, time).
A tag configuration groups one state tag with value tags per machine. From these
the library derives:

* state events (one per state reading, ending at the next one) per machine,
* running and closing time-weighted aggregates of each value tag per event,
* data-quality, fleet and forecasting reports built on those two tables.

Every operator is a function from DataFrames to DataFrames built from Spark's
built-in expressions, so Catalyst plans and optimizes it; the same semantics run
over stored history (``eventide.operators``) and live streams
(``eventide.streaming``).
"""

__all__ = ["session"]
