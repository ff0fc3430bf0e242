"""Payload decoding and the parsing helpers."""

from __future__ import annotations

from conftest import payloads
from pyspark.sql import functions as F

from eventide.functions.columns import digit_time, finite_number
from eventide.sources.payloads import decode_payloads, payload_shape


def _decode(spark, rows):
    df = decode_payloads(payloads(spark, list(enumerate(rows))))
    out = df.select("decodable", "id", "v", "q", "t", payload_shape(df).alias("shape")).collect()
    return [tuple(r) for r in out]


def test_payload_shapes(spark):
    rows = _decode(
        spark,
        [
            '{"id":"a","v":"12","q":true,"t":1000}',
            '{"id":"a","v":1.50,"q":true,"t":1000}',
            '{"id":"a","v":12,"t":1000}',
            '{"id":"a","v":12,"q":"true","t":"1000"}',
            "{oops",
            "[]",
            "null",
            "",
            '{"id":5,"v":"1","q":true,"t":1000}',
            '{"id":"a","v":"1","q":true,"t":1.77e12}',
            '{"id":"a","v":"1","q":true,"t":"2026-03-01T00:00:00Z"}',
            '{ "t" : 7 , "q" : false , "v" : null , "id" : "b", "x": {"y": [1]} }',
            '{"id":"a","v":"St\\u00f6rung","q":true,"t":1}',
        ],
    )
    assert rows[0] == (True, "a", "12", True, 1000, "value_text")
    assert rows[1][:5] == (True, "a", "1.5", True, 1000) and rows[1][5] == "value_number"
    assert rows[2] == (True, "a", "12", None, 1000, "quality_missing")
    assert rows[3] == (True, "a", "12", None, 1000, "quality_not_boolean")
    for bad in rows[4:10] + [rows[10]]:
        assert bad[0] is False and bad[5] == "undecodable"
    assert rows[11] == (True, "b", None, False, 7, "value_null")
    assert rows[12][2] == "Störung"


def test_digit_time_and_finite_number(spark):
    df = spark.createDataFrame(
        [("1772323200000", " 42 "), ("0", "NaN"), ("-1", "1,5"), ("17723x", "1e309"), ("1.77e12", "0x1F"),
         ("", "12.3.4"), (None, "-inf"), ("99999999999999999999999", "-2.5e-3")],
        "t string, v string",
    )
    got = [tuple(r) for r in df.select(digit_time("t"), finite_number("v")).collect()]
    assert got == [
        (1772323200000, 42.0), (0, None), (None, None), (None, None), (None, None),
        (None, None), (None, None), (None, -0.0025),
    ]


def test_quoted_boolean_is_not_quality(spark):
    df = decode_payloads(payloads(spark, [(1, '{"id":"a","v":"1","q":"true","t":5}')]))
    assert df.where(F.col("q")).count() == 0
