"""Decoding of raw JSON reading payloads.

Payloads are parsed once into Spark's VARIANT type, which keeps the JSON type of
every field. That lets the decoder tell a quoted ``"true"`` from a boolean and
an integer time from ``1.77e12`` without a Python parser in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.columns import DIGITS_PATTERN

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
# JSON types of a reading's value: a number, text or null.
_VALUE_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*|STRING|VOID)$"


def _field_type(doc: Column, name: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(doc, f"$.{name}", "variant"))


def decode_payload_column(data: Column) -> Column:
    """A struct with the decoded reading and how the payload decodes.

    Fields: ``decodable`` (data is an object, ``id`` a string, ``v`` a number, text or
    missing, ``t`` an integer JSON number or a digit string), ``id``, ``v`` (strings as is, numbers as
    their text), ``q`` (a JSON boolean, else NULL), ``t`` (epoch ms),
    ``q_type`` and ``v_type`` (the JSON type names, for shape reports).
    """
    doc = F.try_parse_json(data)
    top = F.schema_of_variant(doc)
    id_type = _field_type(doc, "id")
    t_type = _field_type(doc, "t")
    v_type = _field_type(doc, "v")
    q_type = _field_type(doc, "q")
    t_text = F.try_variant_get(doc, "$.t", "string")
    is_object = top.startswith("OBJECT<")
    t_ok = t_type.isin(*_INTEGER_TYPES) | ((t_type == "STRING") & t_text.rlike(DIGITS_PATTERN))
    v_ok = v_type.isNull() | v_type.rlike(_VALUE_TYPES)
    decodable = F.coalesce(is_object & (id_type == "STRING") & t_ok & v_ok, F.lit(False))
    return F.struct(
        decodable.alias("decodable"),
        F.try_variant_get(doc, "$.id", "string").alias("id"),
        F.when(v_type != "VOID", F.try_variant_get(doc, "$.v", "string")).alias("v"),
        F.when(q_type == "BOOLEAN", F.try_variant_get(doc, "$.q", "boolean")).alias("q"),
        t_text.try_cast("bigint").alias("t"),
        q_type.alias("q_type"),
        v_type.alias("v_type"),
    )


def decode_payloads(payloads: DataFrame) -> DataFrame:
    """Payload records with the decoded fields beside ``seq``, ``shard`` and ``arrival``."""
    return payloads.select(
        "seq", "shard", "arrival", "data", decode_payload_column(F.col("data")).alias("d")
    ).select("seq", "shard", "arrival", "data", "d.*")


def typed_readings(decoded: DataFrame) -> DataFrame:
    """Decodable records as typed readings ``(seq, shard, arrival, id, v, q, t)``."""
    return decoded.where("decodable").select("seq", "shard", "arrival", "id", "v", "q", "t")


def payload_shape(decoded: DataFrame) -> Column:
    """How a decoded record is shaped, the first that applies."""
    return (
        F.when(~F.col("decodable"), F.lit("undecodable"))
        .when(F.col("q_type").isNull() | (F.col("q_type") == "VOID"), F.lit("quality_missing"))
        .when(F.col("q_type") != "BOOLEAN", F.lit("quality_not_boolean"))
        .when(F.col("v_type").rlike(r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"), F.lit("value_number"))
        .when(F.col("v_type") == "STRING", F.lit("value_text"))
        .otherwise(F.lit("value_null"))
    )
