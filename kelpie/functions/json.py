"""Typed field extraction from JSON text through Spark's variant type.

``try_parse_json`` parses each value once; fields are then read with
``try_variant_get``.  Unlike ``from_json``, this tells a JSON integer from
a string or a fraction (``schema_of_variant``), and a wrongly typed field
nulls only that field rather than marking the whole record corrupt.
A repeated key keeps its last value, as in Spark's JSON reader.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructType

# Variant type names of JSON integers that fit in 64 bits.
_INTEGER_VARIANTS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
# Spark's JSON parsers stop after the first complete value and ignore what
# follows, so '{"a": 1}}' would pass for an object.  Each text is parsed as
# the first element of a two-element array whose second element is this
# marker: trailing content then breaks the array or shifts the marker.
_END_VALUE = "\x00end-of-value"
_END_JSON = json.dumps(_END_VALUE)


def _path(name: str) -> str:
    return "$[0]['" + name.replace("'", "\\'") + "']"


def _field(v: Column, name: str, data_type, strict_text: bool) -> Column:
    path = _path(name)
    if isinstance(data_type, IntegralType):
        raw = F.try_variant_get(v, path, "variant")
        return F.when(F.schema_of_variant(raw).isin(*_INTEGER_VARIANTS),
                      F.try_variant_get(v, path, data_type.simpleString()))
    if isinstance(data_type, StringType) and strict_text:
        kind = F.schema_of_variant(F.try_variant_get(v, path, "variant"))
        return F.when(kind == "STRING", F.try_variant_get(v, path, "string"))
    if isinstance(data_type, StringType):
        return F.try_variant_get(v, path, "string")
    return F.try_variant_get(v, path, data_type.simpleString())


def with_json_fields(df: DataFrame, column: str, schema: StructType | str, keep: list[str] | None = None,
                     object_flag: str = "_is_object", strict_text: bool = False) -> DataFrame:
    """``keep`` columns, ``column``, a flag for 'is a JSON object' and the schema's fields.

    Fields are null unless the value is a JSON object; missing keys and
    JSON null give null.  With ``strict_text``, so does a text field whose
    value is no JSON string; otherwise it is rendered as text.
    """
    # Without this setting Spark rejects an object that repeats a key.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    keep = list(keep or [])
    wrapped = F.concat(F.lit("["), F.col(column), F.lit("," + _END_JSON + "]"))
    parsed = df.select(*keep, F.col(column), F.try_parse_json(wrapped).alias("_v"))
    single = (
        (F.try_variant_get("_v", "$[1]", "string") == F.lit(_END_VALUE))
        & F.try_variant_get("_v", "$[2]", "variant").isNull()
    )
    first = F.try_variant_get("_v", "$[0]", "variant")
    is_object = F.coalesce(single & F.schema_of_variant(first).startswith("OBJECT"), F.lit(False))
    parsed = parsed.select(*keep, column, "_v", is_object.alias(object_flag))
    fields = [
        F.when(F.col(object_flag), _field(F.col("_v"), f.name, f.dataType, strict_text)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ]
    return parsed.select(*keep, column, object_flag, *fields)
