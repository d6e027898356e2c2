"""Strict parsing of JSON objects against a declared schema.

Plain ``from_json`` is too permissive for billing data: it coerces the number 7 to the string "7" and ignores
trailing content after the first object. This module parses fields as variants, which preserve their JSON type.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    expr,
    from_json,
    lit,
    schema_of_variant,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType, VariantType

from usage_ledger.functions.dates import parse_date, parse_time
from usage_ledger.schemas import DATE, DOUBLE, STRING, TIMESTAMP_NTZ, record

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_PARSERS = {
    STRING: lambda text: text,
    DATE: parse_date,
    TIMESTAMP_NTZ: parse_time,
}


def _to_variant_schema(data_type: DataType) -> DataType:
    """Replace every non-struct type with a variant. Structs are kept so the parser skips undeclared fields."""
    if isinstance(data_type, StructType):
        return record(
            **{field.name: _to_variant_schema(field.dataType) for field in data_type}
        )
    return VariantType()


def _typed(value: Column, data_type: DataType) -> Column:
    """Cast a variant value to ``data_type``, returning null on a JSON type mismatch."""
    if isinstance(data_type, StructType):
        return struct(
            [
                _typed(value[field.name], field.dataType).alias(field.name)
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return transform(
            value.try_cast("array<variant>"),
            lambda element: _typed(element, data_type.elementType),
        )
    json_type = schema_of_variant(value)
    if data_type == DOUBLE:
        return when(
            ~json_type.isin("STRING", "BOOLEAN"), value.try_cast("double") + 0.0
        )
    return _STRING_PARSERS[data_type](
        when(json_type == "STRING", value.try_cast("string"))
    )


def parse_json_objects(
    df: DataFrame, text_column: str, schema: StructType
) -> DataFrame:
    """Parse JSON text into one column per field of ``schema``, plus a ``malformed`` flag.

    Text is malformed unless it is exactly one complete object. Missing or mistyped fields are null, as are all
    fields of a malformed row.
    """
    # Detect trailing content by wrapping the text in an array, followed by a random sentinel the input can't forge.
    # The sentinel is the second element only if nothing follows the input's first object.
    sentinel = uuid.uuid4().hex
    wrapped = concat(lit("["), col(text_column), lit(f',{{"_end":"{sentinel}"}}]'))
    parsed = from_json(
        wrapped,
        ArrayType(record(_to_variant_schema(schema), _end=STRING)),
        _STRICT_JSON_OPTIONS,
    )
    body = expr(
        f"CASE WHEN size(_parsed) = 2 AND _parsed[1]._end = '{sentinel}' THEN _parsed[0] END"
    )
    fields = {
        field.name: _typed(col("_body")[field.name], field.dataType) for field in schema
    }
    return (
        # The generator blocks predicate pushdown, which could otherwise make Spark parse a row twice.
        df.withColumn("_parsed", explode(array(parsed)))
        .withColumn("_body", body)
        .withColumns({**fields, "malformed": col("_body").isNull()})
        .drop("_parsed", "_body")
    )


def encode_json(value: Column) -> Column:
    """Serialize a struct or array to JSON, including null fields."""
    return to_json(value, {"ignoreNullFields": "false"})
