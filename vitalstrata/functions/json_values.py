"""Strictly typed accessors for JSON stored in VARIANT columns.

Spark's casts coerce between types, converting the number 5 to a string and the string "5" to a number. Use these
expressions to read a value only if it has the expected JSON type.
"""

import json

from pyspark.sql import Column
from pyspark.sql.functions import (
    from_json,
    lit,
    schema_of_variant,
    substring,
    try_variant_get,
    when,
)

# JSON types keyed by the first three letters of the Spark type name.
_JSON_TYPES = {
    "STR": "string",
    "DEC": "number",
    "BIG": "number",
    "DOU": "number",
    "BOO": "boolean",
    "OBJ": "object",
    "ARR": "array",
    "VOI": "null",
}


def json_literal(value, data_type: str) -> Column:
    """Create a nested literal of the given Spark type."""
    return from_json(lit(json.dumps(value)), data_type)


def member(value: Column, path: str) -> Column:
    """Return the JSON value at a case-sensitive path such as ``$.subject.reference``."""
    return try_variant_get(value, path, "variant")


def try_cast_variant(value: Column, data_type: str) -> Column:
    """Cast a VARIANT to a Spark type. Nested values that fail to cast become null without affecting the rest."""
    return try_variant_get(value, "$", data_type)


def object_members(value: Column) -> Column:
    """Return the members of a JSON object as a map, or null for other types."""
    return try_cast_variant(value, "map<string,variant>")


def json_type(value: Column) -> Column:
    """Return the JSON type name: ``string``, ``number``, ``boolean``, ``object``, ``array`` or ``null``."""
    return json_literal(_JSON_TYPES, "map<string,string>")[
        substring(schema_of_variant(value), 1, 3)
    ]


def as_string(value: Column) -> Column:
    """Return the decoded value of a JSON string, or null for other types."""
    return when(schema_of_variant(value) == "STRING", try_cast_variant(value, "string"))
