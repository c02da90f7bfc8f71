"""Bidirectional mapping between the FHIR JSON wire format and Bronze columns.

Bronze differs from the wire format in three ways. Names are lowercased. Members of a choice element share a
struct, so ``valueQuantity`` becomes ``value.quantity``. References have one id column per target type,
so ``"Patient/x"`` becomes ``patientid = "x"``. A tree of :class:`Field` describes one resource type, and this
module converts it to Spark types and SQL expressions.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, from_json, try_parse_json

from vitalstrata.functions.fhir import referenced_id_sql
from vitalstrata.functions.numbers import finite_sql
from vitalstrata.functions.quoting import sql_name, sql_struct, sql_text
from vitalstrata.operators.frames import with_columns_evaluated_once

UNTYPED_COLUMN = "untyped_json"

_RESERVED_COLUMNS = (
    "batch_no",
    "last_updated",
    "resource_type",
    "type_folder",
    UNTYPED_COLUMN,
)
_PARTIAL_PARSE_COLUMN = "_partly_parsed_text"


@dataclass(frozen=True)
class Field:
    """Schema definition of a JSON member.

    A field of ``kind`` ``text``, ``double``, ``bigint``, ``boolean`` or ``object`` is null unless the JSON value
    has that type, whereas ``string`` accepts any value as written. ``targets`` marks an object as a
    reference, and ``choice`` is the base name of the choice element that the member belongs to.
    """

    member: str
    kind: str = "string"
    children: tuple["Field", ...] = ()
    repeats: bool = False
    targets: tuple[str, ...] = ()
    choice: str | None = None


class BronzeColumn(NamedTuple):
    """The Spark type and SQL expression of a Bronze column."""

    type: str
    sql: str


def with_wire(rows: DataFrame, text: str, fields: Sequence[Field]) -> DataFrame:
    """Parse ``fields`` from the JSON column ``text`` into the ``wire`` struct used by :func:`bronze_columns`.

    ``from_json`` is faster, but drops an entire array if one item has the wrong type. The few documents
    it flags as corrupt fall back to VARIANT parsing, which drops only the invalid value.
    """
    root = Field("", "object", (*fields, Field(_PARTIAL_PARSE_COLUMN)))
    fast_parse = from_json(
        text,
        _wire_type(root, renamed=False),
        {"columnNameOfCorruptRecord": _PARTIAL_PARSE_COLUMN},
    )
    fallback_sql = _parse_variant_sql(f"try_parse_json({text})", root)
    parsed = with_columns_evaluated_once(
        rows, wire=fast_parse.cast(_wire_type(root, renamed=True))
    )
    return parsed.withColumn(
        "wire",
        expr(
            f"if(wire.{_PARTIAL_PARSE_COLUMN} IS NULL, wire, coalesce({fallback_sql}, wire))"
        ),
    )


def with_wire_and_untyped(
    rows: DataFrame, text: str, fields: Sequence[Field]
) -> DataFrame:
    """Parse like :func:`with_wire`, but losslessly: keep documents that don't fit the schema in ``untyped_json``.

    A document doesn't fit if a member is undefined, has the wrong type or is nested too deeply. This is detected
    by serializing the typed values back to JSON and comparing the result with the original document.
    """
    root = Field("", "object", (*fields, Field("resourceType", "text")))
    typed_sql = f"try_variant_get(document, '$', {sql_text(_wire_type(root, renamed=False, typed=True))})"
    is_lossless = f"to_json(try_parse_json(to_json({typed_sql}, map('ignoreNullFields', 'true')))) = to_json(document)"
    columns = {
        "wire": _parse_variant_sql("document", root),
        UNTYPED_COLUMN: f"if({is_lossless}, NULL, {text})",
    }
    parsed = with_columns_evaluated_once(rows, document=try_parse_json(text))
    return with_columns_evaluated_once(
        parsed, **{name: expr(sql) for name, sql in columns.items()}
    )


def bronze_columns(wire: str, fields: Sequence[Field]) -> dict[str, BronzeColumn]:
    """Build the Bronze column definitions for the ``wire`` struct produced by :func:`with_wire`."""
    fields_by_name = _fields_by_column_name(fields)
    columns = {}
    for name, field in fields_by_name.items():
        if not field.choice:
            columns[name] = _field_column(f"{wire}.{sql_name(name)}", field)
        elif field.choice.lower() not in columns:
            options = {
                option_name: option
                for option_name, option in fields_by_name.items()
                if option.choice == field.choice
            }
            columns[field.choice.lower()] = _choice_column(wire, options)
    return columns


def wire_members(prefix: str, fields: Sequence[Field]) -> dict[str, str]:
    """Build SQL for each wire member from the Bronze columns under ``prefix`` (empty or ending with a dot)."""
    members = {}
    for name, field in _fields_by_column_name(fields).items():
        path = (
            [field.choice.lower(), name[len(field.choice) :]]
            if field.choice
            else [name]
        )
        members[field.member] = _map_elements(
            prefix + ".".join(map(sql_name, path)), field, _element_to_wire
        )
    return members


def _fields_by_column_name(fields: Sequence[Field]) -> dict[str, Field]:
    """Index fields by column name: the member name lowercased, sanitized for Parquet and made unique."""
    used_names = {
        *_RESERVED_COLUMNS,
        *(field.choice.lower() for field in fields if field.choice),
    }
    if all(field.member != "reference" for field in fields):
        used_names.add("reference")
    fields_by_name = {}
    for field in fields:
        name = re.sub(r"[^a-z0-9]", "_", field.member.lower())
        while not name or name in used_names:
            name += "_"
        used_names.add(name)
        fields_by_name[name] = field
    return fields_by_name


def _parse_variant_sql(variant: str, field: Field) -> str:
    """Build SQL to parse a VARIANT, renaming fields by position since JSON is case-sensitive and Spark is not."""
    parsed = (
        f"try_variant_get({variant}, '$', {sql_text(_wire_type(field, renamed=False))})"
    )
    return f"cast({parsed} AS {_wire_type(field, renamed=True)})"


def _wire_type(field: Field, renamed: bool, typed: bool = False) -> str:
    """Return the DDL type for parsing a field. Unless ``typed``, strict scalars stay VARIANT to avoid coercion."""
    if field.kind == "object":
        field_types = {"reference": "string"} if field.targets else {}
        for name, child in _fields_by_column_name(field.children).items():
            field_types[name if renamed else child.member] = _wire_type(
                child, renamed, typed
            )
        element_type = _struct_type(field_types)
    else:
        element_type = (
            _element_to_bronze("", field).type
            if typed or field.kind == "string"
            else "variant"
        )
    return f"array<{element_type}>" if field.repeats else element_type


def _field_column(wire: str, field: Field) -> BronzeColumn:
    column = _element_to_bronze("item" if field.repeats else wire, field)
    if field.repeats:
        column = BronzeColumn(
            f"array<{column.type}>", f"transform({wire}, item -> {column.sql})"
        )
    return column if _needs_reshaping(field) else BronzeColumn(column.type, wire)


def _choice_column(wire: str, options: dict[str, Field]) -> BronzeColumn:
    values = {name: f"{wire}.{sql_name(name)}" for name in options}
    columns = {
        name[len(option.choice) :]: _field_column(values[name], option)
        for name, option in options.items()
    }
    return _struct_column(
        " OR ".join(f"{value} IS NOT NULL" for value in values.values()), columns
    )


def _element_to_bronze(wire: str, field: Field) -> BronzeColumn:
    if field.kind == "string":
        return BronzeColumn("string", wire)
    if field.kind == "text":
        return BronzeColumn(
            "string", f"if(schema_of_variant({wire}) = 'STRING', string({wire}), NULL)"
        )
    if field.kind == "boolean":
        return BronzeColumn(
            "boolean", f"map('true', true, 'false', false)[to_json({wire})]"
        )
    if field.kind != "object":
        # to_json keeps strings quoted, so "12" is not coerced to a number.
        return BronzeColumn(field.kind, f"try_cast(to_json({wire}) AS {field.kind})")
    reference = f"string({wire}.reference)"
    id_columns = {
        _id_column(target): BronzeColumn("string", referenced_id_sql(reference, target))
        for target in field.targets
    }
    return _struct_column(
        f"{wire} IS NOT NULL", id_columns | bronze_columns(wire, field.children)
    )


def _element_to_wire(bronze: str, field: Field) -> str:
    if field.kind == "double":
        return finite_sql(bronze)
    if field.kind != "object":
        return bronze
    if field.targets:
        target_refs = (
            f"concat({sql_text(target + '/')}, {bronze}.{_id_column(target)})"
            for target in field.targets
        )
        reference = f"coalesce({', '.join(target_refs)})"
        return f"if({reference} IS NULL, NULL, named_struct('reference', {reference}))"
    return f"if({bronze} IS NULL, NULL, {sql_struct(wire_members(bronze + '.', field.children).items())})"


def _needs_reshaping(field: Field) -> bool:
    """Check whether a field needs transforming after parsing. Plain strings, even when nested, do not."""
    if field.kind not in ("string", "object") or field.targets:
        return True
    return any(child.choice or _needs_reshaping(child) for child in field.children)


def _map_elements(
    value: str, field: Field, converter: Callable[[str, Field], str]
) -> str:
    return (
        f"transform({value}, item -> {converter('item', field)})"
        if field.repeats
        else converter(value, field)
    )


def _struct_column(condition: str, columns: dict[str, BronzeColumn]) -> BronzeColumn:
    struct = sql_struct((name, column.sql) for name, column in columns.items())
    data_type = _struct_type({name: column.type for name, column in columns.items()})
    return BronzeColumn(data_type, f"if({condition}, {struct}, NULL)")


def _struct_type(field_types: dict[str, str]) -> str:
    return (
        "struct<"
        + ", ".join(
            f"{sql_name(name)}: {data_type}" for name, data_type in field_types.items()
        )
        + ">"
    )


def _id_column(target: str) -> str:
    return f"{target.lower()}id"
