"""Bronze table schemas for the five resource types used by studies, and conversions to and from FHIR JSON."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    flatten,
    inline,
    lit,
    struct,
    to_json,
    transform,
    when,
)

from vitalstrata.fhir.fields import (
    UNTYPED_COLUMN,
    Field,
    bronze_columns,
    wire_members,
    with_wire,
    with_wire_and_untyped,
)
from vitalstrata.functions.quoting import sql_name, sql_struct, sql_text

RECURSION_DEPTH = 3


class BronzeSource(Protocol):
    """A source of Bronze tables, such as the raw layer or an extract."""

    def read(self, resource_type: str, /) -> DataFrame:
        """Read the Bronze table for a resource type."""


def _string_fields(*names: str) -> tuple[Field, ...]:
    return tuple(map(Field, names))


def _concept(name: str, **options) -> Field:
    coding = Field(
        "coding", "object", _string_fields("system", "code", "display"), repeats=True
    )
    return Field(name, "object", (coding, Field("text")), **options)


def _extension_field(depth: int) -> Field:
    nested = (_extension_field(depth - 1),) if depth > 1 else ()
    return Field(
        "extension",
        "object",
        (Field("url"), Field("valueString", choice="value"), *nested),
        repeats=True,
    )


_SUBJECT = Field("subject", "object", targets=("Patient", "Group"))
_ENCOUNTER = Field("encounter", "object", targets=("Encounter",))
_QUANTITY = Field(
    "valueQuantity", "object", (Field("value", "double"), Field("unit")), choice="value"
)
_NOTES = Field("note", "object", _string_fields("text"), repeats=True)

STUDY_FIELDS: dict[str, tuple[Field, ...]] = {
    "Patient": (
        *_string_fields("id", "gender", "birthDate"),
        Field(
            "name",
            "object",
            (Field("family"), Field("given", repeats=True)),
            repeats=True,
        ),
        _extension_field(RECURSION_DEPTH),
    ),
    "Encounter": (
        Field("id"),
        _SUBJECT,
        Field("status"),
        Field("class", "object", _string_fields("code")),
        _concept("type", repeats=True),
        Field("period", "object", _string_fields("start", "end")),
    ),
    "Observation": (
        Field("id"),
        _SUBJECT,
        _ENCOUNTER,
        Field("status"),
        _concept("code"),
        Field("effectiveDateTime", choice="effective"),
        _QUANTITY,
        _concept("valueCodeableConcept", choice="value"),
        Field("valueString", choice="value"),
        Field("component", "object", (_concept("code"), _QUANTITY), repeats=True),
        _NOTES,
    ),
    "Condition": (
        Field("id"),
        _SUBJECT,
        _ENCOUNTER,
        _concept("code"),
        Field("onsetDateTime", choice="onset"),
    ),
    "MedicationRequest": (
        Field("id"),
        _SUBJECT,
        _ENCOUNTER,
        *_string_fields("status", "authoredOn"),
        _concept("medicationCodeableConcept", choice="medication"),
        Field(
            "medicationReference",
            "object",
            targets=("Medication",),
            choice="medication",
        ),
        _NOTES,
    ),
}
STUDY_TYPES = tuple(STUDY_FIELDS)

# Bronze event-time column for each resource type.
TIME_COLUMNS = {
    "Patient": "birthdate",
    "Encounter": "period.start",
    "Observation": "effective.datetime",
    "Condition": "onset.datetime",
    "MedicationRequest": "authoredon",
}


def declared_schema(resource_type: str) -> str:
    """Return the Bronze DDL schema for a study resource type. ``batch_no`` is null for rows from an extract."""
    columns = bronze_columns("wire", STUDY_FIELDS[resource_type])
    fields = [f"{sql_name(name)} {column.type}" for name, column in columns.items()]
    return ", ".join([*fields, "batch_no bigint", "last_updated timestamp_ntz"])


def to_bronze(
    resources_df: DataFrame,
    resource_type: str,
    fields: Sequence[Field] | None = None,
    lossless: bool = False,
) -> DataFrame:
    """Build the Bronze table for a resource type. Missing or mistyped fields become null without affecting others.

    ``lossless`` adds ``untyped_json``, which holds the full resource if any of its values is not captured by a column.
    """
    fields = STUDY_FIELDS[resource_type] if fields is None else fields
    return to_bronze_rows(
        resources_df.filter(col("resource_type") == resource_type), fields, lossless
    ).drop("resource_type")


def to_bronze_rows(
    resources_df: DataFrame, fields: Sequence[Field], lossless: bool
) -> DataFrame:
    """Convert resources of any type to Bronze rows with a common schema, retaining ``resource_type``."""
    parsed_df = (with_wire_and_untyped if lossless else with_wire)(
        resources_df, "resource_json", fields
    )
    columns = bronze_columns("wire", fields)
    exprs = [
        f"{column.sql} AS {sql_name(name)}"
        for name, column in columns.items()
        if name != "id"
    ]
    if lossless:
        exprs.append(UNTYPED_COLUMN)
    return parsed_df.selectExpr(
        "resource_id AS id",
        *exprs,
        "batch_no",
        "landed_at AS last_updated",
        "resource_type",
    )


def to_fhir_json_lines(bronze_df: DataFrame, resource_type: str) -> DataFrame:
    """Serialize each Bronze row of a study resource type to FHIR JSON in ``line_text``, omitting null fields."""
    field_exprs = {
        "resourceType": sql_text(resource_type),
        **wire_members("", STUDY_FIELDS[resource_type]),
    }
    resource = expr(sql_struct(field_exprs.items()))
    return bronze_df.select(
        to_json(resource, {"ignoreNullFields": "true"}).alias("line_text")
    )


def extract_patient_extensions(
    resources_df: DataFrame, max_depth: int = RECURSION_DEPTH
) -> DataFrame:
    """Flatten Patient extensions up to ``max_depth`` levels into one row per extension, with its position path."""
    patients_df = to_bronze(resources_df, "Patient", [_extension_field(max_depth)])
    extension_structs = _extension_rows(
        col("extension"), lit(None).cast("string"), 1, max_depth
    )
    return patients_df.select(col("id").alias("patient_id"), inline(extension_structs))


def _extension_rows(
    extensions: Column, parent_path: Column, depth: int, max_depth: int
) -> Column:
    """Recursively flatten extensions into an array of structs, skipping elements that aren't objects."""

    def flatten_subtree(extension: Column, position: Column) -> Column:
        path = concat_ws(".", parent_path, position.cast("string"))
        node = struct(
            path.alias("position_path"),
            lit(depth).cast("bigint").alias("depth"),
            extension["url"].alias("url"),
            extension["value"]["string"].alias("value_string"),
        )
        nodes = array(node)
        if depth < max_depth:
            descendants = _extension_rows(
                extension["extension"], path, depth + 1, max_depth
            )
            nodes = coalesce(concat(nodes, descendants), nodes)
        return when(extension.isNotNull(), nodes)

    return flatten(array_compact(transform(extensions, flatten_subtree)))
