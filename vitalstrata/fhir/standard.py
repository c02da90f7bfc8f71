"""FHIR R4 element definitions: types, cardinality, formats and value sets.

Load definitions from tables with :meth:`Standard.from_tables`, or from the published JSON with
:meth:`Standard.from_definitions`. The tables in ``r4/`` are a fallback: they cover the common data types and the
five resource types used by studies, but only the required and reference elements of thirteen others.
"""

import csv
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from importlib.resources import files
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    from_json,
    inline,
    monotonically_increasing_id,
    substring_index,
    when,
)

_DATE = r"(?!0000)\d{4}(-\d\d(-\d\d)?)?"
_TIME = r"([01]\d|2[0-3]):[0-5]\d:([0-5]\d|60)(\.\d+)?"
_INSTANT = rf"\d{{4}}-\d\d-\d\dT{_TIME}(Z|[+-]((0\d|1[0-3]):[0-5]\d|14:00))"
_MAX_INTEGER = 2**31 - 1


class Primitive(NamedTuple):
    """A primitive type of ``kind`` string, boolean, number or integer, with an optional regex or value range."""

    kind: str
    pattern: str | None = None
    lowest: int | None = None
    highest: int | None = None


# The primitive types of FHIR R4.
PRIMITIVES = {
    "base64Binary": Primitive("string", r"(\s*+[0-9a-zA-Z+/=]{4}\s*+)++"),
    "boolean": Primitive("boolean"),
    "canonical": Primitive("string", r"\S+"),
    "code": Primitive("string", r"\S++(\s\S++)*+"),
    "date": Primitive("string", _DATE),
    "dateTime": Primitive("string", f"{_INSTANT}|{_DATE}"),
    "decimal": Primitive("number"),
    "id": Primitive("string", r"[A-Za-z0-9.-]{1,64}"),
    "instant": Primitive("string", _INSTANT),
    "integer": Primitive("integer", lowest=-_MAX_INTEGER - 1, highest=_MAX_INTEGER),
    "markdown": Primitive("string"),
    "oid": Primitive("string", r"urn:oid:[0-2](\.(0|[1-9]\d*))++"),
    "positiveInt": Primitive("integer", lowest=1, highest=_MAX_INTEGER),
    "string": Primitive("string"),
    "time": Primitive("string", _TIME),
    "unsignedInt": Primitive("integer", lowest=0, highest=_MAX_INTEGER),
    "uri": Primitive("string", r"\S+"),
    "url": Primitive("string", r"\S+"),
    "uuid": Primitive("string", r"urn:uuid:[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}"),
    "xhtml": Primitive("string"),
}
CALENDAR_TYPES = ("date", "dateTime", "instant")
ANY_RESOURCE = "Resource"
ANY_ELEMENT = "Element"

_QUANTITY_KINDS = ("Age", "Count", "Distance", "Duration")
_FULLY_DEFINED_RESOURCES = (
    "Condition",
    "Encounter",
    "MedicationRequest",
    "Observation",
    "Patient",
)

# Published definitions repeat the members that every element inherits.
_INHERITED_ELEMENT_PATTERN = r"(?<!^Extension)\.(extension|modifierExtension)$|\.id$"
_DEFINITION_SCHEMA = """
    resourceType string, url string, kind string, derivation string,
    snapshot struct<element: array<struct<
        path: string, min: int, max: string, contentReference: string,
        type: array<struct<code: string, targetProfile: array<string>>>,
        binding: struct<strength: string, valueSet: string>>>>,
    expansion struct<contains: array<struct<code: string>>>
"""


class Member(NamedTuple):
    """Definition of an allowed JSON member. A choice element has one per type, such as ``valueString``."""

    name: str
    element: str
    type: str
    required: bool
    repeats: bool
    targets: Sequence[str]
    codes: Sequence[str]

    @property
    def choice(self) -> str | None:
        """The base name of this member's choice element, or None if it is not part of one."""
        return (
            self.element.removesuffix("[x]") if self.element.endswith("[x]") else None
        )


@dataclass(frozen=True)
class Standard:
    """Member definitions by *owner*: a resource type, a data type, or a path like ``Observation.component``.

    Owners that are not in ``fully_listed`` may have additional, undefined members.
    """

    own_members: Mapping[str, Mapping[str, Member]]
    resource_types: Sequence[str]
    fully_listed: Sequence[str]
    primitives: Mapping[str, Primitive]

    @classmethod
    def from_tables(cls, types: DataFrame, elements: DataFrame) -> "Standard":
        """Build from complete definitions in two metadata tables, whose size is independent of the data volume.

        ``types`` has ``type_name, kind, pattern, min_value, max_value``. ``elements`` has ``owner_type, member,
        field, type_name, required, repeats, codes, targets``, and the members of a choice share a ``field``.
        """
        type_rows = sorted(types.collect(), key=lambda row: row.type_name)
        members_by_owner = {
            row.type_name: {} for row in type_rows if row.kind in ("resource", "object")
        }
        for row in sorted(elements.collect(), key=lambda row: row.member):
            element = row.member if row.field == row.member else f"{row.field}[x]"
            spec = (
                row.type_name,
                row.required,
                row.repeats,
                row.targets or (),
                row.codes or (),
            )
            members_by_owner[row.owner_type][row.member] = Member(
                row.member, element, *spec
            )
        primitives = {
            row.type_name: Primitive(
                row.kind, row.pattern, row.min_value, row.max_value
            )
            for row in type_rows
            if row.type_name not in members_by_owner
        }
        return cls(
            members_by_owner,
            [row.type_name for row in type_rows if row.kind == "resource"],
            list(members_by_owner),
            primitives,
        )

    @classmethod
    def from_dict(cls, data: Mapping) -> "Standard":
        """Deserialize a standard from a dictionary loaded from JSON."""
        owner_specs = data["own_members"].items()
        members_by_owner = {
            owner: {name: Member(*spec) for name, spec in specs.items()}
            for owner, specs in owner_specs
        }
        primitives = {
            name: Primitive(*spec) for name, spec in data["primitives"].items()
        }
        return cls(
            members_by_owner, data["resource_types"], data["fully_listed"], primitives
        )

    @classmethod
    def from_definitions(cls, definitions: DataFrame) -> "Standard":
        """Build from a JSON ``value`` column of StructureDefinition and expanded ValueSet resources."""
        parsed = definitions.select(
            from_json("value", _DEFINITION_SCHEMA).alias("json")
        ).select("json.*")
        value_sets = parsed.filter("resourceType = 'ValueSet'").select(
            "url", "expansion.contains.code"
        )
        required_binding = when(
            col("binding.strength") == "required", col("binding.valueSet")
        )
        elements = (
            parsed.filter(
                "resourceType = 'StructureDefinition' AND derivation = 'specialization'"
            )
            .filter(col("kind").isin("resource", "complex-type"))
            .select("kind", inline("snapshot.element"))
            .filter(
                col("path").contains(".")
                & ~col("path").rlike(_INHERITED_ELEMENT_PATTERN)
                & (col("max") != "0")
            )
            .withColumn("url", substring_index(required_binding, "|", 1))
            .withColumn("position", monotonically_increasing_id())
            .join(value_sets, "url", "left")
        )
        tables = {
            "complex-type": [
                row
                for row in _read_table("datatypes")
                if row["path"].startswith("Element.")
            ],
            "resource": [
                row
                for row in _read_table("resources")
                if row["path"].startswith("Resource.")
            ],
        }
        for element in sorted(elements.collect(), key=lambda element: element.position):
            tables[element.kind].append(_element_to_row(element))
        resource_types = sorted(
            {row["path"].split(".")[0] for row in tables["resource"]} - {ANY_RESOURCE}
        )
        return _build_standard(
            tables["complex-type"] + tables["resource"], resource_types
        )

    def members(self, owner: str | None) -> dict[str, Member]:
        """Return an owner's members by name, including those inherited from Resource or Element."""
        is_resource = owner == ANY_RESOURCE or owner in self.resource_types
        inherited = self.own_members.get(
            ANY_RESOURCE if is_resource else ANY_ELEMENT, {}
        )
        return {**inherited, **self.own_members.get(owner, {})}


@cache
def built_in_standard() -> Standard:
    """Load the subset of FHIR R4 bundled with the library."""
    resource_types = (
        (files(__package__) / "r4" / "resource_types.txt").read_text().split()
    )
    elements = [
        row
        for name in ("datatypes", "resources", "backbones")
        for row in _read_table(name)
    ]
    return _build_standard(
        elements,
        resource_types,
        {"Extension", *resource_types} - set(_FULLY_DEFINED_RESOURCES),
    )


def _build_standard(
    elements: Iterable[dict],
    resource_types: list[str],
    partially_defined: Iterable[str] = (),
) -> Standard:
    members_by_owner = defaultdict(dict)
    for element in elements:
        owner, _, name = element["path"].rpartition(".")
        for type_name in element["types"].split():
            member_name = name.replace("[x]", type_name[0].upper() + type_name[1:])
            if type_name in ("BackboneElement", ANY_ELEMENT):
                type_name = element["path"]
            members_by_owner[owner][member_name] = Member(
                name=member_name,
                element=name,
                type="Quantity" if type_name in _QUANTITY_KINDS else type_name,
                required=int(element["min"]) > 0,
                repeats=element["max"] != "1",
                targets=element["targets"].split() if type_name == "Reference" else (),
                codes=element["codes"].split() if type_name == "code" else (),
            )
    incomplete_types = {ANY_RESOURCE, ANY_ELEMENT, *partially_defined}
    fully_listed = [
        owner
        for owner in members_by_owner
        if owner.split(".")[0] not in incomplete_types
    ]
    return Standard(dict(members_by_owner), resource_types, fully_listed, PRIMITIVES)


def _read_table(name: str) -> list[dict]:
    return list(
        csv.DictReader(
            (files(__package__) / "r4" / f"{name}.csv").read_text().splitlines()
        )
    )


def _element_to_row(element) -> dict:
    """Convert a published ElementDefinition to the row format of the built-in tables."""
    types = element.type or []
    type_names = [
        "string" if "/" in type_ref.code else type_ref.code for type_ref in types
    ]
    targets = [
        url.rpartition("/")[2]
        for type_ref in types
        for url in type_ref.targetProfile or []
    ]
    return {
        "path": element.path,
        "min": element["min"],
        "max": element["max"],
        "types": " ".join(type_names) or element.contentReference.rpartition("#")[2],
        "targets": " ".join(target for target in targets if target != ANY_RESOURCE),
        "codes": " ".join(element.code or []),
    }
