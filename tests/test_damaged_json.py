"""Fuzz tests on randomly corrupted synthetic resources, using Python's JSON parser as the reference."""

import copy
import json
import random

from tests.support import make_lines_df
from vitalstrata.fhir.resources import scan_lines

OBSERVATION = {
    "subject": {"reference": "Patient/p"},
    "resourceType": "Observation",
    "code": {
        "coding": [{"code": "c", "display": 'é ":" \\'}, {"code": "d"}],
        "text": "t",
    },
    "id": "o",
    "component": [
        {"code": {"coding": [{"code": "inner"}]}, "valueQuantity": {"value": 1}}
    ],
    "valueQuantity": {"value": -2.5e3, "unit": "kg"},
    "note": [{"text": "n"}],
    "effectiveDateTime": "2020",
}
EDGE_CASE_VALUES = [
    None,
    "",
    "NaN",
    ":",
    0,
    1.5,
    True,
    [],
    {},
    [[]],
    [None],
    [":", "a", 1],
    [{"code": "x"}],
    {"value": 7},
]


def expected_scan(text: str) -> tuple:
    try:
        document = json.loads(text)
    except ValueError:
        document = None
    if not isinstance(document, dict):
        return None, None, "not_json_object"
    for field, error in (("resourceType", "no_type"), ("id", "no_id")):
        if not (isinstance(document.get(field), str) and document[field]):
            return None, None, error
    return document["resourceType"], document["id"], None


def value_at(value, *path):
    for key in path:
        has_key = (
            isinstance(value, dict)
            and key in value
            or isinstance(value, list)
            and key in range(len(value))
        )
        value = value[key] if has_key else None
    return value


def malformed_observations(rng: random.Random, resource_id: str) -> dict:
    document = copy.deepcopy(OBSERVATION)
    for _ in range(rng.randint(1, 3)):
        parent, key = document, rng.choice(list(document))
        while (
            isinstance(parent[key], dict | list) and parent[key] and rng.random() < 0.7
        ):
            parent = parent[key]
            key = rng.choice(
                list(parent) if isinstance(parent, dict) else range(len(parent))
            )
        parent[key] = copy.deepcopy(rng.choice(EDGE_CASE_VALUES))
    return document | {"resourceType": "Observation", "id": resource_id}


def test_corrupted_line_classification_matches_python_parser(spark):
    rng, texts = random.Random(8), set()
    for _ in range(8000):
        text = json.dumps(
            rng.choice(
                [
                    OBSERVATION,
                    {"id": "a", "resourceType": "B"},
                    {"id": {"a": [1]}, "n": 10},
                ]
            )
        )
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(text) + 1)
            insertion = rng.choice(["", *"{}[]\",:\\ \t0-.e'/"])
            delete_count = rng.choice([0, 1, len(text)])
            text = text[:position] + insertion + text[position + delete_count :]
        texts.add(text)
    scanned_rows = scan_lines(make_lines_df(spark, texts)).collect()
    actual = {
        row.line_text: (row.resource_type, row.resource_id, row.error)
        for row in scanned_rows
    }
    assert {
        text: actual[text] for text in texts if actual[text] != expected_scan(text)
    } == {}
