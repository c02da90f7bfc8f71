"""Generate a small synthetic test extract with a high proportion of edge cases.

It covers nulls at every nesting level, NaN, duplicate rows, empty and non-ASCII ids, invalid dates, mixed units,
malformed and corrected lines, and a skewed patient key with about a third of all events. Both outcomes correlate
with body weight, so the models have a signal to learn.
"""

import json
import random
from pathlib import Path

from tests.support import make_bronze_df
from vitalstrata.operators.frames import literal_table
from vitalstrata.sources.extract import (
    BRONZE_FILES,
    CONCEPT_SCHEMA,
    EXTRACT_LOINC_SYSTEM,
)
from vitalstrata.sources.landing import LINES_SCHEMA

CATCH_ALL = "catch-all"
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "soon",
    "2021-02-30",
    "2022",
    "2024-02",
    "2099-12-31T23:30:00-05:00",
    "2023-01-01T10:00:00",
]
EDGE_CASE_BIRTH_DATES = [
    None,
    "",
    "2012",
    "2013-07",
    "2012-02-29",
    "2013-02-29",
    "14/03/2012",
    "1901-01-01",
    "2030-01-01",
]
MALFORMED_LINES = [
    "",
    " ",
    "try again",
    '{"resourceType":"Pat',
    "[]",
    '{"id":"x"}',
    '{"resourceType":"Claim","id":7}',
]
ALTERNATE_UNITS = {
    "29463-7": ("[lb_av]", 2.2),
    "8302-2": ("m", 0.01),
    "1558-6": ("mmol/L", 0.055),
    "4548-4": ("mmol/mol", 6),
}


def write_edge_case_extract(spark, output_dir: Path) -> Path:
    factory = _ResourceFactory()
    patient_ids = [
        CATCH_ALL,
        "",
        " ",
        "é😀",
        "Child-1",
        *(f"child-{i}" for i in range(1100)),
    ]
    tables = {
        BRONZE_FILES[resource_type]: make_bronze_df(
            spark, resource_type, map(factory.as_bronze, records)
        ).drop("batch_no", "extension")
        for resource_type, records in factory.history(patient_ids, "old").items()
    }
    tables["fhir_ndjson"] = literal_table(
        spark, factory.lines(patient_ids), LINES_SCHEMA
    )
    tables["omop_concept"] = literal_table(spark, factory.concepts(), CONCEPT_SCHEMA)
    for name, df in tables.items():
        df.repartition(2).write.parquet(str(output_dir / f"{name}.parquet"))
    return output_dir


class _ResourceFactory:
    """Generate FHIR resources in wire format and convert them to Bronze rows as needed."""

    def __init__(self):
        self.draw = random.Random(7)

    def history(self, patient_ids: list[str], id_prefix: str) -> dict[str, list[dict]]:
        events = {
            "Encounter": [],
            "Observation": [],
            "Condition": [],
            "MedicationRequest": [],
        }
        for patient_id in [
            *patient_ids,
            "stranger",
            None,
            *[CATCH_ALL] * (len(patient_ids) // 2),
        ]:
            for resource_type, event in self._events():
                subject = {
                    "reference": (
                        f"Patient/{patient_id}" if patient_id is not None else "Group/g"
                    )
                }
                events[resource_type] += [
                    {**event, "subject": self._mostly(subject, None)}
                ] * self._mostly(1, 0, 2)
        events_with_ids = {
            resource_type: [
                {"id": f"{id_prefix}-{n}", **row}
                for n, row in enumerate(events[resource_type])
            ]
            for resource_type in events
        }
        return {
            "Patient": [self._patient(patient_id) for patient_id in patient_ids],
            **events_with_ids,
        }

    def lines(self, existing_patient_ids: list[str]) -> list[tuple]:
        batches = [
            self.history([f"new-{i}" for i in range(60)], "new") for _ in range(2)
        ]
        resources = [
            {"resourceType": resource_type, **record}
            for batch in [
                *batches,
                self.history(self.draw.sample(existing_patient_ids, 20), "old"),
            ]
            for resource_type, records in batch.items()
            for record in records
        ]
        resources.append(
            {
                "resourceType": "Claim",
                "id": "old-1",
                "patient": {"reference": "Patient/x"},
                "paid": True,
            }
        )
        raw_lines = [
            json.dumps(record, ensure_ascii=self.draw.random() < 0.5)
            for record in resources
        ] + MALFORMED_LINES * 3
        raw_lines += self.draw.sample(raw_lines, 100)
        files = [
            (f"{name}.ndjson", batch_no, "2026-04-01T00:00:00")
            for name in "ab"
            for batch_no in range(1, 7)
        ]
        return [(*self.draw.choice(files), line) for line in raw_lines]

    def concepts(self) -> list[tuple]:
        codes = ["29463-7", "8302-2", "4548-4", "c1", "c2", "c3"]
        entries = [
            (self.draw.choice(["LOINC", "SNOMED", "RxNorm"]), self.draw.choice(codes))
            for _ in range(30)
        ]
        return [
            (2**40 - n, *entry, "name", "Drug", self.draw.choice(["S", None]))
            for n, entry in enumerate(entries)
        ]

    def as_bronze(self, resource: dict) -> dict:
        subject_type, _, subject_id = (
            (resource.get("subject") or {}).get("reference", "").partition("/")
        )
        return {
            **resource,
            "birthdate": resource.get("birthDate"),
            "subject": resource.get("subject")
            and {f"{subject_type.lower()}id": subject_id},
            "effective": {"datetime": resource.get("effectiveDateTime")},
            "onset": {"datetime": resource.get("onsetDateTime")},
            "authoredon": resource.get("authoredOn"),
            "value": {"quantity": resource.get("valueQuantity")},
            "medication": {
                "codeableconcept": resource.get("medicationCodeableConcept")
            },
            "component": resource.get("component")
            and [self.as_bronze(component) for component in resource["component"]],
            "last_updated": f"{self.draw.randint(2020, 2026)}-01-01T00:00:00",
        }

    def _mostly(self, default, *edge_cases):
        return default if self.draw.random() < 0.94 else self.draw.choice(edge_cases)

    def _patient(self, patient_id: str) -> dict:
        birth_date = f"{self.draw.randint(2008, 2018)}-{self.draw.randint(1, 12):02d}-{self.draw.randint(1, 28):02d}"
        gender = self._mostly(
            self.draw.choice(["male", "female"]), None, "Male", "male "
        )
        return {
            "id": patient_id,
            "gender": gender,
            "birthDate": self._mostly(birth_date, *EDGE_CASE_BIRTH_DATES),
        }

    def _time(self) -> str | None:
        date = f"{self.draw.randint(2022, 2026)}-{self.draw.choice(['01-01', '02-28', '03-31', '12-31'])}"
        time = self.draw.choice(
            ["", "T23:30:00-05:00", "T01:00:00.5+03:00", "T12:00:00Z"]
        )
        return self._mostly(date + time, *EDGE_CASE_TIMESTAMPS)

    def _concept(self, code: str) -> dict | None:
        coding = {
            "system": self._mostly(EXTRACT_LOINC_SYSTEM, None, "urn:local"),
            "code": code,
            "display": "naïve",
        }
        edge_cases = [
            None,
            [],
            [None],
            [{"code": "local"}, coding],
            [{**coding, "code": f"{code} "}],
        ]
        return self._mostly(
            {"coding": [coding], "text": code},
            None,
            *({"coding": codings} for codings in edge_cases),
        )

    def _reading(self, code: str, value: float) -> dict:
        unit, factor = self._mostly(
            ("usual", 1), (None, 1), ("", 1), ALTERNATE_UNITS.get(code, ("other", 1))
        )
        quantity = {
            "value": self._mostly(round(value * factor, 1), None, "NaN"),
            "unit": unit,
        }
        return {"code": self._concept(code), "valueQuantity": quantity}

    def _events(self):
        gauss = self.draw.gauss
        weight_zscore = self.draw.gauss(0, 1)
        values_by_code = {
            "29463-7": 55 + 12 * weight_zscore,
            "3141-9": 55 + 12 * weight_zscore,
            "8302-2": gauss(150, 10),
            "39156-5": gauss(21 + 2 * weight_zscore, 2),
            "59576-9": gauss(85 + 8 * weight_zscore, 8),
            "4548-4": gauss(5.7 + 0.4 * weight_zscore, 0.5),
            "1558-6": gauss(95 + 8 * weight_zscore, 10),
            "8480-6": gauss(110, 10),
        }
        for code, value in values_by_code.items():
            yield "Observation", {
                **self._reading(code, value),
                "effectiveDateTime": self._time(),
                "status": "final",
            }
        components = [
            self._reading(code, gauss(90, 20))
            for code in self.draw.sample(["8480-6", "8462-4"], 2)
        ]
        yield "Observation", {
            "code": self._concept("85354-9"),
            "component": self._mostly(components, None, []),
        }
        period = {"start": self._time(), "end": self._time()}
        yield "Encounter", {
            "period": self._mostly(period, None),
            "class": self._mostly({"code": "AMB"}, None, {}),
        }
        yield "Condition", {
            "code": self._concept(f"c{self.draw.randint(1, 4)}"),
            "onsetDateTime": self._time(),
        }
        medication = self._concept(f"c{self.draw.randint(1, 4)}")
        yield "MedicationRequest", {
            "medicationCodeableConcept": medication,
            "authoredOn": self._time(),
        }
