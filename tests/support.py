"""Helpers for comparing results and building small test inputs. All records built here are synthetic."""

import json
import math
from pathlib import Path

import duckdb

from vitalstrata.fhir.bronze import declared_schema
from vitalstrata.operators.frames import literal_table
from vitalstrata.sources.extract import BRONZE_FILES
from vitalstrata.sources.landing import LINES_SCHEMA, LandingFolder


class SampleExtract:
    """An extract folder whose Parquet tables are registered as DuckDB views."""

    def __init__(self, folder: Path):
        self.folder = str(folder)
        self._database = duckdb.connect()
        for path in folder.glob("*.parquet"):
            self._database.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)

    def sql(self, statement: str):
        return self._database.sql(statement)

    def assert_matches(self, frame, statement: str, ignoring=()) -> None:
        """Assert that the DataFrame matches the SQL result in any row order, excluding the columns in `ignoring`."""
        expected = self.sql(statement)
        columns = [name for name in expected.columns if name not in ignoring]
        actual_df = frame.drop(*ignoring)
        assert actual_df.columns == columns
        assert_same_rows(
            actual_df.collect(),
            expected.select(*(f'"{name}"' for name in columns)).fetchall(),
        )


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows are equal as multisets, with a tolerance for floating-point summation order."""
    assert len(actual) == len(expected)
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        pairs = zip(left, right, strict=True)
        assert all(
            _is_close(a, b, tolerance) for a, b in pairs
        ), f"{tuple(left)} != {tuple(right)}"


def rows(frame, *columns) -> list[tuple]:
    """Collect the DataFrame's rows as a sorted list of tuples."""
    return sorted(
        map(tuple, (frame.select(*columns) if columns else frame).collect()),
        key=_sort_key,
    )


def get_physical_plan(frame) -> str:
    """Return the formatted physical plan without truncation."""
    explain = frame.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(frame._jdf.queryExecution(), "formatted")


def json_leaves(value, path=()):
    """Yield the dotted path and value of every string, number and boolean in parsed JSON."""
    if isinstance(value, dict):
        for key, child in value.items():
            yield from json_leaves(child, (*path, key))
    elif isinstance(value, list):
        for item in value:
            yield from json_leaves(item, path)
    elif value is not None:
        yield ".".join(path), value


def make_resource_json(resource_type: str, resource_id: str, **fields) -> str:
    return json.dumps({"resourceType": resource_type, "id": resource_id, **fields})


def make_observation_json(resource_id: str, patient_id: str, code: str, value) -> str:
    fields = {
        "subject": {"reference": f"Patient/{patient_id}"},
        "code": {"coding": [{"code": code}]},
    }
    return make_resource_json(
        "Observation", resource_id, valueQuantity={"value": value}, **fields
    )


def make_lines_df(spark, *batches):
    """Build a DataFrame of landing file lines from one list of strings per batch."""
    records = [
        ("mixed.ndjson", batch_no, "2026-04-01T00:00:00", line, "mixed.ndjson")
        for batch_no, lines in enumerate(batches, start=1)
        for line in lines
    ]
    return literal_table(spark, records, f"{LINES_SCHEMA}, file_part string")


def write_landing_file(
    spark, folder: Path, batch_no: int, lines, file_name: str = "mixed.ndjson"
) -> LandingFolder:
    """Write one NDJSON file to a landing folder."""
    batch_dir = folder / f"batch_no={batch_no}"
    batch_dir.mkdir(parents=True, exist_ok=True)
    (batch_dir / file_name).write_text("".join(f"{line}\n" for line in lines))
    return LandingFolder(spark, str(folder))


def make_bronze_df(spark, resource_type: str, records):
    """Build a Bronze DataFrame from dictionaries, generating any missing IDs."""
    schema = declared_schema(resource_type)
    columns = spark.createDataFrame([], schema).columns
    records_with_ids = [
        {"id": f"row-{index}", **record} for index, record in enumerate(records)
    ]
    return literal_table(
        spark,
        [[record.get(name) for name in columns] for record in records_with_ids],
        schema,
    )


def write_extract(spark, folder: Path, lines=(), **records) -> str:
    """Write an extract from Bronze records keyed by resource type and one batch of landing file lines."""
    for resource_type, name in BRONZE_FILES.items():
        make_bronze_df(
            spark, resource_type, records.get(resource_type, [])
        ).write.parquet(f"{folder}/{name}.parquet")
    make_lines_df(spark, lines).write.parquet(f"{folder}/fhir_ndjson.parquet")
    return str(folder)


def make_observation(
    patient_id, code, value, effective_time=None, system="http://loinc.org", unit=None
) -> dict:
    return {
        "subject": {"patientid": patient_id},
        "code": {"coding": [{"system": system, "code": code}]},
        "effective": {"datetime": effective_time},
        "value": {"quantity": {"value": value, "unit": unit}},
    }


def _sort_key(row):
    non_float_key = [
        (value is not None, str(value))
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return (
        non_float_key,
        [value is None for value in row],
        [round(value, 6) for value in row if isinstance(value, float)],
    )


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance) or (
            left != left and right != right
        )
    return left == right
