"""Test physical plan properties that determine query performance at scale."""

import re

import pytest

from tests.support import get_physical_plan
from vitalstrata.fhir import queries as fhir
from vitalstrata.omop import queries as omop
from vitalstrata.screening import queries as screening
from vitalstrata.study import queries as study


@pytest.fixture(scope="module")
def plan(spark, sample):
    """Return a function that gets a query's physical plan, with auto-broadcast disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return lambda query: get_physical_plan(query(session, sample.folder))


def count(plan_text: str, operator: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan_text, re.MULTILINE))


@pytest.mark.parametrize(
    ("query", "scans", "shuffles"),
    [
        (omop.omop_person, 1, 0),
        (omop.approx_measurement_quantiles, 1, 1),
        (omop.approx_patients_per_code, 3, 1),
        (study.measurement_pivot, 1, 1),
        (study.study_features, 2, 2),
        (study.panel_blood_pressure, 1, 1),
        (screening.annual_screening_schedule, 1, 0),
        (screening.glycemic_panel_enrichment, 2, 2),
        (screening.glycemic_band_conformance, 1, 3),
        (screening.missed_screenings, 2, 3),
    ],
)
def test_queries_have_expected_scan_and_shuffle_counts(plan, query, scans, shuffles):
    plan_text = plan(query)
    assert (count(plan_text, "Scan parquet"), count(plan_text, "Exchange")) == (
        scans,
        shuffles,
    )
    assert not re.search("Broadcast|Cartesian|Python|SinglePartition", plan_text)


def test_pivot_prunes_nested_columns_and_pushes_down_filters(plan):
    plan_text = plan(study.measurement_pivot)
    pruned_fields = "subject:struct<patientid:string>,code:struct<coding:array<struct<code:string>>>"
    assert (
        f"ReadSchema: struct<{pruned_fields},value:struct<quantity:struct<value:double>>>"
        in plan_text
    )
    assert "IsNotNull(subject.patientid), IsNotNull(value.quantity.value)" in plan_text


def test_blood_pressure_scan_prunes_unused_columns(plan):
    """Spark can't prune fields inside nested arrays, so component codings are read in full."""
    (schema,) = re.findall("ReadSchema: .*", plan(study.panel_blood_pressure))
    top_level, components = schema.split("component:")
    assert not re.search(
        "display|system|unit|text|groupid", top_level
    ) and not re.search("unit|text", components)


def test_row_numbering_limits_single_partition_shuffle_and_broadcast_to_bucket_counts(
    plan,
):
    plan_text = plan(omop.omop_measurement)
    (exchange_input,) = re.findall(
        r"Input \[\d+\]: (.*)\nArguments: SinglePartition", plan_text
    )
    assert (
        re.findall(r"(\w+)#", exchange_input) == ["_bucket", "count"]
        and count(plan_text, "BroadcastExchange") == 1
    )


def test_each_json_line_is_parsed_once(plan):
    assert plan(fhir.import_change_counts).count("parseJson") == 1
