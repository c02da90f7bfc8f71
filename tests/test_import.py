"""Tests for landing file validation and resource store updates. All lines, valid or malformed, are synthetic."""

import gzip

from tests.support import write_landing_file, make_lines_df, make_resource_json, rows
from vitalstrata.fhir.resources import (
    accepted_versions,
    count_changes,
    current_resources,
    extract_patient_links,
    scan_lines,
)
from vitalstrata.operators.frames import literal_table
from vitalstrata.sources.landing import LandingFolder

VALID_PATIENT = make_resource_json("Patient", "a")
STORED_COLUMNS = ["resource_type", "resource_id", "batch_no", "resource_json"]


def test_scan_reports_first_applicable_error_per_line(spark):
    malformed = [
        "",
        "  ",
        "words",
        "null",
        "5",
        f"[{VALID_PATIENT}]",
        VALID_PATIENT[:-1],
        VALID_PATIENT.replace('"', "'"),
        VALID_PATIENT[:-1] + ",}",
    ]
    invalid_endings = [
        VALID_PATIENT + VALID_PATIENT,
        VALID_PATIENT + " x",
        VALID_PATIENT + "]",
        VALID_PATIENT + ",1",
        VALID_PATIENT + ',{"mark":0}]}',
    ]
    invalid_endings += [
        VALID_PATIENT + '],"items":[' + VALID_PATIENT,
        VALID_PATIENT + "}",
        f"[{VALID_PATIENT}]}}",
        VALID_PATIENT[:-2] + "}",
        "}",
        "null}",
    ]
    invalid_escapes = [
        '{"id":"\\q","resourceType":"Patient"}',
        VALID_PATIENT[:-1] + ', "x": ["\\q"]}',
        VALID_PATIENT[:-1] + ', "x": "a\tb"}',
    ]
    expected = {
        **dict.fromkeys(
            [
                *malformed,
                *invalid_endings,
                *invalid_escapes,
                VALID_PATIENT[:-1] + ', "x": NaN}',
            ],
            (None, None, "not_json_object"),
        ),
        **dict.fromkeys(
            [
                "{}",
                " { } ",
                make_resource_json("", ""),
                make_resource_json(5, "a"),
                VALID_PATIENT.lower(),
            ],
            (None, None, "no_type"),
        ),
        **dict.fromkeys(
            [
                make_resource_json("Patient", invalid_id)
                for invalid_id in ("", None, 7, ["a"], True)
            ],
            (None, None, "no_id"),
        ),
        '{"resourceType":"Claim","contained":[{"resourceType":"Coverage","id":"c"}]}': (
            None,
            None,
            "no_id",
        ),
        ' \t{ "\\u0069d" : " \\u00e9", "gender": 5, "resourceType": "patient" } ': (
            "patient",
            " é",
            None,
        ),
        make_resource_json("Patient", "a", mark="x", broken="x"): (
            "Patient",
            "a",
            None,
        ),
    }
    scanned_rows = scan_lines(make_lines_df(spark, expected)).collect()
    assert {
        row.line_text: (row.resource_type, row.resource_id, row.error)
        for row in scanned_rows
    } == expected


def test_deduplication_keeps_latest_batch_and_breaks_ties_by_byte_order(spark):
    old, fullwidth, astral = (
        f'{{"resourceType":"Patient","id":"a","x":"{char}"}}' for char in "😁～😀"
    )
    lines_df = make_lines_df(
        spark,
        [old, make_resource_json("Claim", "a")],
        [fullwidth, astral, fullwidth, make_resource_json("Patient", "A")],
    )
    assert rows(current_resources(lines_df), *STORED_COLUMNS) == [
        ("Claim", "a", 1, make_resource_json("Claim", "a")),
        ("Patient", "A", 2, make_resource_json("Patient", "A")),
        ("Patient", "a", 2, astral),
    ]


def test_resource_type_filter_handles_unicode_escapes(spark):
    lines = [
        VALID_PATIENT,
        '{"resourceType":"P\\u0061tient","id":"b"}',
        make_resource_json("Claim", "c", about="Patient"),
    ]
    assert rows(
        current_resources(make_lines_df(spark, lines), ["Patient"]), "resource_id"
    ) == [("a",), ("b",)]


def test_changes_are_counted_against_previous_version(spark):
    updated_patient = make_resource_json("Patient", "a", gender="male")
    lines_df = make_lines_df(
        spark,
        [VALID_PATIENT, VALID_PATIENT],
        [make_resource_json("Patient", "b")],
        [VALID_PATIENT],
        [updated_patient],
        [VALID_PATIENT, ""],
    )
    counts = rows(
        count_changes(accepted_versions(scan_lines(lines_df))).drop("resource_type")
    )
    assert counts == [
        (1, 1, 0, 0),
        (2, 1, 0, 0),
        (3, 0, 0, 1),
        (4, 0, 1, 0),
        (5, 0, 1, 0),
    ]


def test_links_fall_back_to_patient_field_when_subject_reference_is_not_a_string(spark):
    lines = [
        make_resource_json(
            "A",
            "1",
            subject={"reference": "Group/g"},
            patient={"reference": "Patient/p"},
        ),
        make_resource_json(
            "A", "2", subject={"reference": 5}, patient={"reference": "Patient/p"}
        ),
        make_resource_json("A", "3", subject=[{"reference": "Patient/p"}]),
    ]
    links_df = extract_patient_links(current_resources(make_lines_df(spark, lines)))
    assert rows(links_df) == [("A", "1", "Group/g", None), ("A", "2", "Patient/p", "p")]


def test_reads_compressed_files_and_skips_earlier_batches(spark, tmp_path):
    write_landing_file(spark, tmp_path, 1, ["old"])
    landing = write_landing_file(spark, tmp_path, 2, ["plain"])
    (tmp_path / "batch_no=2" / "b.ndjson.gz").write_bytes(gzip.compress(b"packed\r\n"))
    lines = rows(landing.lines(first_batch=2), "file_name", "line_text")
    assert lines == [("b.ndjson.gz", "packed"), ("mixed.ndjson", "plain")]


def test_landing_lines_round_trip_regardless_of_file_name(spark, tmp_path):
    file_names = ["a.ndjson", "007", "", "_x y+%41/é=*"]
    texts = ["", " ", "a\tb c", "x" * 70_000, "same", "same"]
    records = [(3, file_name, text) for file_name in file_names for text in texts]
    lines_df = literal_table(
        spark, records, "batch_no bigint, file_name string, line_text string"
    )
    landing = LandingFolder(spark, str(tmp_path))
    landing.deliver(lines_df)
    assert rows(landing.lines(), *lines_df.columns) == rows(lines_df)


def test_lines_with_byte_order_mark_are_rejected_consistently(spark, tmp_path):
    bom_lines = [
        "\ufeff" + make_resource_json("Patient", patient_id) for patient_id in "ab"
    ]
    landing = LandingFolder(spark, str(tmp_path))
    landing.deliver(make_lines_df(spark, [*bom_lines, VALID_PATIENT]))
    expected = {**dict.fromkeys(bom_lines, "not_json_object"), VALID_PATIENT: None}
    assert dict(rows(scan_lines(landing.lines()), "line_text", "error")) == expected


def test_duplicate_json_keys_are_rejected(spark):
    line = (
        make_resource_json("Procedure", "b", status="completed")[:-1]
        + ', "note": [{"text": "x", "text": "y"}]}'
    )
    assert rows(scan_lines(make_lines_df(spark, [line])), "error") == [
        ("not_json_object",)
    ]
