"""Tests for the CLI workflows described in the README."""

import json
from dataclasses import asdict

import pytest

from tests.support import (
    write_landing_file,
    make_resource_json,
    rows,
    make_observation_json,
)
from vitalstrata.cli import main
from vitalstrata.omop.tables import MEASUREMENT
from vitalstrata.plans.reports import REPORTS
from vitalstrata.screening.schedule import ScreeningProgramme, scheduled_visits
from vitalstrata.sources.extract import EXTRACT_LOINC_SYSTEM
from vitalstrata.sources.warehouse import Warehouse
from vitalstrata.streaming.observations import ObservationInbox
from vitalstrata.study.spec import TEEN_WEIGHT_STUDY

# Synthetic input: a pediatric patient, an observation and a malformed line.
NEW_CHILD_LINES = [
    make_resource_json("Patient", "new", birthDate="2012"),
    make_observation_json("o", "new", "4548-4", 7.0),
    "junk",
]


def run(warehouse: Warehouse, *args) -> int:
    return main([*map(str, args), "--root", warehouse.root], warehouse.spark)


@pytest.fixture(scope="module")
def built(spark, data_dir, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("built")))
    extract_dir = data_dir / "sf0.001"
    assert run(warehouse, "load", extract_dir) == 0
    assert (
        run(warehouse, "refresh", "--concepts", extract_dir / "omop_concept.parquet")
        == 0
    )
    return warehouse


def test_update_propagates_to_scores_and_all_reports_run(
    spark, built, tmp_path, capsys
):
    write_landing_file(spark, tmp_path, 1, NEW_CHILD_LINES)
    assert run(built, "update", tmp_path) == run(built, "score") == 0
    assert built.models.read("predictions").filter("person_id = 'new'").count() == 1
    capsys.readouterr()
    assert run(built, "report", *REPORTS, "--save-to", "reports") == 0
    assert set(REPORTS) <= set(capsys.readouterr().out.splitlines())
    assert all(built.layer("reports").read(name).head() for name in REPORTS)


@pytest.mark.parametrize(
    ("stream", "layer", "table"),
    [
        ("pivot", "curated", "live_pivot"),
        ("code-profile", "omop", "monthly_code_profile"),
        ("risk-scores", "models", "live_scores"),
    ],
)
def test_observation_streams_populate_output_tables(
    built, tmp_path, stream, layer, table
):
    ObservationInbox(built.spark, str(tmp_path)).deliver(built.raw.read("Observation"))
    assert (
        run(built, "stream", stream, tmp_path) == 0
        and built.layer(layer).read(table).count() > 0
    )


def test_stored_tables_can_be_queried_by_name(built, capsys):
    assert (
        run(
            built,
            "sql",
            "SELECT max(measurement_concept_id) > 0 AS mapped FROM omop_measurement",
        )
        == 0
    )
    assert "true" in capsys.readouterr().out


@pytest.mark.parametrize(
    "command",
    [
        ["refresh", "--start-at", "curated"],
        ["direct", "--loinc-system", EXTRACT_LOINC_SYSTEM],
    ],
)
def test_custom_study_runs_from_config_file(built, tmp_path, capsys, command):
    omop_files = set(built.omop.read("measurement").inputFiles())
    config_path = tmp_path / "study.json"
    model_config = {
        "outcomes": {"overweight": "label_overweight"},
        "inputs": ["weight_kg", "height_cm"],
    }
    config_path.write_text(json.dumps(asdict(TEEN_WEIGHT_STUDY) | model_config))
    layer_args = ["--curated", "teens", "--models", "teen_models"]
    assert run(built, *command, "--study", config_path, *layer_args) == 0
    columns = built.layer("teen_models").read("predictions").columns
    assert columns == ["person_id", "predicted_label_overweight", "overweight_risk"]
    assert set(built.omop.read("measurement").inputFiles()) == omop_files
    assert (
        run(
            built,
            "report",
            "top_risks",
            "risk_groups",
            "--study",
            config_path,
            *layer_args,
        )
        == 0
    )
    assert {"Overweight risk", "2. Overweight high"} <= set(
        map(str.strip, capsys.readouterr().out.split("|"))
    )


def test_bands_load_from_config_and_cross_validation_preserves_predictions(
    built, tmp_path, capsys
):
    config_path = tmp_path / "bands.json"
    prediction_files = built.models.read("predictions").inputFiles()
    config_path.write_text(
        '{"high_from_kg": 60, "ranges": {"4548-4": {"high": [7, 9]}}}'
    )
    assert (
        run(built, "try-bands", "--bands", config_path) == 0
        and "chosen" in capsys.readouterr().out
    )
    config_path.write_text('{"high_from_kg": 40}')
    assert run(built, "try-bands", "--bands", config_path) == 1
    assert (
        run(built, "cross-validate", "--folds", 2) == 0
        and built.models.read("fold_metrics").count() == 4
    )
    assert built.models.read("fold_spread").count() == 12
    assert built.models.read("predictions").inputFiles() == prediction_files


def test_enrich_adds_linked_panel_per_screening_in_separate_layer(built):
    assert run(built, "enrich", "raw") == 1
    assert (
        run(built, "enrich", "demo")
        == run(built, "enrich", "demo_again", "--raw", "demo")
        == 0
    )
    screening_count = scheduled_visits(
        built.raw.read("Patient"), ScreeningProgramme()
    ).count()
    original_df = built.raw.read("Observation")
    enriched_df = built.layer("demo").read("Observation")
    added_df = enriched_df.join(original_df, "id", "left_anti")
    visits_df = (
        built.layer("demo")
        .read("Encounter")
        .selectExpr("struct(id AS encounterid) AS encounter", "subject")
    )

    assert enriched_df.schema == original_df.schema and rows(
        built.layer("demo_again").read("Observation")
    ) == rows(enriched_df)
    assert (
        enriched_df.select("id").distinct().count()
        == original_df.count() + 2 * screening_count
    )
    linked_df = MEASUREMENT.rows(added_df.join(visits_df, visits_df.columns))
    assert linked_df.dropna(subset="measurement_date").count() == 2 * screening_count


def test_import_and_export_round_trip(spark, warehouse, tmp_path, capsys):
    write_landing_file(spark, tmp_path / "landing", 1, NEW_CHILD_LINES)
    assert (
        run(warehouse, "import", tmp_path / "landing", "--validate")
        == run(warehouse, "export-bronze")
        == 0
    )
    assert (
        warehouse.raw.read("Patient").count(),
        warehouse.raw.read("Observation").count(),
    ) == (1, 0)
    assert (
        run(warehouse, "stream", "store", tmp_path / "landing")
        == run(warehouse, "export-bronze")
        == 0
    )
    assert run(warehouse, "export-ndjson") == 0
    assert warehouse.layer("exports").table("ndjson", "text").read().count() == 2
    assert (
        run(warehouse, "compact") == 0
        and "/raw/Patient/rows-00000001" in capsys.readouterr().out
    )


def test_unpartitioned_folder_requires_batch_number(warehouse, tmp_path, caplog):
    (tmp_path / "Patient.ndjson").write_text(NEW_CHILD_LINES[0])
    target = Warehouse(warehouse.spark, f"{tmp_path}-warehouse")
    assert run(target, "import", tmp_path) == 1 and "give a batch number" in caplog.text
    assert (
        run(target, "import", tmp_path, "--batch", 7) == 0
        and target.store.read("resources").first().batch_no == 7
    )


def test_failures_return_nonzero_exit_code_and_log_error(warehouse, caplog):
    assert run(warehouse, "refresh") == run(warehouse, "report", "top_risks") == 1
    assert (
        "stopped at the omop stage" in caplog.text
        and "no complete table" in caplog.text
    )
    with pytest.raises(SystemExit):
        main(["refresh"], warehouse.spark)
