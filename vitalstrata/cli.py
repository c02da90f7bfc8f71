"""Command-line interface with one subcommand per job, each operating on the warehouse under ``--root``."""

import argparse
import json
import logging
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from vitalstrata.fhir.standard import Standard, built_in_standard
from vitalstrata.fhir.store import ResourceStore
from vitalstrata.loinc import LOINC_SYSTEM
from vitalstrata.models.experiments import cross_validate
from vitalstrata.models.preparation import Holdout
from vitalstrata.models.registry import ModelRegistry
from vitalstrata.plans import ingest, layers
from vitalstrata.plans.enrichment import compare_bands, write_enriched_bronze
from vitalstrata.plans.layers import Reports
from vitalstrata.plans.refresh import (
    RefreshStoppedError,
    refresh,
    refresh_direct,
    refresh_from_files,
)
from vitalstrata.plans.reports import REPORTS, WarehouseReports
from vitalstrata.plans.update import apply_delivery
from vitalstrata.screening.bands import BandConfig
from vitalstrata.screening.schedule import ScreeningProgramme
from vitalstrata.session import get_session
from vitalstrata.sources.extract import CONCEPT_SCHEMA, Extract
from vitalstrata.sources.landing import LandingFolder
from vitalstrata.sources.tables import TableNotFoundError
from vitalstrata.sources.warehouse import LayerNames, Warehouse
from vitalstrata.streaming import observations, resources
from vitalstrata.streaming.runner import StreamSchedule
from vitalstrata.study.spec import CHILD_RISK_STUDY, DIRECT_RISK_STUDY, Study

logger = logging.getLogger("vitalstrata")

_OPTIONS = {
    "extract": {"help": "folder of an extract's Parquet tables"},
    "landing": {"help": "folder of batch_no=N subfolders with NDJSON files"},
    "layer": {"help": "the layer to write; pass it to later commands as --raw"},
    "report": {
        "choices": REPORTS,
        "nargs": "+",
        "metavar": "REPORT",
        "help": ", ".join(REPORTS),
    },
    "statement": {"help": "a query over tables named like omop_person"},
    "stream": {
        "choices": [
            "log",
            "store",
            "measurements",
            "pivot",
            "code-profile",
            "risk-scores",
        ]
    },
    "inbox": {
        "help": "a landing folder for log and store; else a folder of Bronze observations in Parquet"
    },
    "--batch": {
        "type": int,
        "help": "read a flat folder of files as the batch of this number",
    },
    "--first-batch": {"type": int, "help": "leave out the batches before this one"},
    "--validate": {
        "action": "store_true",
        "help": "also reject resources that break the FHIR R4 rules",
    },
    "--complete": {
        "action": "store_true",
        "help": "export all standard fields and drop nothing",
    },
    "--definitions": {
        "help": "NDJSON of StructureDefinitions and ValueSets, or an extract with definition tables"
    },
    "--concepts": {"help": "Parquet table of OMOP concepts, to fill the concept ids"},
    "--study": {
        "type": Path,
        "help": "JSON file of study settings, in place of the child risk study",
    },
    "--bands": {
        "type": Path,
        "help": "JSON file of weight limits and result ranges, in place of the usual ones",
    },
    "--folds": {
        "type": int,
        "default": 5,
        "help": "how many parts the cohort is split into",
    },
    "--seed": {
        "type": int,
        "default": Holdout.seed,
        "help": "chooses the holdout, or the synthetic values",
    },
    "--start-at": {
        "choices": ["omop", "curated", "models"],
        "default": "omop",
        "help": "keep the stages before it",
    },
    "--stop-before": {
        "choices": ["curated", "models"],
        "help": "stop, and report failure, before this stage",
    },
    "--loinc-system": {
        "default": LOINC_SYSTEM,
        "help": "the address by which the data names LOINC",
    },
    "--as-of": {
        "type": date.fromisoformat,
        "default": ScreeningProgramme.as_of,
        "help": "the last day of the screenings",
    },
    "--save-to": {
        "metavar": "LAYER",
        "help": "also store each report, whole, as a table of this layer",
    },
    "--interval": {
        "help": 'such as "1 minute"; without it the stream handles what has arrived and ends'
    },
    "--bytes-per-batch": {
        "default": str(64 * 2**30),
        "help": "how much of a backlog one micro-batch takes",
    },
}


def load(warehouse: Warehouse, options) -> Reports:
    """Initialize the raw layer from an extract's Bronze tables."""
    tables = ingest.copy_bronze(
        Extract(warehouse.spark, options.extract), warehouse.raw
    )
    return {"bronze_tables": ingest.largest_tables(tables)}


def import_files(warehouse: Warehouse, options) -> Reports:
    """Import NDJSON files into the resource store."""
    standard = _load_standard(warehouse, options) if options.validate else None
    store = ingest.import_files(
        _get_landing_folder(warehouse, options),
        warehouse.store,
        options.first_batch,
        standard,
    )
    return {"import_counters": store.counters(), "rejections": store.rejections()}


def export_bronze(warehouse: Warehouse, options) -> Reports:
    """Overwrite the raw layer with one nested table per resource type in the store."""
    store = ResourceStore(warehouse.store)
    tables = ingest.export_bronze(
        store, warehouse.raw, options.complete, _load_standard(warehouse, options)
    )
    return {"bronze_tables": ingest.largest_tables(tables)}


def export_ndjson(warehouse: Warehouse, options) -> Reports:
    """Export the raw layer's study resource types as NDJSON files."""
    logger.info(
        "exported to %s",
        ingest.export_ndjson(warehouse.raw, warehouse.layer("exports")).path,
    )
    return {}


def enrich(warehouse: Warehouse, options) -> Reports:
    """Copy the raw layer, adding synthetic yearly glycemic panels for a demonstration."""
    if options.layer == warehouse.names.raw:
        raise ValueError(
            "synthetic results must go to a layer of their own, not to the raw layer"
        )
    target = warehouse.layer(options.layer)
    programme = ScreeningProgramme(options.as_of)
    bands = _load_bands(options)
    tables = write_enriched_bronze(
        warehouse.raw, target, programme, options.seed, options.loinc_system, bands
    )
    return {"bronze_tables": ingest.largest_tables(tables)}


def try_bands(warehouse: Warehouse, options) -> Reports:
    """Preview the class balance after enrichment with the default and the configured bands."""
    scenarios = {"default": BandConfig(), "chosen": _load_bands(options)}
    programme = ScreeningProgramme(options.as_of)
    return {
        "class_balance": compare_bands(
            warehouse.raw, scenarios, _load_study(options), programme, options.seed
        )
    }


def refresh_layers(warehouse: Warehouse, options) -> Reports:
    """Rebuild the OMOP, curated and models layers from the raw layer."""
    study = _load_study(options)
    holdout = Holdout(options.seed)
    concepts_df = _load_concepts(warehouse, options)
    return refresh(
        warehouse.raw,
        warehouse,
        study,
        holdout,
        concepts_df,
        options.start_at,
        options.stop_before,
    )


def direct(warehouse: Warehouse, options) -> Reports:
    """Build features directly from the raw layer, then train the models."""
    study = _load_study(options, DIRECT_RISK_STUDY)
    return refresh_direct(
        warehouse.raw, warehouse, study, Holdout(options.seed), options.loinc_system
    )


def run_all(warehouse: Warehouse, options) -> Reports:
    """Merge NDJSON files into the raw layer and rebuild all downstream layers."""
    landing = _get_landing_folder(warehouse, options)
    concepts_df = _load_concepts(warehouse, options)
    return refresh_from_files(
        landing,
        warehouse,
        _load_study(options),
        Holdout(options.seed),
        concepts_df,
        options.first_batch,
    )


def update(warehouse: Warehouse, options) -> Reports:
    """Incrementally update the warehouse layers from NDJSON files without retraining models."""
    landing = _get_landing_folder(warehouse, options)
    concepts_df = _load_concepts(warehouse, options)
    return apply_delivery(
        landing, warehouse, _load_study(options), options.first_batch, concepts_df
    )


def score(warehouse: Warehouse, options) -> Reports:
    """Score the stored features with the saved models and overwrite the predictions."""
    return {
        "predictions": layers.write_predictions(
            warehouse.curated, warehouse.models, _load_study(options)
        )
    }


def validate_models(warehouse: Warehouse, options) -> Reports:
    """Cross-validate the study's binary models on the stored features without modifying the saved models."""
    results = cross_validate(
        warehouse.curated.read("features"),
        _load_study(options),
        options.folds,
        options.seed,
    )
    return warehouse.models.write_all(results)


def report(warehouse: Warehouse, options) -> Reports:
    """Show reports on the warehouse layers."""
    source = WarehouseReports(
        warehouse,
        _load_study(options),
        ScreeningProgramme(options.as_of),
        _load_bands(options),
    )
    reports = {name: REPORTS[name](source) for name in options.report}
    return (
        warehouse.layer(options.save_to).write_all(reports)
        if options.save_to
        else reports
    )


def sql(warehouse: Warehouse, options) -> Reports:
    """Run a Spark SQL query on the warehouse tables."""
    for layer in warehouse.layers():
        layer.create_temp_views()
    return {"result": warehouse.spark.sql(options.statement)}


def publish(warehouse: Warehouse, options) -> Reports:
    """Register the tables as catalog views, such as omop.person, that reflect subsequent writes."""
    for layer in warehouse.layers():
        layer.publish()
    return {}


def compact(warehouse: Warehouse, options) -> Reports:
    """Compact pending change sets into their tables and list unreferenced folders."""
    for layer in warehouse.layers():
        for table in map(layer.table, layer.table_names()):
            table.compact()
            for folder in table.unused_folders():
                print(folder)
    return {}


def stream(warehouse: Warehouse, options) -> Reports:
    """Run a streaming query that updates a table from incoming files."""
    spark = warehouse.spark
    study = _load_study(options)
    read_options = {"maxBytesPerTrigger": options.bytes_per_batch}
    source_cls = (
        LandingFolder
        if options.stream in ("log", "store")
        else observations.ObservationInbox
    )
    df = source_cls(spark, options.inbox).stream(read_options)

    def make_schedule(layer) -> StreamSchedule:
        return StreamSchedule(
            f"{warehouse.root}/checkpoints/{layer.name}/{options.stream}",
            options.interval,
        )

    store = warehouse.store
    omop = warehouse.omop
    curated = warehouse.curated
    models = warehouse.models
    match options.stream:
        case "log":
            query = resources.ResourceLog(spark, f"{store.path}/log").follow(
                df, make_schedule(store)
            )
        case "store":
            query = resources.start_resource_store_stream(
                df, ResourceStore(store), make_schedule(store)
            )
        case "measurements":
            query = observations.start_measurement_stream(
                df, omop.table("measurement"), make_schedule(omop)
            )
        case "pivot":
            query = observations.start_pivot_stream(
                df, curated.table("live_pivot"), study, make_schedule(curated)
            )
        case "code-profile":
            query = observations.start_monthly_profile_stream(
                df, omop.table("monthly_code_profile"), make_schedule(omop)
            )
        case _:
            person_df = omop.read("person")
            risk_models = ModelRegistry(models).risk_models(study)
            scores_table = models.table("live_scores")
            query = observations.start_risk_score_stream(
                df, person_df, risk_models, scores_table, study, make_schedule(models)
            )
    query.awaitTermination()
    return {}


_COMMANDS = {
    "load": (load, ["extract"]),
    "import": (
        import_files,
        ["landing", "--batch", "--first-batch", "--validate", "--definitions"],
    ),
    "export-bronze": (export_bronze, ["--complete", "--definitions"]),
    "export-ndjson": (export_ndjson, []),
    "enrich": (enrich, ["layer", "--as-of", "--seed", "--bands", "--loinc-system"]),
    "try-bands": (try_bands, ["--bands", "--study", "--as-of", "--seed"]),
    "refresh": (
        refresh_layers,
        ["--study", "--seed", "--concepts", "--start-at", "--stop-before"],
    ),
    "direct": (direct, ["--study", "--seed", "--loinc-system"]),
    "run": (
        run_all,
        ["landing", "--batch", "--first-batch", "--study", "--seed", "--concepts"],
    ),
    "update": (
        update,
        ["landing", "--batch", "--first-batch", "--study", "--concepts"],
    ),
    "score": (score, ["--study"]),
    "cross-validate": (validate_models, ["--study", "--seed", "--folds"]),
    "report": (report, ["report", "--study", "--as-of", "--bands", "--save-to"]),
    "sql": (sql, ["statement"]),
    "publish": (publish, []),
    "compact": (compact, []),
    "stream": (
        stream,
        ["stream", "inbox", "--study", "--interval", "--bytes-per-batch"],
    ),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, print its reports, and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    try:
        layer_names = LayerNames(
            **{role: getattr(options, role) for role in asdict(LayerNames())}
        )
        warehouse = Warehouse(
            spark or get_session(), options.root, layer_names, options.run_id
        )
        for title, report_df in options.job(warehouse, options).items():
            print(title)
            report_df.show(options.rows, truncate=False)
    except (
        AnalysisException,
        RefreshStoppedError,
        TableNotFoundError,
        ValueError,
    ) as error:
        logger.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--root",
        required=True,
        help="the warehouse's folder, on storage that all executors share",
    )
    common.add_argument(
        "--run-id",
        help="repeat it to resume a stopped refresh instead of starting over",
    )
    common.add_argument(
        "--rows", type=int, default=40, help="how many rows of a report to print"
    )
    for role, name in asdict(LayerNames()).items():
        common.add_argument(
            f"--{role}",
            default=name,
            metavar="NAME",
            help=f"the name of the {role} layer",
        )

    parser = argparse.ArgumentParser(
        prog="vitalstrata", description="Clinical analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (job, option_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, parents=[common], help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in option_names:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def _get_landing_folder(warehouse: Warehouse, options) -> LandingFolder:
    return LandingFolder(warehouse.spark, options.landing, options.batch)


def _load_study(options, default: Study = CHILD_RISK_STUDY) -> Study:
    return Study.from_json(options.study.read_text()) if options.study else default


def _load_bands(options) -> BandConfig:
    return (
        BandConfig(**json.loads(options.bands.read_text()))
        if options.bands
        else BandConfig()
    )


def _load_concepts(warehouse: Warehouse, options) -> DataFrame | None:
    return (
        warehouse.spark.read.schema(CONCEPT_SCHEMA).parquet(options.concepts)
        if options.concepts
        else None
    )


def _load_standard(warehouse: Warehouse, options) -> Standard:
    if not options.definitions:
        return built_in_standard()
    extract = Extract(warehouse.spark, options.definitions)
    if extract.has_definitions():
        return extract.standard()
    return Standard.from_definitions(warehouse.spark.read.text(options.definitions))
