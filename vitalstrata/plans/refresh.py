"""Entry points that rebuild layers in order, each from the previous layer's output tables."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import split

from vitalstrata.concurrency import run_concurrently
from vitalstrata.fhir.bronze import STUDY_TYPES, BronzeSource
from vitalstrata.loinc import LOINC_SYSTEM
from vitalstrata.models.preparation import Holdout, all_specs
from vitalstrata.models.registry import model_table_name
from vitalstrata.omop.tables import TABLE_NAMES
from vitalstrata.operators.frames import row_counts
from vitalstrata.plans.ingest import merge_files
from vitalstrata.plans.layers import (
    STUDY_TABLES,
    Reports,
    write_direct_layer,
    write_model_layer,
    write_omop_layer,
    write_study_layer,
)
from vitalstrata.sources.landing import LandingFolder
from vitalstrata.sources.warehouse import Layer, Warehouse
from vitalstrata.study.spec import CHILD_RISK_STUDY, DIRECT_RISK_STUDY, Study

logger = logging.getLogger(__name__)


class RefreshStoppedError(RuntimeError):
    """Raised when a refresh fails or stops early. Stages before ``stage`` are persisted; later ones did not run."""

    def __init__(self, stage: str, reason: object):
        super().__init__(f"refresh stopped at the {stage} stage: {reason}")
        self.stage = stage


@dataclass(frozen=True)
class _Stage:
    name: str
    layer: Layer
    tables: Sequence[str]
    reports: Sequence[str]
    build: Callable[[], Reports]

    def is_stored_by(self, run_id: str) -> bool:
        tables = map(self.layer.table, [*self.tables, *self.reports])
        return all(table.properties().get("run_id") == run_id for table in tables)


def refresh(
    bronze: BronzeSource,
    warehouse: Warehouse,
    study: Study = CHILD_RISK_STUDY,
    holdout: Holdout = Holdout(),
    concepts: DataFrame | None = None,
    start_at: str = "omop",
    stop_before: str | None = None,
) -> Reports:
    """Rebuild the ``omop``, ``curated`` and ``models`` stages, starting from ``start_at``, and return their reports.

    A refresh that failed, was killed or was stopped by ``stop_before`` is safe to rerun.
    If the warehouse has the same ``run_id``, stages already completed by that run are skipped.
    """
    omop, curated = warehouse.omop, warehouse.curated
    stages = [
        _Stage(
            "omop",
            omop,
            TABLE_NAMES,
            ["table_counts"],
            partial(write_omop_layer, bronze, omop, concepts),
        ),
        _Stage(
            "curated",
            curated,
            STUDY_TABLES,
            ["class_balance"],
            partial(write_study_layer, omop, curated, study),
        ),
        *_model_stages(warehouse, study, holdout),
    ]
    start_index = [stage.name for stage in stages].index(start_at)
    return _run_stages(stages[start_index:], warehouse.run_id, stop_before)


def refresh_direct(
    bronze: BronzeSource,
    warehouse: Warehouse,
    study: Study = DIRECT_RISK_STUDY,
    holdout: Holdout = Holdout(),
    loinc_system: str = LOINC_SYSTEM,
) -> Reports:
    """Like :func:`refresh`, but build features directly from Bronze, bypassing the OMOP layer."""
    build = partial(write_direct_layer, bronze, warehouse.curated, study, loinc_system)
    feature_stage = _Stage(
        "curated", warehouse.curated, ["features"], ["class_balance"], build
    )
    return _run_stages(
        [feature_stage, *_model_stages(warehouse, study, holdout)], warehouse.run_id
    )


def refresh_from_files(
    landing: LandingFolder,
    warehouse: Warehouse,
    study: Study = CHILD_RISK_STUDY,
    holdout: Holdout = Holdout(),
    concepts: DataFrame | None = None,
    first_batch: int | None = None,
) -> Reports:
    """Merge landed files into the raw layer, which may be empty, and then :func:`refresh` from it.

    A refresh reads each Bronze table several times, so the tables are compacted first.
    """
    try:
        merge_files(landing, warehouse.store, warehouse.raw, first_batch)
        run_concurrently(
            warehouse.spark, [warehouse.raw.table(name).compact for name in STUDY_TYPES]
        )
    except Exception as error:
        raise RefreshStoppedError("import", error) from error
    return refresh(warehouse.raw, warehouse, study, holdout, concepts)


def table_sizes(warehouse: Warehouse) -> DataFrame:
    """Return the row count of each data table that :func:`refresh` writes."""
    layer_tables = {
        "omop": TABLE_NAMES,
        "curated": STUDY_TABLES,
        "models": ["predictions"],
    }
    tables = {
        f"{layer}.{name}": getattr(warehouse, layer).read(name)
        for layer in layer_tables
        for name in layer_tables[layer]
    }
    name_parts = split("table", r"\.")
    return row_counts(tables, "table", "row_count").select(
        name_parts[0].alias("layer"), name_parts[1].alias("table_name"), "row_count"
    )


def _model_stages(warehouse: Warehouse, study: Study, holdout: Holdout) -> list[_Stage]:
    """Return a list containing the model training stage, or an empty list if the study has no outcomes."""
    tables = [
        *(model_table_name(spec.name) for spec in all_specs(study)),
        "predictions",
    ]
    build = partial(
        write_model_layer, warehouse.curated, warehouse.models, study, holdout
    )
    return (
        [_Stage("models", warehouse.models, tables, ["metrics", "attributions"], build)]
        if study.outcomes
        else []
    )


def _run_stages(
    stages: Sequence[_Stage], run_id: str | None, stop_before: str | None = None
) -> Reports:
    reports: Reports = {}
    resuming = run_id is not None
    for stage in stages:
        if stage.name == stop_before:
            raise RefreshStoppedError(stage.name, "asked to stop")
        resuming = resuming and stage.is_stored_by(run_id)
        logger.info(
            "%s the %s stage", "reusing" if resuming else "building", stage.name
        )
        try:
            reports |= (
                stage.layer.read_all(stage.reports) if resuming else stage.build()
            )
        except Exception as error:
            raise RefreshStoppedError(stage.name, error) from error
    return reports
