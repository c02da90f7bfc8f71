"""Queries that backfill the streaming jobs from an extract. Each takes a session and the extract's folder.

The whole extract is replayed in two deliveries. The stream terminates after the first and
restarts from its checkpoint for the second. Each query returns the resulting table.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from vitalstrata.fhir.resources import RESOURCE_KEY, VERSION_ORDER
from vitalstrata.models.preparation import binary_specs
from vitalstrata.models.registry import ModelRegistry
from vitalstrata.omop.tables import build_person
from vitalstrata.operators.frames import move_column_first
from vitalstrata.sources.extract import Extract
from vitalstrata.sources.landing import LandingFolder
from vitalstrata.sources.scratch import create_scratch_folder
from vitalstrata.sources.warehouse import Warehouse
from vitalstrata.streaming.observations import (
    ObservationInbox,
    start_measurement_stream,
    start_monthly_profile_stream,
    start_pivot_stream,
    start_risk_score_stream,
)
from vitalstrata.streaming.resources import ResourceLog, start_resource_store_stream
from vitalstrata.streaming.runner import StreamSchedule
from vitalstrata.study.queries import study_features
from vitalstrata.study.spec import CHILD_RISK_STUDY as STUDY

StartStream = Callable[[DataFrame, StreamSchedule], StreamingQuery]

_STREAMED_COLUMNS = ("id", "subject", "code", "effective", "value", "last_updated")


def stream_resource_log(spark: SparkSession, folder: str) -> DataFrame:
    """Append landing files to a resource log, and return every logged version."""
    log = ResourceLog(spark, create_scratch_folder(spark))
    _replay_lines(spark, folder, log.follow)
    return log.versions().select(*RESOURCE_KEY, *VERSION_ORDER)


def stream_omop_measurement(spark: SparkSession, folder: str) -> DataFrame:
    """Populate the OMOP measurement table from a stream of observations."""
    table = Warehouse.temporary(spark).omop.table("measurement")
    _replay_observations(
        spark,
        folder,
        lambda df, schedule: start_measurement_stream(df, table, schedule),
    )
    return move_column_first(table.read(), "source_id")


def stream_measurement_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Update each person's label sources and means as observations arrive."""
    table = Warehouse.temporary(spark).curated.table("live_pivot")
    _replay_observations(
        spark,
        folder,
        lambda df, schedule: start_pivot_stream(df, table, STUDY, schedule),
    )
    return table.read()


def stream_monthly_code_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Track the monthly count and mean of the key LOINC codes to detect feed outages or data drift."""
    table = Warehouse.temporary(spark).omop.table("monthly_code_profile")
    _replay_observations(
        spark,
        folder,
        lambda df, schedule: start_monthly_profile_stream(df, table, schedule),
    )
    return table.read()


def stream_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train and register the two risk models, then update each child's risk scores as results arrive."""
    warehouse = Warehouse.temporary(spark)
    registry = ModelRegistry(warehouse.models)
    registry.train(
        warehouse.curated.write("features", study_features(spark, folder)),
        binary_specs(STUDY),
        STUDY,
    )

    person_df = build_person(Extract(spark, folder).read("Patient"))
    models = registry.risk_models(STUDY)
    table = warehouse.models.table("live_scores")
    _replay_observations(
        spark,
        folder,
        lambda df, schedule: start_risk_score_stream(
            df, person_df, models, table, STUDY, schedule
        ),
    )
    return table.read()


def _replay_lines(spark: SparkSession, folder: str, start_stream: StartStream) -> None:
    """Replay archived lines with later batches first, so resource versions arrive out of order."""
    landing = LandingFolder(spark, create_scratch_folder(spark))
    _replay(
        Extract(spark, folder).archive(), col("batch_no") > 3, landing, start_stream
    )


def _replay_observations(
    spark: SparkSession, folder: str, start_stream: StartStream
) -> None:
    """Replay observations by ingestion time, which can be long after their event time."""
    inbox = ObservationInbox(spark, create_scratch_folder(spark))
    observations = Extract(spark, folder).read("Observation").select(*_STREAMED_COLUMNS)
    _replay(observations, col("last_updated") < "2024-01-01", inbox, start_stream)


def _replay(
    df: DataFrame,
    in_first_delivery: Column,
    source: LandingFolder | ObservationInbox,
    start_stream: StartStream,
) -> None:
    schedule = StreamSchedule(create_scratch_folder(df.sparkSession))
    for delivery_filter in (
        in_first_delivery,
        ~in_first_delivery | in_first_delivery.isNull(),
    ):
        source.deliver(df.filter(delivery_filter))
        start_stream(source.stream(), schedule).awaitTermination()
