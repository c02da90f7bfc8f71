"""Streaming ingestion of NDJSON lines from the landing folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from vitalstrata.fhir.resources import accepted_versions, scan_lines
from vitalstrata.fhir.store import ResourceStore, type_folder
from vitalstrata.streaming.runner import StreamSchedule

_QUARANTINE = "quarantine"
_LOG_SCHEMA = (
    "file_name string, batch_no bigint, landed_at timestamp_ntz, line_text string, file_part string, "
    "resource_type string, resource_id string, error string, type_folder string"
)


@dataclass(frozen=True)
class ResourceLog:
    """An append-only log of all ingested lines, with one partition per resource type and one for rejected lines.

    Spark's file sink commits each micro-batch atomically, so the log and quarantine are written exactly once,
    with a single parse and no shuffle.
    """

    spark: SparkSession
    path: str

    def follow(self, lines: DataFrame, schedule: StreamSchedule) -> StreamingQuery:
        """Start a stream that appends ``lines`` to the log."""
        partition = when(
            col("error").isNull(), type_folder(col("resource_type"))
        ).otherwise(_QUARANTINE)
        writer = (
            scan_lines(lines)
            .withColumn("type_folder", partition)
            .writeStream.partitionBy("type_folder")
        )
        return schedule.start(writer.format("parquet").option("path", self.path))

    def versions(self) -> DataFrame:
        """Return all logged versions of all resources."""
        return accepted_versions(self._read().filter(col("type_folder") != _QUARANTINE))

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their source file and rejection reason."""
        rejected_df = self._read().filter(col("type_folder") == _QUARANTINE)
        return rejected_df.select("batch_no", "file_name", "line_text", "error")

    def _read(self) -> DataFrame:
        return self.spark.read.schema(_LOG_SCHEMA).parquet(self.path)


def start_resource_store_stream(
    lines: DataFrame, store: ResourceStore, schedule: StreamSchedule
) -> StreamingQuery:
    """Start a stream that imports NDJSON lines into a resource store.

    The store resolves version conflicts, so the stream is stateless and accepts arbitrarily late data.
    """
    writer = lines.writeStream.foreachBatch(
        lambda batch, _: store.import_scanned(scan_lines(batch), whole_files=False)
    )
    return schedule.start(writer)
