"""Helpers for starting streaming queries with shared trigger, checkpoint and state store settings."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from vitalstrata.sources.scratch import staged
from vitalstrata.sources.tables import Table

# Per-person state is never evicted, so it must be stored on disk rather than on the executor heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamSchedule:
    """The checkpoint location and trigger of a streaming query.

    With an ``interval`` such as ``"1 minute"``, the query runs until stopped. Without one, it processes the
    available data and terminates, and the next run resumes from ``checkpoint``.
    """

    checkpoint: str
    interval: str | None = None

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start the query."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def start_upserts(
        self,
        aggregated_df: DataFrame,
        table: Table,
        key: Sequence[str],
        state_on_disk: bool = True,
        finish: Callable[[DataFrame], DataFrame] | None = None,
    ) -> StreamingQuery:
        """Start a query that upserts the changed groups of a streaming aggregation into ``table``.

        ``finish`` optionally transforms each micro-batch before the upsert. Its input is staged to files so Spark
        knows the size and can broadcast small batches. Replaying a micro-batch after a restart is idempotent.
        The number of state partitions is fixed by ``spark.sql.shuffle.partitions`` on the first run.
        """

        def upsert_batch(batch_df: DataFrame, _: int) -> None:
            if finish:
                with staged(batch_df) as staged_df:
                    table.upsert(finish(staged_df), key)
            else:
                table.upsert(batch_df, key)

        with _session_defaults(
            aggregated_df.sparkSession, _ROCKSDB_STATE_SETTINGS if state_on_disk else {}
        ):
            return self.start(
                aggregated_df.writeStream.outputMode("update").foreachBatch(
                    upsert_batch
                )
            )


@contextmanager
def _session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` not already set in the session. A query copies them at startup."""
    added = {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }
    for name, value in added.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in added:
            spark.conf.unset(name)
