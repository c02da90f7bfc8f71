"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from vitalstrata.sources.files import Folder

# Records are mostly IDs and JSON, which Zstandard compresses much better than Spark's default codec. Small row groups
# keep the resulting files splittable across many tasks.
PARQUET_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.row.count.limit": "100000",
}

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, which must be accessible to all executors and survive executor loss.

    Only local sessions may leave it unset, in which case a temporary folder is used.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="vitalstrata-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared folder that is deleted when the application exits."""
    return Folder(spark, get_shared_folder(spark)).create_temporary("vitalstrata")


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to truncate its lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialized(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame as Parquet so downstream plans get column pruning and size statistics."""
    return _materialize_to_parquet(rows, create_scratch_folder(rows.sparkSession))


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialized`, but delete the files on context exit so they don't accumulate in streaming jobs."""
    with Folder(rows.sparkSession, get_shared_folder(rows.sparkSession)).temporary(
        "vitalstrata"
    ) as folder:
        yield _materialize_to_parquet(rows, folder)


def _materialize_to_parquet(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.options(**PARQUET_WRITE_OPTIONS).parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")
