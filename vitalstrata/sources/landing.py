"""The landing folder, where NDJSON files arrive in numbered batches."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    row_number,
    timestamp_add,
    unix_seconds,
    url_decode,
    url_encode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from vitalstrata.functions.numbers import bigint_literal
from vitalstrata.operators.frames import literal_table
from vitalstrata.operators.sizing import estimate_sort_partitions
from vitalstrata.sources.files import Folder

LINES_SCHEMA = (
    "file_name string, batch_no bigint, landed_at timestamp_ntz, line_text string"
)

# Gzip is not splittable, so large files are written as multiple part files.
TEXT_WRITE_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": "250000",
}

_BYTE_ORDER_MARK = "\ufeff"


def create_empty_lines(spark: SparkSession) -> DataFrame:
    """Return an empty DataFrame with the landing folder schema."""
    return literal_table(spark, [], f"{LINES_SCHEMA}, file_part string")


@dataclass(frozen=True)
class LandingFolder:
    """A folder of plain or compressed NDJSON files in one of two layouts::

        batch_no=7/Observation.000.ndjson
        batch_no=7/file_name=Observation.000.ndjson/part-00000.txt.gz

    The second lets multiple tasks write one large file in parallel. An unpartitioned folder is read as one
    batch and requires an explicit ``batch_no``. Output columns are ``file_name``, ``batch_no``, ``landed_at``,
    ``line_text`` and ``file_part`` (the physical source file).
    """

    spark: SparkSession
    path: str
    batch_no: int | None = None

    def lines(self, first_batch: int | None = None) -> DataFrame:
        """Read the landed lines, optionally starting from ``first_batch``."""
        folder = Folder(self.spark, self.path)
        if not folder.exists():
            raise ValueError(f"there is no landing folder {self.path}")
        if not folder.has_data():
            return create_empty_lines(self.spark)
        if self.batch_no is None and not folder.last_name("batch_no=*"):
            raise ValueError(
                f"{self.path} has no batch_no=N folders; give a batch number to read it as one batch"
            )
        lines = self._load(self.spark.read)
        return (
            lines
            if first_batch is None
            else lines.filter(col("batch_no") >= first_batch)
        )

    def first_batch(self) -> int | None:
        """Return the lowest batch number that contains data."""
        return self.lines().agg(F.min("batch_no")).first()[0]

    def stream(self, options: Mapping[str, str] | None = None) -> DataFrame:
        """Read the lines as a stream, processing each file once. ``options`` are passed to Spark's file source."""
        return self._load(self.spark.readStream.options(**(options or {})))

    def deliver(self, lines: DataFrame) -> None:
        """Append rows of ``batch_no``, ``file_name`` and ``line_text`` to the folder as compressed files.

        Range partitions sized for in-memory sorting keep small files together and split large files across tasks.
        """
        df = lines.select(
            "batch_no", url_encode("file_name").alias("file_name"), "line_text"
        )
        file_key = ["batch_no", "file_name"]
        has_bom = col("line_text").startswith(_BYTE_ORDER_MARK)
        # Readers strip a byte-order mark (BOM) at the start of a file. To preserve lines that begin with one,
        # write them to a separate part file that starts with an extra BOM.
        bom = when(
            row_number().over(Window.partitionBy(*file_key).orderBy("line_text")) == 1,
            _BYTE_ORDER_MARK,
        )
        bom_df = df.filter(has_bom).withColumn(
            "line_text", concat_ws("", bom, "line_text")
        )
        no_bom_df = df.filter(~has_bom)
        num_partitions = estimate_sort_partitions(df)
        if num_partitions > 1:
            partitioned_df = no_bom_df.repartitionByRange(
                num_partitions, *file_key, F.hash("line_text")
            )
        else:
            # Rebalance instead, as the union could put a single range partition in the same task as the BOM lines.
            partitioned_df = no_bom_df.hint("rebalance", *file_key)
        partitioned_df.union(bom_df).write.mode("append").options(
            **TEXT_WRITE_OPTIONS
        ).partitionBy(*file_key).text(self.path)

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        is_multipart = (
            Folder(self.spark, self.path).last_name("batch_no=*/file_name=*")
            is not None
        )
        schema = "line_text string"
        file_part = col("_metadata.file_name")
        if self.batch_no is None:
            schema += ", batch_no bigint"
        if is_multipart:
            schema += ", file_name string"
        batch_no = (
            col("batch_no") if self.batch_no is None else bigint_literal(self.batch_no)
        )
        file_name = (
            coalesce(url_decode("file_name"), lit("")) if is_multipart else file_part
        )
        epoch = lit("1970-01-01").cast("timestamp_ntz")
        landed_at = timestamp_add(
            "SECOND", unix_seconds("_metadata.file_modification_time"), epoch
        )
        return (
            reader.schema(schema)
            .text(self.path)
            .select(
                file_name.alias("file_name"),
                batch_no.alias("batch_no"),
                landed_at.alias("landed_at"),
                "line_text",
                file_part.alias("file_part"),
            )
        )
