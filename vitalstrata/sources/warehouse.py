"""Warehouse layers: named groups of tables under one root folder."""

import re
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from vitalstrata.concurrency import run_concurrently
from vitalstrata.functions.quoting import sql_name, sql_text
from vitalstrata.sources.files import Folder, sanitize_folder_name
from vitalstrata.sources.scratch import create_scratch_folder
from vitalstrata.sources.tables import Table

_PUBLISHED = ".published"


class Layer:
    """A group of tables accessed by name. The layer's folder is created on the first write."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        commit_properties: Mapping | None = None,
    ):
        self.spark = spark
        self.name = name
        self.path = f"{root.rstrip('/')}/{sanitize_folder_name(name)}"
        self._stamp = commit_properties or {}

    def table(self, name: str, file_format: str = "parquet") -> Table:
        """Return a handle to a table, which need not exist yet."""
        path = f"{self.path}/{sanitize_folder_name(name)}"
        commit_properties = {**self._stamp, "name": name}
        return Table(
            self.spark,
            path,
            commit_properties,
            file_format,
            after_write=partial(self._point_view, name),
        )

    def table_names(self) -> list[str]:
        """List the committed tables. Folder names may be truncated, so full names come from the table properties."""
        folders = Folder(self.spark, self.path).names()
        tables = {
            folder: Table(self.spark, f"{self.path}/{folder}") for folder in folders
        }
        return [
            table.properties().get("name", unquote(folder))
            for folder, table in tables.items()
            if table.exists()
        ]

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table."""
        return self.table(name).read()

    def read_all(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Read the current versions of the given tables, keyed by name."""
        return {name: self.read(name) for name in names}

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table and read it back from storage."""
        table = self.table(name)
        table.replace(rows)
        return table.read()

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite independent tables concurrently and read them back from storage."""
        stored_dfs = run_concurrently(
            self.spark, [partial(self.write, name, df) for name, df in tables.items()]
        )
        return dict(zip(tables, stored_dfs, strict=True))

    def create_temp_views(self) -> None:
        """Register a snapshot of each table as a temporary view named ``<layer>_<table>``."""
        for name in self.table_names():
            self.read(name).createOrReplaceTempView(sql_name(f"{self.name}_{name}"))

    def publish(self) -> None:
        """Publish the tables as catalog views named ``<layer>.<table>``, refreshed after every write.

        The database is created if it does not exist. The catalog only accepts names made of letters,
        digits and underscores, so tables with other names are skipped.
        """
        folder = Folder(self.spark, self.path)
        location = sql_text(f"{self.path}/.catalog")
        if not folder.exists(_PUBLISHED):
            folder.publish(_PUBLISHED, b"")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {sql_name(self.name)} LOCATION {location}"
        )
        run_concurrently(
            self.spark, [partial(self._point_view, name) for name in self.table_names()]
        )

    def _point_view(self, name: str) -> None:
        """Refresh a published table's view. Without a metastore, the database may be missing in a new application."""
        is_published = Folder(self.spark, self.path).exists(
            _PUBLISHED
        ) and re.fullmatch(r"\w+", name, re.ASCII)
        if is_published and self.spark.catalog.databaseExists(
            database := sql_name(self.name)
        ):
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {database}.{sql_name(name)} AS {self.table(name).query()}"
            )


@dataclass(frozen=True)
class LayerNames:
    """Storage names of the layers. Each additional study needs its own ``curated`` and ``models``."""

    store: str = "store"
    raw: str = "raw"
    omop: str = "omop"
    curated: str = "curated"
    models: str = "models"


@dataclass(frozen=True)
class Warehouse:
    """The storage layout of the layers. Writes record ``run_id``, if set, in the table properties."""

    spark: SparkSession
    root: str
    names: LayerNames = field(default_factory=LayerNames)
    run_id: str | None = None

    def __post_init__(self):
        settings = {"root": self.root, **asdict(self.names)}
        missing = [
            name for name, value in settings.items() if not (value or "").strip()
        ]
        if missing:
            raise ValueError(f"missing warehouse settings: {', '.join(missing)}")

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in shared scratch storage for the lifetime of the application."""
        return cls(spark, create_scratch_folder(spark))

    @property
    def store(self) -> Layer:
        """Current FHIR resources as JSON, with the quarantine and the import counters."""
        return self.layer(self.names.store)

    @property
    def raw(self) -> Layer:
        """Bronze: one nested table per resource type."""
        return self.layer(self.names.raw)

    @property
    def omop(self) -> Layer:
        """Silver: the OMOP tables."""
        return self.layer(self.names.omop)

    @property
    def curated(self) -> Layer:
        """Gold: one study's pivot, cohort and features."""
        return self.layer(self.names.curated)

    @property
    def models(self) -> Layer:
        """One study's models, metrics, feature attributions and predictions."""
        return self.layer(self.names.models)

    def layer(self, name: str) -> Layer:
        """Return the layer with the given storage name."""
        return Layer(self.spark, self.root, name, {"run_id": self.run_id})

    def layers(self) -> list[Layer]:
        """Return all five layers in pipeline order."""
        return [self.layer(name) for name in asdict(self.names).values()]
