"""A directory of Parquet tables, each stored as `<name>.parquet` and loaded by name."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import TimestampNTZType

from whalewatch.concurrency import map_concurrently
from whalewatch.functions.times import local_time_to_utc
from whalewatch.operators.relational import columns_of_type
from whalewatch.sources.schemas import SCHEMAS, as_ddl
from whalewatch.sources.tables import write_table
from whalewatch.storage import list_entry_names, exists

_SUFFIX = ".parquet"


class Catalog(Mapping[str, DataFrame]):
    """Mapping from table name to DataFrame, backed by a directory on any Hadoop file system.

    Tables listed in `schemas` are read with the declared schema, which avoids a schema inference
    job. Other tables use their stored schema so that schema-driven jobs pick up new columns, and
    their timezone-naive timestamps are interpreted as UTC.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schemas: Mapping[str, Mapping[str, str]] | None = None,
    ) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._schemas = schemas or {}
        self._opened: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}{_SUFFIX}"

    def open(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Load the named tables, running file listing and schema inference concurrently."""
        names = list(names)
        return dict(zip(names, map_concurrently(self.spark, self.__getitem__, names)))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            if name not in self:
                raise KeyError(f"no table at {self.path(name)}")
            self._opened[name] = self._read(name)
        return self._opened[name]

    def __contains__(self, name: object) -> bool:
        return exists(self.spark, self.path(str(name)))

    def __iter__(self) -> Iterator[str]:
        names = list_entry_names(self.spark, self.folder)
        return (name.removesuffix(_SUFFIX) for name in names if name.endswith(_SUFFIX))

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write `df` under `name`, overwriting any existing table, and return the stored table."""
        self._opened[name] = write_table(df, self.path(name))
        return self._opened[name]

    def _read(self, name: str) -> DataFrame:
        if name in self._schemas:
            return self.spark.read.schema(as_ddl(self._schemas[name])).parquet(
                self.path(name)
            )
        df = self.spark.read.parquet(self.path(name))
        ntz_cols = columns_of_type(df, TimestampNTZType)
        return (
            df.withColumns({name: local_time_to_utc(name) for name in ntz_cols})
            if ntz_cols
            else df
        )


def open_standard_catalog(spark: SparkSession, folder: str) -> Catalog:
    """Return the catalog at `folder`, using the declared schemas for the standard tables."""
    return Catalog(spark, folder, SCHEMAS)


def read_standard_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a single table from the catalog returned by `open_standard_catalog`."""
    return open_standard_catalog(spark, folder)[name]
