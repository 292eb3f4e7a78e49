"""Access to the named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from .. import profiles as P
from ..sinks import catalog_table, read_partitioned, table_exists

LANDED_KEYS = [*P.K, "file"]


class Tables:
    """Reads ``<folder>/<name>.parquet`` lazily; Catalyst prunes columns and
    pushes filters into each scan.

    With ``landed``, raw feeds and their tag dictionaries come from the tables that the landing
    job keeps below that folder, as far as it has written them.
    """

    def __init__(self, spark: SparkSession, folder: str, landed: str | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.landed = landed and landed.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __call__(self, name: str) -> DataFrame:
        path = f"{self.landed}/{name}"
        if self.landed and name in P.LANDED_COLUMNS and table_exists(self.spark, path):
            schema = StructType()
            for column in P.LANDED_COLUMNS[name] + LANDED_KEYS:
                schema.add(column, StringType())
            catalog_table(self.spark, path, schema, LANDED_KEYS)
            return read_partitioned(self.spark, path)
        return self.spark.read.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self(name)
