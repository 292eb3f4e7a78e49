"""Table writes: partition overwrites, versioned rewrites, upserts, appends, CSV export.

Tables are Parquet folders.  Those replaced by partition are catalog tables over
their folder, so partition values keep their types and, in a shared catalog, other
engines see every partition.  New rows first go to a staging folder; old ones are
removed when all tasks have succeeded, so a failed write changes nothing.
Tables that a job reads and replaces in the same run (taxonomy, ledgers,
upserted reports) are kept as versions: each run writes a complete new
``version=<stamp>`` folder and readers take the greatest committed version, so
the switch is atomic and a failed run leaves the previous version in place.
"""

from __future__ import annotations

import re
import time
import uuid
import zlib
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .operators.joins import null_safe_join
from .session import checkpoint_root

_VERSION = re.compile(r"/version=([^/]+)/_SUCCESS$")


def new_version() -> str:
    """A version name that sorts after every earlier one."""
    return f"{time.time_ns() // 1000:020d}-{uuid.uuid4().hex[:8]}"


@contextmanager
def _setting(spark: SparkSession, name: str, value: str):
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _columns(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)


def catalog_table(spark: SparkSession, path: str, schema: StructType | None = None, keys: list[str] | None = None) -> str | None:
    """Name of the catalog table over the folder ``path``, registered on first use.

    A table that doesn't exist yet is created with ``schema``, partitioned by ``keys``; without a schema the answer
    is None.  The name ends in a hash of the path, so folders never share a table.
    """
    path = path.rstrip("/")
    table = f"{re.sub(r'[^A-Za-z0-9_]', '_', path.rsplit('/', 1)[-1])}_{zlib.crc32(path.encode()):08x}"
    if spark.catalog.tableExists(table):
        return table
    known = table_exists(spark, path)
    if schema is None and not known:
        return None
    shape = "" if schema is None else f"({_columns(schema)})"
    parts = "" if schema is None else f"PARTITIONED BY ({', '.join(keys)})"
    # Keys such as 20240315 are text, not numbers.
    with _setting(spark, "spark.sql.sources.partitionColumnTypeInference.enabled", "false"):
        spark.sql(f"CREATE TABLE {table} {shape} USING parquet {parts} LOCATION '{path}'")
    if known and spark.conf.get("spark.sql.catalogImplementation") == "hive":
        spark.catalog.recoverPartitions(table)
    return table


def read_partitioned(spark: SparkSession, path: str) -> DataFrame | None:
    """A table written by partition, as it is now; None if it was never written."""
    table = catalog_table(spark, path)
    if table is None:
        return None
    spark.catalog.refreshTable(table)
    return spark.table(table)


def overwrite_dynamic(df: DataFrame, path: str, keys: list[str]) -> str:
    """Replace only the partitions present in ``df``."""
    return overwrite_partitions(df, path, keys, [])


def _literal(value) -> str:
    return "NULL" if value is None else "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def overwrite_partitions(df: DataFrame, path: str, keys: list[str], partitions: list[dict]) -> str:
    """Replace the partitions present in ``df``, and empty those of ``partitions`` for which it has no rows.

    When the write fails, all partitions keep their old rows.  Partitions are emptied last.
    """
    spark = df.sparkSession
    table = catalog_table(spark, path, df.select(*[c for c in df.columns if c not in keys], *keys).schema, keys)
    target = read_partitioned(spark, path)
    written = Observation()
    rows = df.select(*target.columns).observe(written, F.collect_set(F.struct(*keys)).alias("keys"))
    with _setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        rows.write.insertInto(table, overwrite=True)
    # Folders know no difference between '' and NULL.
    filled = {tuple(v or None for v in row) for row in written.get["keys"]}
    stale = {tuple(part[k] or None for k in keys) for part in partitions} - filled
    if stale:
        named = spark.createDataFrame(sorted(stale, key=str), ", ".join(f"{k} string" for k in keys))
        stale = null_safe_join(target.select(*keys).distinct(), F.broadcast(named), keys, "left_semi").collect()
    nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in target.schema if f.name not in keys)
    for values in stale:
        spec = ", ".join(f"{k} = {_literal(v)}" for k, v in zip(keys, values))
        spark.sql(f"INSERT OVERWRITE {table} PARTITION ({spec}) SELECT {nothing} WHERE false")
    return path


def write_buckets(df: DataFrame, path: str, column: str, buckets: int) -> str:
    """Store a table in buckets by ``column``, so that joins on it don't shuffle it again; returns its name.

    The catalog knows the number of buckets.  Where it forgets tables at the end of a session, ``bucketed_table``
    makes the table known again.
    """
    table = bucketed_table(df.sparkSession, path, df.schema, column, buckets)
    # One task writes each bucket, so each bucket is one sorted file.
    df.repartition(buckets, column).write.insertInto(table, overwrite=True)
    return table


def bucketed_table(spark: SparkSession, path: str, schema: StructType, column: str, buckets: int) -> str:
    """Name of the catalog table over a folder written by ``write_buckets`` with the same arguments."""
    table = f"buckets_{zlib.crc32(f'{path} {column} {buckets}'.encode()):08x}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({_columns(schema)}) USING parquet CLUSTERED BY ({column}) "
              f"SORTED BY ({column}) INTO {buckets} BUCKETS LOCATION '{path}/{buckets}'")
    return table


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to ``path``."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a folder in whatever storage it lies."""
    file = spark._jvm.org.apache.hadoop.fs.Path(path)
    return file.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(file).isDirectory()


def versions(spark: SparkSession, root: str) -> list[str]:
    """Committed versions of a versioned table, oldest first ([] when none)."""
    markers = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/version=*/_SUCCESS")
    found = markers.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(markers) or []
    return sorted(_VERSION.search(str(f.getPath())).group(1) for f in found)


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    """The greatest version of a versioned table, without the version column."""
    found = versions(spark, root)
    if not found:
        return None
    return spark.read.parquet(f"{root}/version={found[-1]}")


def rewrite_table(df: DataFrame, root: str, target_file_bytes: int = 256_000_000) -> str:
    """Write ``df`` as the new version of a table that the same job may read.

    The rebalance hint lets adaptive execution size output files towards
    ``target_file_bytes`` instead of one file per shuffle partition.
    """
    path = f"{root}/version={new_version()}"
    with _setting(df.sparkSession, "spark.sql.adaptive.advisoryPartitionSizeInBytes", str(target_file_bytes)):
        df.hint("rebalance").write.mode("errorifexists").parquet(path)
    return path


def _merged(current: DataFrame, updates: DataFrame, keys: list[str], update_columns: list[str] | None) -> DataFrame:
    if update_columns is None:
        return null_safe_join(current, updates.select(*keys), keys, "left_anti").unionByName(updates.select(*current.columns))
    u = updates.select(*keys, *[F.col(c).alias("_u_" + c) for c in update_columns]).withColumn("_m", F.lit(True))
    j = current.join(u, [current[k].eqNullSafe(u[k]) for k in keys], "full")
    cols = []
    for c in current.columns:
        if c in keys:
            cols.append(F.coalesce(current[c], u[c]).alias(c))
        elif c in update_columns:
            cols.append(F.when(F.col("_m"), F.col("_u_" + c)).otherwise(current[c]).alias(c))
        else:
            cols.append(current[c])
    return j.select(*cols)


def upsert_table(spark: SparkSession, updates: DataFrame, root: str, keys: list[str],
                 update_columns: list[str] | None = None) -> str:
    """Keyed merge into a versioned table; the result is written as a new version.

    Without ``update_columns`` a matched row is replaced whole; with them only
    those columns change.  Unmatched updates are inserted.
    """
    current = read_latest(spark, root)
    return rewrite_table(updates if current is None else _merged(current, updates, keys, update_columns), root)


def upsert_partitions(spark: SparkSession, updates: DataFrame, path: str, keys: list[str], partition_by: str,
                      update_columns: list[str] | None = None) -> str:
    """``upsert_table`` for a table partitioned by one of its keys, a text column.

    Only partitions that ``updates`` has rows for are read and written again.
    """
    current = read_partitioned(spark, path)
    if current is not None:
        touched = [r[0] for r in updates.select(partition_by).distinct().collect()]
        inside = F.coalesce(F.col(partition_by).isin([t for t in touched if t is not None]), F.lit(None in touched))
        checkpoint_root(spark)
        # Set aside first: the overwrite replaces the files that the merge reads.
        updates = _merged(current.where(inside), updates, keys, update_columns).checkpoint()
    return overwrite_dynamic(updates, path, [partition_by])


def append_day(df: DataFrame, root: str, day: str) -> str:
    """Append rows under ``day=<day>``; an empty input is an error and a re-run
    appends the rows again."""
    if df.limit(1).count() == 0:
        raise ValueError(f"no rows to append for day {day}")
    df.drop("day").write.mode("append").parquet(f"{root}/day={day}")
    return root


def export_csv(df: DataFrame, path: str, order_by: list) -> str:
    """One headed CSV in the given order.

    Meant for reports of bounded size (one row per partition and tag): the
    sorted rows are gathered into one output file.
    """
    df.repartition(1).sortWithinPartitions(*order_by).write.mode("errorifexists").option("header", True).csv(path)
    return path
