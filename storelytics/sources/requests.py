"""Reading the raw request logs.

A log may deliver a request twice; copies repeat the whole row under the same
``request_id``. Every job judges a request once, so logs are reduced to one
row per ``request_id`` first. ``dropDuplicates`` runs as a hash aggregate with
a map-side partial step, so a request id repeated many times never gathers its
copies in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelytics import schema
from storelytics.sources.store import read_table, table_path


def read_log(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a request log with its declared schema."""
    return read_table(spark, root, name)


def distinct_requests(log: DataFrame, key: str = "request_id") -> DataFrame:
    """One row per request id."""
    return log.dropDuplicates([key])


def _is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_path(spark: SparkSession, source: str, name: str) -> str:
    """Where the stream of table ``name`` is read from.

    ``source`` may be the folder of arriving files itself (named ``<name>``),
    a folder holding such a ``<name>/`` folder, or a snapshot root with the
    single file ``<name>.parquet``, read through a one-file glob since a
    stream source must name a folder or a pattern.
    """
    base = source.rstrip("/")
    if base.endswith(f"/{name}") or base == name:
        return source
    if _is_folder(spark, f"{base}/{name}"):
        return f"{base}/{name}"
    return table_path(source, name)[: -len("t")] + "[t]"


def read_log_stream(spark: SparkSession, source: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a stream of Parquet files with its declared schema."""
    path = stream_path(spark, source, name)
    reader = spark.readStream.schema(schema.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
