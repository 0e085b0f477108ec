"""Helpers shared by the streaming jobs.

Streams run with ``availableNow`` triggers: they process everything present,
in as many micro-batches as the source limits allow, and stop; started again
on the same checkpoint they resume where they left off. Jobs that keep a
table current write one complete version per micro-batch below a folder,
``v=<batch id>/a=<attempt>``, with a marker written last. A retried batch
writes a fresh attempt beside the unfinished one instead of overwriting it;
every complete attempt of a batch holds the same rows, so readers take any.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from storelytics.session import materialize
from storelytics.sources.requests import distinct_requests

MARKER = "_VERSION_COMPLETE"


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Run a stream over everything available now, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _complete_attempt(spark: SparkSession, version: str) -> str | None:
    fs, p = _fs(spark, version)
    if not fs.exists(p):
        return None
    for status in fs.listStatus(p):
        if status.getPath().getName().startswith("a=") and fs.exists(status.getPath().suffix(f"/{MARKER}")):
            return status.getPath().toString()
    return None


def completed_versions(spark: SparkSession, folder: str) -> list[int]:
    """Batch ids of the complete versions below ``folder``, ascending."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("v=") and _complete_attempt(spark, status.getPath().toString()):
            out.append(int(name[2:]))
    return sorted(out)


def read_sink(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """What a stream wrote to ``path`` so far; no rows if nothing has arrived yet."""
    fs, p = _fs(spark, path)
    return spark.read.schema(schema).parquet(path) if fs.exists(p) else spark.createDataFrame([], schema)


def version_path(folder: str, batch_id: int) -> str:
    return f"{folder.rstrip('/')}/v={batch_id}"


def write_version(df: DataFrame, folder: str, batch_id: int) -> str:
    """Write ``df`` as a new attempt of version ``batch_id``, marker last."""
    path = f"{version_path(folder, batch_id)}/a={uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(f"{path}/data")
    df.sparkSession.createDataFrame([(batch_id,)], "batch long").coalesce(1).write.mode("errorifexists").json(
        f"{path}/{MARKER}"
    )
    return path


def read_version(spark: SparkSession, folder: str, batch_id: int) -> DataFrame:
    attempt = _complete_attempt(spark, version_path(folder, batch_id))
    if attempt is None:
        raise FileNotFoundError(f"version {batch_id} below {folder} is not complete")
    return spark.read.parquet(f"{attempt}/data")


def latest_before(spark: SparkSession, folder: str, batch_id: int) -> int | None:
    """The newest complete version older than ``batch_id``."""
    older = [v for v in completed_versions(spark, folder) if v < batch_id]
    return older[-1] if older else None


def read_latest(spark: SparkSession, folder: str) -> DataFrame:
    versions = completed_versions(spark, folder)
    if not versions:
        raise FileNotFoundError(f"no complete version below {folder}")
    return read_version(spark, folder, versions[-1])


def read_all_versions(spark: SparkSession, folder: str, part: str = "data") -> DataFrame | None:
    """Union of one complete attempt of every version below ``folder``."""
    paths = []
    for batch_id in completed_versions(spark, folder):
        attempt = _complete_attempt(spark, version_path(folder, batch_id))
        paths.append(f"{attempt}/{part}")
    return spark.read.parquet(*paths) if paths else None


def new_requests(spark: SparkSession, batch: DataFrame, folder: str, batch_id: int) -> DataFrame:
    """One row per request id of a micro-batch that has no verdict in an older version below ``folder``."""
    judged = read_all_versions_before(spark, folder, batch_id, "verdicts")
    requests = distinct_requests(batch)
    return materialize(requests if judged is None else requests.join(judged.select("request_id"), "request_id", "left_anti"))


def write_version_parts(parts: dict[str, DataFrame], folder: str, batch_id: int) -> str:
    """Write several tables as one attempt of version ``batch_id``, marker last."""
    path = f"{version_path(folder, batch_id)}/a={uuid.uuid4().hex}"
    spark = None
    for name, df in parts.items():
        df.write.mode("errorifexists").parquet(f"{path}/{name}")
        spark = df.sparkSession
    spark.createDataFrame([(batch_id,)], "batch long").coalesce(1).write.mode("errorifexists").json(
        f"{path}/{MARKER}"
    )
    return path


def read_version_part(spark: SparkSession, folder: str, batch_id: int, part: str) -> DataFrame:
    attempt = _complete_attempt(spark, version_path(folder, batch_id))
    if attempt is None:
        raise FileNotFoundError(f"version {batch_id} below {folder} is not complete")
    return spark.read.parquet(f"{attempt}/{part}")


def read_all_versions_before(spark: SparkSession, folder: str, batch_id: int, part: str) -> DataFrame | None:
    """Union of ``part`` of every complete version older than ``batch_id``."""
    paths = []
    for b in completed_versions(spark, folder):
        if b < batch_id:
            paths.append(f"{_complete_attempt(spark, version_path(folder, b))}/{part}")
    return spark.read.parquet(*paths) if paths else None
