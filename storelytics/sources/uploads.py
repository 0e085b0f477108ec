"""Raw inputs as they arrive: uploaded catalog CSV files and JSON Lines logs.

Catalog files are headerless Latin-1 text. Spark's text source keeps each
line's raw bytes, so decoding them as ISO-8859-1 is exact. Lines are numbered
per file from 0 in file order -- blank lines included -- from the split
offset and the row's place in its split, using dense positions instead of a
per-file window, so one huge file is numbered by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelytics import schema
from storelytics.functions.sequences import with_position


def read_catalog_files(spark: SparkSession, path: str, uploaded_by: str | None = None) -> DataFrame:
    """One row per physical line of the CSV files below ``path``:
    ``file, line_no, line, uploaded_at, uploaded_by`` (the file's
    modification time stands for the upload time)."""
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("uploaded_at"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        F.regexp_replace(F.decode(F.col("value").cast("binary"), "ISO-8859-1"), "\r$", "").alias("line"),
    )
    positioned = with_position(raw, ["file"], ["_block", "_row"], "_p")
    firsts = positioned.groupBy("file").agg(F.min("_p").alias("_p0"))
    return positioned.join(firsts, "file").select(
        "file",
        (F.col("_p") - F.col("_p0")).alias("line_no"),
        "line",
        "uploaded_at",
        F.lit(uploaded_by).cast("string").alias("uploaded_by"),
    )


# Request times in JSON Lines: ISO local time with up to six fraction digits.
JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"


def read_json_requests(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A request log kept as JSON Lines, typed with the log's declared schema.

    Fields are read as written; a field of the wrong JSON type becomes null
    rather than failing the read.
    """
    return (
        spark.read.schema(schema.TABLES[name])
        .option("mode", "PERMISSIVE")
        .option("timestampNTZFormat", JSON_TIME_FORMAT)
        .json(path)
    )


def read_json_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A request log as a stream of JSON Lines files arriving in the folder ``path``."""
    reader = spark.readStream.schema(schema.TABLES[name]).option("timestampNTZFormat", JSON_TIME_FORMAT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.json(path)


def read_store_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    name: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    partitions: int = 8,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read one store table over JDBC, split into ``partitions`` range scans
    on ``partition_column`` when bounds are given, cast to the declared schema."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None and lower_bound is not None and upper_bound is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(partitions))
        )
    df = reader.load()
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.TABLES[name].fields])
