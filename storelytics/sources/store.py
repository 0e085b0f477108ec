"""Reading and writing the store snapshot.

Tables live as ``<root>/<table>.parquet``. Reads use the declared schemas so
Catalyst can prune columns and push filters into the Parquet scan. Writes go
to a new folder with a completion marker written last, so a reader never sees
half a snapshot and nothing being read is overwritten.
"""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelytics import schema


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of ``root`` with its declared schema."""
    return spark.read.schema(schema.TABLES[name]).parquet(table_path(root, name))


@dataclass(frozen=True)
class Store:
    """The store snapshot as lazy DataFrames."""

    categories: DataFrame
    products: DataFrame
    product_categories: DataFrame
    store_orders: DataFrame
    order_lines: DataFrame
    escrows: DataFrame
    users: DataFrame

    def with_tables(self, **tables: DataFrame) -> "Store":
        return replace(self, **tables)

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}


def read_store(spark: SparkSession, root: str) -> Store:
    """Declare scans of every snapshot table below ``root``."""
    return Store(**{name: read_table(spark, root, name) for name in schema.SNAPSHOT_TABLES})


MARKER = "_SNAPSHOT_COMPLETE"


def write_tables(tables: dict[str, DataFrame], target: str) -> str:
    """Write ``tables`` as ``<target>/<name>.parquet``, then the marker.

    ``target`` must be a new folder. The marker is written last, so a folder
    without it is an unfinished snapshot.
    """
    spark = None
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(table_path(target, name))
        spark = df.sparkSession
    if spark is not None:
        spark.createDataFrame([(len(tables),)], "tables int").coalesce(1).write.mode(
            "errorifexists"
        ).json(f"{target.rstrip('/')}/{MARKER}")
    return target


def write_store(store: Store, target: str) -> str:
    """Persist a whole snapshot to a new folder."""
    return write_tables(store.tables(), target)


def read_last_id(spark: SparkSession, root: str, name: str) -> int:
    """The last id ever given in a table, which rows deleted since may have had; 0 if the snapshot doesn't say."""
    if not path_exists(spark, table_path(root, "last_ids")):
        return 0
    row = spark.read.parquet(table_path(root, "last_ids")).where(F.col("table_name") == name).first()
    return row["last_id"] if row else 0


def path_exists(spark: SparkSession, path: str) -> bool:
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)
