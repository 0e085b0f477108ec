"""Catalog jobs: apply uploaded CSV files, audit their lines, summarise uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelytics.operators import catalog_upload as cu
from storelytics.session import new_run_dir
from storelytics.sources.store import read_table, write_tables


def _lines(spark: SparkSession, root: str) -> DataFrame:
    """Uploaded lines, one row per (file, line number) even if redelivered."""
    return read_table(spark, root, "catalog_lines").dropDuplicates(["file", "line_no"])


def run_catalog_upload(spark: SparkSession, root: str, out: str | None = None) -> str:
    """Apply every uploaded file and write the new catalog snapshot with the verdicts."""
    result = cu.upload_catalog(
        _lines(spark, root),
        read_table(spark, root, "products"),
        read_table(spark, root, "categories"),
        read_table(spark, root, "product_categories"),
    )
    path = out or new_run_dir(spark, "catalog_upload")
    write_tables(
        {
            "file_verdicts": result.file_verdicts,
            "products": result.products,
            "categories": result.categories,
            "product_categories": result.product_categories,
        },
        path,
    )
    return path


def catalog_upload(spark: SparkSession, root: str) -> DataFrame:
    """One verdict per uploaded file; accepted files extend the catalog."""
    path = run_catalog_upload(spark, root)
    return spark.read.parquet(f"{path}/file_verdicts.parquet").select("file", "error", "products_added")


def catalog_line_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every bad line of every file, each judged alone against the catalog."""
    return cu.catalog_line_audit(_lines(spark, root), read_table(spark, root, "products"))


def owner_upload_summary(spark: SparkSession, root: str) -> DataFrame:
    """Files, verdicts, products and lines per owner and upload month."""
    path = run_catalog_upload(spark, root)
    return cu.owner_upload_summary(spark.read.parquet(f"{path}/file_verdicts.parquet"))
