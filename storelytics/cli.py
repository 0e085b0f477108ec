"""Command-line runner: ``python -m storelytics <job> <root> [--out PATH] [--show N]``.

A job is any public function of the plan and streaming modules taking
``(spark, root)``. Its result is written as Parquet to ``--out`` when given,
otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from storelytics.plans import (
    account_jobs,
    audit_jobs,
    catalog_jobs,
    lifecycle_jobs,
    model_jobs,
    order_jobs,
    sales_reports,
    store_reports,
)
from storelytics.session import build_session
from storelytics.streaming import jobs as stream_jobs

MODULES = (
    sales_reports, store_reports, lifecycle_jobs, account_jobs, catalog_jobs, order_jobs, audit_jobs,
    model_jobs, stream_jobs,
)


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public ``(spark, root, ...) -> DataFrame`` function of the job modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            returns = sig.return_annotation
            if list(sig.parameters)[:2] == ["spark", "root"] and returns in ("DataFrame", DataFrame):
                found[name] = fn
    return found


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> DataFrame:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="storelytics", description="Run one store analytics job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("root", help="folder holding the <table>.parquet files")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    session = spark or build_session()
    result = jobs[args.job](session, args.root)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return result
