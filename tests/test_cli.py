"""The command-line runner finds every job and runs one."""

import os
import tempfile

from storelytics.cli import main


def test_runs_a_job_and_writes_parquet(spark, sf001, scratch):
    out = os.path.join(tempfile.mkdtemp(dir=scratch), "result")
    main(["delivery_queue", sf001, "--out", out], spark=spark)
    assert spark.read.parquet(out).count() == main(["delivery_queue", sf001, "--show", "1"], spark=spark).count()
