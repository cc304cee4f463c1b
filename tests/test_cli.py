"""The command-line entry runs a job on a folder and writes or shows its result."""

from __future__ import annotations

import os
import tempfile

from ordergrain.__main__ import job_names, main
from tests.conftest import data_dir


def test_cli_lists_jobs_and_writes_output(spark):
    names = job_names()
    assert "profit_by_country" in names and "backfill_all_batches" in names
    out = os.path.join(tempfile.mkdtemp(prefix="cli-", dir=os.environ.get("TMPDIR", "/tmp")), "r")
    main(["profit_by_country", data_dir("odd"), "--output", out])
    written = spark.read.parquet(out)
    assert written.columns == ["country", "lines", "customers", "profit"]
    assert written.count() > 0
