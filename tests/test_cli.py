"""The command line runs a job and writes its result."""

from __future__ import annotations

import tempfile

from jobmarket.__main__ import main
from jobmarket.jobs import JOBS
from tests.conftest import canonical, data_dir


def test_run_writes_the_job_result(spark):
    root = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="jm-cli-") + "/result"
    main(["run", "postings_by_company_size", root, "--out", out])
    got = canonical([tuple(r) for r in spark.read.parquet(out).collect()])
    want = canonical([tuple(r) for r in JOBS["postings_by_company_size"](spark, root).collect()])
    assert got == want
