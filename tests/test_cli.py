"""The command line runs any job by name and writes its result."""

from __future__ import annotations

import tempfile

from tests.conftest import data_dir
from upkeep.__main__ import main


def test_main_writes_the_result(spark):
    out = tempfile.mkdtemp(prefix="cli-", dir="/tmp") + "/report"
    assert main(["report_by_team", data_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == 48
