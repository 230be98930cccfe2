"""The command-line runner saves a named job's result."""

from __future__ import annotations

import pytest

from airepi.__main__ import find_job, main
from airepi.session import run_folder


def test_runner_writes_the_result(spark, sf001):
    out = run_folder(spark, "t-cli")
    main(["country_arrivals", sf001, out])
    assert spark.read.parquet(out).count() == find_job("country_arrivals")(spark, sf001).count()


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        find_job("no_such_job")
