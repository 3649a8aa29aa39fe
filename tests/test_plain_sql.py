"""Tests that each job's output matches its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from sojourn.jobs import JOBS
from sojourn.plain_sql import load_job_sql
from tests.comparing import assert_matches_sql

JOBS_WITH_SQL = [name for name, job in JOBS.items() if load_job_sql(job)]

# The edge-case feeds run in ANSI mode, which fails on invalid casts, and with the query plans
# Spark would choose for large inputs. The sample data runs with ANSI mode off.
SETTINGS = {
    "awkward_dir": {
        "spark.sql.ansi.enabled": "true",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    },
    "sample_dir": {
        "spark.sql.ansi.enabled": "false",
        "spark.sql.shuffle.partitions": "2",
    },
}


@pytest.fixture(scope="module")
def comparisons(request, cluster):
    """Yield futures for the selected comparisons, run concurrently as each uses few cores."""

    def run_comparison(name: str, feeds: str, data_dir: str) -> None:
        spark = cluster.newSession()
        for key, value in SETTINGS[feeds].items():
            spark.conf.set(key, value)
        assert_matches_sql(JOBS[name](spark, data_dir), JOBS[name], data_dir)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["feeds"]): pool.submit(
            run_comparison, **case, data_dir=request.getfixturevalue(case["feeds"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("feeds", SETTINGS)
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_output_matches_reference_sql(comparisons, name, feeds):
    comparisons[name, feeds].result()
