"""Smoke test that runs every job on empty feeds."""

from concurrent.futures import ThreadPoolExecutor

from sojourn.jobs import JOBS
from sojourn.sources.feeds import FEED_SCHEMAS


def test_every_job_succeeds_on_empty_feeds(cluster, empty_dir):
    def run_job(name: str) -> int | str:
        spark = cluster.newSession()
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        try:
            return len(JOBS[name](spark, empty_dir).collect())
        except Exception as error:
            return repr(error)

    with ThreadPoolExecutor(4) as pool:
        results = dict(zip(JOBS, pool.map(run_job, JOBS)))
    num_columns = len(FEED_SCHEMAS["bookings"]) + len(FEED_SCHEMAS["hotel_weather"])
    nonempty_results = {name: count for name, count in results.items() if count}
    assert nonempty_results == {
        "run_all_reports": 8,
        "profile_inputs": num_columns,
        "convert_warehouse_format": 7,
    }
