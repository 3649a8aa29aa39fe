"""Helpers for inspecting physical plans and warehouse storage."""

import io
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from sojourn.sources.warehouse import Warehouse


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text; this is the final plan if ``df`` has been collected."""
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is filled on exit with the plan of each query and write in the block."""
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    spark.conf.set("spark.sql.ui.explainMode", "simple")

    def get_executions() -> dict:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        return {
            run.executionId(): run
            for run in map(executions.apply, range(executions.size()))
        }

    plans, previous_executions = [], get_executions()
    yield plans
    for execution_id, run in get_executions().items():
        if execution_id not in previous_executions:
            plans.append(
                run.physicalPlanDescription().partition("\n+- == Initial Plan ==")[0]
            )


class ShuffleStats(NamedTuple):
    """The partitioning columns, row count and partition count of a shuffle."""

    key: list[str]
    rows: int
    partitions: int


def collect_shuffle_stats(df: DataFrame) -> list[ShuffleStats]:
    """Execute ``df`` and return statistics for each shuffle in its plan."""
    df.collect()
    stats = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            nodes.append(node.plan())
        elif name == "Exchange":
            key = re.findall(r"(\w+)#", node.outputPartitioning().toString())
            records_written = node.metrics().apply("shuffleRecordsWritten").value()
            stats.append(ShuffleStats(key, records_written, node.numPartitions()))
        nodes.extend(node.children().apply(i) for i in range(node.children().size()))
    return stats


def simulate_restart(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse directory as a new process with an empty catalog would."""
    return Warehouse(warehouse.spark, warehouse.folder.uri, f"test_{uuid.uuid4().hex}")


@contextmanager
def unreadable(warehouse: Warehouse, *patterns: str) -> Iterator[None]:
    """Temporarily corrupt the Parquet files in matching directories so that reading them fails.

    On exit, assert that the files still exist and are unmodified, then restore them.
    """
    root = Path(warehouse.folder.uri.removeprefix("file:"))
    matches = [list(root.glob(f"{pattern}/**/*.parquet")) for pattern in patterns]
    assert all(matches)
    original_contents = {file: file.read_bytes() for files in matches for file in files}
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in original_contents.items():
        assert not any(file.read_bytes())
        file.write_bytes(content)
