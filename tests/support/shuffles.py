"""Helpers for inspecting shuffles and scans in executed Spark physical plans."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class ExecutedPlans:
    def __init__(self):
        self.plans: list[str] = []
        self.scanned_rows = 0

    def steps(self, node_type: str) -> list[str]:
        """Return the description of each distinct plan node of a type, such as ``Exchange`` or ``Scan parquet``."""
        return [
            node
            for plan in self.plans
            for node in set(
                re.findall(rf"(?m)^\(\d+\) {node_type}\b.*((?:\n.+)+)", plan)
            )
        ]

    def shuffles_of(self, column: str) -> int:
        """Count the distinct shuffles that include the column. Each is listed in both the initial and final plan."""
        exchange_pattern = (
            rf"(?m)^\(\d+\) Exchange\nInput .*\b{column}#.*\nArguments: (.*), \[plan_id"
        )
        return sum(len(set(re.findall(exchange_pattern, plan))) for plan in self.plans)


@contextmanager
def executed(spark: SparkSession) -> Iterator[ExecutedPlans]:
    """Capture the plans of all queries run in the ``with`` block. The result is populated on exit."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    captured = ExecutedPlans()

    def get_last_execution_id() -> int:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            status_store.executionsList().last().executionId()
            if status_store.executionsCount()
            else -1
        )

    previous_id = get_last_execution_id()
    yield captured
    for execution_id in range(previous_id + 1, get_last_execution_id() + 1):
        captured.plans.append(
            status_store.execution(execution_id).get().physicalPlanDescription()
        )
        dot_graph = status_store.planGraph(execution_id).makeDotFile(
            status_store.executionMetrics(execution_id)
        )
        row_counts = re.findall(
            r"<b>Scan parquet.*?number of output rows: ([\d,]+)", dot_graph
        )
        captured.scanned_rows += sum(
            int(count.replace(",", "")) for count in row_counts
        )
