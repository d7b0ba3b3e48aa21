"""Helpers for collecting Spark query execution metrics."""

import re
from collections import Counter
from threading import Lock

import pytest
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from closequarters.sources import workspace


def count_shuffled_rows(execution: JavaObject) -> Counter[str]:
    """Count the rows shuffled by a completed query execution, keyed by partitioning column names."""
    row_counts = Counter()
    stack = [execution.executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            partition_keys = ", ".join(
                re.findall(r"(\w+)#", node.outputPartitioning().toString())
            )
            row_counts[partition_keys] += (
                node.metrics().apply("shuffleRecordsWritten").value()
            )
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            stack += map(node.children().apply, range(node.children().size()))
    return row_counts


def track_staging_shuffles(monkeypatch: pytest.MonkeyPatch) -> Counter[str]:
    """Return a counter that accumulates ``count_shuffled_rows`` for every DataFrame staged after this call."""
    row_counts = Counter()
    original_store = workspace._store
    lock = Lock()

    def store_with_metrics(
        frame: DataFrame, folder: str, reader: SparkSession
    ) -> DataFrame:
        frame.collect()
        with lock:
            row_counts.update(count_shuffled_rows(frame._jdf.queryExecution()))
        return original_store(frame, folder, reader)

    monkeypatch.setattr(workspace, "_store", store_with_metrics)
    return row_counts
