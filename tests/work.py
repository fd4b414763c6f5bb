"""Helpers for collecting Spark scan metrics for a block of code."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class ScanMetrics:
    """Number of rows that tasks read from files."""

    rows_read: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[ScanMetrics]:
    """Yield scan metrics for all stages run in the ``with`` block, populated when it exits."""
    metrics = ScanMetrics()
    baseline_stage_id = next((stage.stageId() for stage in _latest_stages(spark)), -1)
    yield metrics
    for stage in _latest_stages(spark):
        if stage.stageId() <= baseline_stage_id:
            break
        metrics.rows_read += stage.inputRecords()


def _latest_stages(spark: SparkSession) -> Iterator:
    jvm_context = spark.sparkContext._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    empty_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    stages = (
        jvm_context.statusStore()
        .stageList(None, False, False, empty_quantiles, None)
        .iterator()
    )
    while stages.hasNext():
        yield stages.next()
