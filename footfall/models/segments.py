"""Behavioural segmentation: k-means clustering of devices by visit and purchase activity."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.dates import DAY_MS, time_bucket
from footfall.functions.params import has_step
from footfall.operators.events import filter_with_time_and_ids
from footfall.schema import DEVICE, SESSION
from footfall.sources.scratch import materialize
from footfall.sources.warehouse import Warehouse

COUNT_COLUMNS = ("sessions", "event_count", "active_days", "purchases")


def segment_devices(
    events: DataFrame,
    warehouse: Warehouse,
    num_segments: int = 4,
    num_restarts: int = 3,
) -> DataFrame:
    """Return each device's ``COUNT_COLUMNS`` and ``segment``, numbered from least to most active.

    Features are the standardized ``log1p`` of each count. The scaling statistics and cluster
    centres are stored, and are sufficient to assign new devices to segments.
    """
    devices = materialize(aggregate_device_activity(events))
    scaling = warehouse.replace(
        "segment_scaling", _compute_scaling_stats(devices)
    ).first()
    features = [
        (
            (F.log1p(name) - scaling[name].mean) / scaling[name].deviation
            if scaling[name].deviation
            else F.lit(0.0)
        )
        for name in COUNT_COLUMNS
    ]
    centres = _fit_centres(devices, features, num_segments, num_restarts)
    exploded = F.posexplode(F.lit(centres)).alias("segment", "centre")
    warehouse.replace(
        "segment_centres", warehouse.spark.range(1, numPartitions=1).select(exploded)
    )
    return devices.withColumn("segment", _nearest_centre(features, centres))


def aggregate_device_activity(events: DataFrame) -> DataFrame:
    """Compute the ``COUNT_COLUMNS`` for each device."""
    return (
        filter_with_time_and_ids(events, DEVICE)
        .groupBy(DEVICE, SESSION, time_bucket(DAY_MS).alias("day"))
        .agg(
            F.count("*").alias("events"),
            F.count_if(has_step("purchase")).alias("purchases"),
        )
        .groupBy(DEVICE)
        .agg(
            F.count_distinct(SESSION).alias("sessions"),
            F.sum("events").alias("event_count"),
            F.count_distinct("day").alias("active_days"),
            F.sum("purchases").alias("purchases"),
        )
    )


def _compute_scaling_stats(devices: DataFrame) -> DataFrame:
    def mean_and_stddev(name: str) -> Column:
        value = F.log1p(name)
        return F.struct(
            F.avg(value).alias("mean"), F.stddev_pop(value).alias("deviation")
        )

    return devices.agg(*(mean_and_stddev(name).alias(name) for name in COUNT_COLUMNS))


def _fit_centres(
    devices: DataFrame, features: Sequence[Column], k: int, num_restarts: int
) -> list[list[float]]:
    """Return the lowest-cost fit's centres. Devices with equal counts form one weighted point."""
    profiles = materialize(
        devices.groupBy(*COUNT_COLUMNS).count().orderBy(*COUNT_COLUMNS)
    )
    points = profiles.select(
        array_to_vector(F.array(*features)).alias("features"), "count"
    )
    centres = [row["features"] for row in points.take(k + 1)] or [[0] * len(features)]
    # With at most k points, each point is its own centre.
    if len(centres) > k:
        models = (
            KMeans(k=k, weightCol="count", seed=seed, tol=0.01, solver="row").fit(
                points
            )
            for seed in range(num_restarts)
        )
        centres = min(
            models, key=lambda model: model.summary.trainingCost
        ).clusterCenters()
    return sorted((list(map(float, centre)) for centre in centres), key=sum)


def _nearest_centre(features: Sequence[Column], centres: list[list[float]]) -> Column:
    distances = F.array(
        *(
            sum((x - c) ** 2 for x, c in zip(features, centre, strict=True))
            for centre in centres
        )
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
