"""Delivery zones: k-means clusters of the customers' homes."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, get, lit

from marmita.operators.dedup import last_per_key
from marmita.operators.profiling import observe_counts
from marmita.workspace import materialize

_MIN_TASKS = 8
_HOMES_PER_TASK = 250_000
# Training stops once no centre moves further than this many degrees, about ten metres.
_CONVERGENCE_TOLERANCE_DEGREES = 1e-4
_MAX_ITERATIONS = 200


def cluster_delivery_zones(profiles: DataFrame, zones: int, seed: int) -> DataFrame:
    """Each customer's latest home, if it lies on the globe, with its ``zone`` and that zone's centre."""
    current = last_per_key(
        profiles.select("seq", "uid", "address.coordinates.*"), "uid"
    ).drop("seq")
    homes, counts = observe_counts(
        current.filter("lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180")
    )
    homes = materialize(homes, "homes").withColumn(
        "features", array_to_vector(array("lat", "lng"))
    )
    if counts.get["rows"] == 0:
        return homes.selectExpr(
            "uid", "lat", "lng", "0 AS zone", "lat AS centre_lat", "lng AS centre_lng"
        )

    # The starting centres are sampled per partition. A layout that depends on the data alone makes the
    # zones the same on every cluster.
    tasks = max(_MIN_TASKS, math.ceil(counts.get["rows"] / _HOMES_PER_TASK))
    arranged = homes.repartition(tasks, "uid").sortWithinPartitions("uid")
    # The block solver fails if there are fewer distinct homes than zones.
    k_means = KMeans(
        k=zones,
        seed=seed,
        tol=_CONVERGENCE_TOLERANCE_DEGREES,
        maxIter=_MAX_ITERATIONS,
        solver="row",
        predictionCol="zone",
    )
    model = k_means.fit(arranged)
    latitudes, longitudes = (
        [round(float(degrees), 9) for degrees in axis]
        for axis in zip(*model.clusterCenters())
    )
    centres = {
        "centre_lat": get(lit(latitudes), "zone"),
        "centre_lng": get(lit(longitudes), "zone"),
    }
    return model.transform(homes).drop("features").withColumns(centres)
