"""Segment purchasing units by size and buying behaviour using k-means."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermill.functions.amounts import dop_amount
from tendermill.operators.reshape import named
from tendermill.operators.star import StarSchema
from tendermill.sources.scratch import materialize

LARGE_DOP_AMOUNT = 1_000_000
SUPPLIES = "Suministros"

_UNITS_PER_TASK = 200_000


def segment_units(star: StarSchema, num_segments: int = 5, seed: int = 1) -> DataFrame:
    """Return the row count, three shares and ``segment`` of each unit that has fact rows.

    Segments are numbered in order of typical unit size.
    """
    conditions = {
        "mipymes_share": F.col("is_mipymes"),
        "large_share": dop_amount() >= LARGE_DOP_AMOUNT,
        "supplies_share": F.col("process_object") == SUPPLIES,
    }
    shares = {
        name: F.count_if(condition) / F.count("*")
        for name, condition in conditions.items()
    }
    unit_stats = star.fact.groupBy("unit_key").agg(
        *named(fact_rows=F.count("*"), **shares)
    )
    features = [F.log("fact_rows"), *map(F.col, shares)]
    means = {f"mean_{index}": F.avg(feature) for index, feature in enumerate(features)}
    stddevs = {
        f"spread_{index}": F.when(
            F.min(feature) < F.max(feature), F.stddev_pop(feature)
        )
        for index, feature in enumerate(features)
    }
    joined_df = star.describe(unit_stats, ["unit_code"], "inner")
    units = materialize(
        joined_df.select("unit_code", "fact_rows", *shares), **means, **stddevs
    )
    scaled_features = [
        (feature - units.metrics[mean_key]) / units.metrics[stddev_key]
        for feature, mean_key, stddev_key in zip(features, means, stddevs)
        if units.metrics[stddev_key]
    ]
    if not scaled_features:
        return units.frame.withColumn("segment", F.lit(1))

    features_df = units.frame.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    # K-means initialisation samples by row position, so partitioning and order must be deterministic.
    num_partitions = math.ceil(units.rows / _UNITS_PER_TASK)
    sorted_df = features_df.repartition(
        num_partitions, "unit_code"
    ).sortWithinPartitions("unit_code")
    model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.01).fit(sorted_df)

    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = F.lit(
        [sorted(centroids).index(centroid) + 1 for centroid in centroids]
    )
    segment = F.get(segment_ids, F.col("prediction")).alias("segment")
    return model.transform(features_df).select(*units.frame.columns, segment)
