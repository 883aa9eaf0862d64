"""Cluster symbols into liquidity tiers by bar count, mean volume and mean price."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.plans.daily import get_priced_bars
from marketbars.sources.scratch import checkpoint

_MEASURES = ("bars", "mean_volume", "mean_close")
_MAX_STARTS = 10


def _with_features(symbol_stats: DataFrame) -> DataFrame:
    """Add a ``features`` vector of the standardised log measures, using 0 for any constant measure."""
    logs = [F.log(name) for name in _MEASURES]
    stats = symbol_stats.agg(
        *(
            F.array(F.avg(log), F.stddev_pop(log), F.max(log) - F.min(log))
            for log in logs
        )
    ).first()
    scaled = [
        (log - mean) / stddev if value_range else F.lit(0.0)
        for log, (mean, stddev, value_range) in zip(logs, stats, strict=True)
    ]
    return symbol_stats.withColumn("features", array_to_vector(F.array(*scaled)))


def _fit_kmeans(points: DataFrame, k: int, distinct_count: int) -> KMeansModel:
    """Fit k-means, retrying from different random initial centres if it finds too few non-empty clusters."""
    for attempt in range(_MAX_STARTS):
        init_mode = "random" if attempt else "k-means||"
        model = KMeans(
            k=k,
            weightCol="count",
            seed=attempt,
            initMode=init_mode,
            maxIter=100,
            tol=0.02,
        ).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == min(
            k, distinct_count
        ):
            break
    return model


def liquidity_tiers(history: DataFrame, num_tiers: int = 4) -> DataFrame:
    """Return each traded symbol's bar count, mean volume, mean close and ``cluster_no`` (0 is the least active)."""
    traded_bars = get_priced_bars(history).filter("tick_volume > 0")
    symbol_stats = traded_bars.groupBy("symbol").agg(
        F.count("*").alias("bars"),
        F.avg("tick_volume").alias("mean_volume"),
        F.avg("tick_close").alias("mean_close"),
    )
    features_df = _with_features(checkpoint(symbol_stats))
    points = checkpoint(features_df.groupBy("features").count())
    distinct_count = points.count()
    if distinct_count < 2:
        return features_df.selectExpr("symbol", *_MEASURES, "0 AS cluster_no")
    model = _fit_kmeans(points, num_tiers, distinct_count)
    centres = [centre.tolist() for centre in model.clusterCenters()]
    cluster_no = F.get(
        F.lit([sorted(centres).index(centre) for centre in centres]), "prediction"
    )
    return model.transform(features_df).select(
        "symbol", *_MEASURES, cluster_no.alias("cluster_no")
    )
