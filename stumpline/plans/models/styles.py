"""Batting style clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, count_if, lit

from stumpline.functions import scoring
from stumpline.plans.records import get_current_balls
from stumpline.sources.warehouse import Warehouse
from stumpline.sources.workspace import checkpoint_df

# Each feature is the share of balls faced on which the batter scored this many runs.
SHARE_FEATURE_RUNS = {"dot_share": 0, "four_share": 4, "six_share": 6}


def batter_style_clusters(
    deliveries: DataFrame,
    warehouse: Warehouse,
    num_clusters: int = 4,
    min_balls: int = 30,
    seed: int = 1,
) -> DataFrame:
    """Cluster batters with k-means on their shares of dots, fours and sixes.

    Also publishes each cluster's feature means and size to the ``batter_styles`` table.
    """
    batters = checkpoint_df(
        get_current_balls(deliveries)
        .filter(col("batter").isNotNull() & scoring.is_faced())
        .groupBy("batter")
        .agg(
            count("*").alias("balls_faced"),
            *(
                (count_if(scoring.batter_runs() == runs) / count("*")).alias(name)
                for name, runs in SHARE_FEATURE_RUNS.items()
            ),
        )
        .filter(col("balls_faced") >= min_balls)
    )
    # Spark's k-means fails with fewer than two distinct points.
    if len(batters.select(*SHARE_FEATURE_RUNS).distinct().take(2)) < 2:
        clustered = batters.withColumn("cluster", lit(0))
    else:
        features = batters.withColumn(
            "features", array_to_vector(array(*SHARE_FEATURE_RUNS))
        )
        kmeans = KMeans(
            k=num_clusters, seed=seed, maxIter=100, tol=1e-4, predictionCol="cluster"
        )
        clustered = kmeans.fit(features).transform(features).drop("features")

    means = (avg(name).alias(name) for name in SHARE_FEATURE_RUNS)
    summary = clustered.groupBy("cluster").agg(count("*").alias("batters"), *means)
    warehouse.publish("batter_styles", summary)
    return clustered
