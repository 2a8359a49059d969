"""Load models: user count estimation, traffic forecasting and traffic regime clustering."""

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from floodgauge.analysis.labels import (
    TRAINING_BUCKET_SECONDS,
    aggregate_traffic_buckets,
)
from floodgauge.analysis.traffic import filter_plausible_samples
from floodgauge.functions.clock import seconds_between
from floodgauge.models.features import build_bucket_examples
from floodgauge.models.training import (
    SEED,
    assign_folds,
    fit,
    is_held_out,
    save_and_reload,
)
from floodgauge.operators.timeline import Timeline
from floodgauge.schemas import EVENT_ORDER, HOST, INBOUND, OUTBOUND
from floodgauge.workspace import materialize

HISTORY_BUCKETS = 8


def user_count_estimator(
    network: DataFrame, stats: DataFrame, labels: DataFrame, output: str
) -> DataFrame:
    """Estimate user counts of held-out runs from each host's metrics and save ``<output>/model``.

    A run's users are spread across its servers, so host metrics are scaled by the server count.
    Trees are used because they are robust to the outliers caused by counter wraparound.
    """
    inbound = F.col("mean_in")
    outbound = F.col("mean_out")
    num_servers = F.col("servers")
    features = {
        "run_in": inbound * num_servers,
        "run_out": outbound * num_servers,
        "run_net_out": (outbound - inbound) * num_servers,
        "run_answered": (2 * outbound - inbound) * num_servers,
        "run_cpu": F.col("mean_cpu") * num_servers,
        "memory": F.col("mean_memory"),
        "in_per_out": F.try_divide(inbound, outbound),
    }
    examples = build_bucket_examples(network, stats, labels, features)
    forest = RandomForestRegressor(
        labelCol="num_users",
        numTrees=10,
        maxDepth=7,
        minInstancesPerNode=5,
        featureSubsetStrategy="0.67",
        seed=SEED,
    )
    fitted_model = fit(forest, examples.where(~is_held_out()), features)
    model = save_and_reload(fitted_model, f"{output}/model")
    return model.transform(examples.where(is_held_out())).select(
        "hostname",
        "bucket_start",
        "run_id",
        "num_users",
        _non_negative_prediction().alias("estimated_users"),
    )


def load_forecast(
    network: DataFrame, output: str, seconds: float = TRAINING_BUCKET_SECONDS
) -> DataFrame:
    """Forecast each held-out host's mean inbound traffic one bucket ahead and save the model.

    The linear model uses the previous bucket's means, its last sample, and the traffic level over
    the last few minutes. The last sample captures step changes that the means lag behind.
    """
    last_sample = F.max(F.struct(*EVENT_ORDER, INBOUND, OUTBOUND)).alias("last")
    buckets = materialize(
        aggregate_traffic_buckets(
            filter_plausible_samples(network), seconds, last_sample
        )
    )
    features = {
        "previous_in": F.last("mean_in"),
        "previous_out": F.last("mean_out"),
        "last_in": F.last(F.col("last")[INBOUND]),
        "last_out": F.last(F.col("last")[OUTBOUND]),
        "usual_in": F.avg("mean_in"),
        "lowest_in": F.min("mean_in"),
    }

    def build_lag_features(window: WindowSpec) -> dict[str, Column]:
        preceding = window.rowsBetween(-HISTORY_BUCKETS, -1)
        aggregates = {**features, "previous_start": F.last("bucket_start")}
        return {
            name: aggregate.over(preceding) for name, aggregate in aggregates.items()
        }

    examples = materialize(
        Timeline.of(buckets, HOST, ["bucket_start"])
        .trailing(HISTORY_BUCKETS + 1, build_lag_features)
        .where(seconds_between("previous_start", "bucket_start") == seconds)
        .attach(assign_folds(buckets, "hostname"))
        .with_columns(actual_in=F.col("mean_in"))
        .rows.select("hostname", "bucket_start", "fold", "actual_in", *features)
    )
    regressor = LinearRegression(labelCol="actual_in", regParam=1.0, solver="normal")
    model = save_and_reload(
        fit(regressor, examples.where(~is_held_out()), features), f"{output}/model"
    )
    return model.transform(examples.where(is_held_out())).select(
        "hostname",
        "bucket_start",
        "previous_in",
        "actual_in",
        _non_negative_prediction().alias("forecast_in"),
    )


def traffic_regimes(network: DataFrame, output: str, num_regimes: int = 4) -> DataFrame:
    """Cluster per-host 30-second traffic buckets with k-means and save ``<output>/model``."""
    points = materialize(traffic_points(network))
    kmeans = KMeans(
        k=num_regimes, tol=0.002, maxIter=200, predictionCol="regime", seed=SEED
    )
    model = save_and_reload(
        fit(kmeans, points, ["log_in", "log_out"]), f"{output}/model"
    )
    return assign_regimes(points, model)


def traffic_points(network: DataFrame) -> DataFrame:
    """Return a ``(log_in, log_out)`` point for each host and 30-second bucket."""
    return aggregate_traffic_buckets(filter_plausible_samples(network)).select(
        "hostname",
        "bucket_start",
        F.log1p("mean_in").alias("log_in"),
        F.log1p("mean_out").alias("log_out"),
    )


def assign_regimes(points: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the nearest ``regime`` and its centroid to training or unseen ``traffic_points``."""
    centroids = F.lit(
        [centroid.tolist() for centroid in model.stages[-1].clusterCenters()]
    )
    centroid = centroids[F.col("regime")]
    assigned = model.transform(points).drop("features")
    return assigned.withColumns({"centre_in": centroid[0], "centre_out": centroid[1]})


def _non_negative_prediction() -> Column:
    return F.greatest("prediction", F.lit(0.0))
