"""Models trained on timetables and journeys. Results are independent of input partitioning."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopline.functions import clock, geo, travel
from hopline.operators.timetable import STOP_KEYS, TRIP_KEYS
from hopline.plans import ordered
from hopline.plans.balance import hint_shuffle_hash
from hopline.plans.scratch import materialize, measure

ROUTE_KEYS = ["feed_id", "route_id"]

# GTFS route types.
BUS_ROUTE_TYPE = "3"
TRAM_TYPE = "0"

# Variance smoothing for every class and feature, to avoid overconfidence in classes with only one or two samples.
_PRIOR_VARIANCE = 0.1
_MAX_JOURNEY_S = 100 * clock.SECONDS_PER_HOUR
_PROFILES_PER_PARTITION = 50_000


def classify_routes(trips: DataFrame, trip_spacing: DataFrame) -> DataFrame:
    """Estimate the probability that each route is a bus from its trip count and ``compute_trip_spacing`` output.

    The model is Gaussian naive Bayes over three classes (bus, tram, other), with a prior of 0.5 for bus. Its
    sufficient statistics are sums, so subtracting a feed's sums from the totals gives leave-one-feed-out
    scores without refitting per feed. The sums are decimals, which makes the subtraction exact.
    """
    routes = materialize(_build_route_features(trips, trip_spacing))
    feature_values = routes.selectExpr(
        *ROUTE_KEYS, "kind", "posexplode(features) AS (feature, x)"
    )
    feed_stats = (
        feature_values.where("kind IS NOT NULL")
        .groupBy("feed_id", "kind", "feature")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("sum(x) AS sum_x"),
            F.expr("sum(x * x) AS sum_xx"),
        )
    )
    stat_columns = ("n", "sum_x", "sum_xx")
    # At most nine rows (three classes by three features), so safe to broadcast.
    global_stats = feed_stats.groupBy("kind", "feature").agg(
        *(F.sum(name).alias(f"all_{name}") for name in stat_columns)
    )
    log_likelihoods = (
        feature_values.drop("kind")
        .join(F.broadcast(global_stats), "feature")
        .join(feed_stats, ["feed_id", "kind", "feature"], "left")
        .withColumns(
            {
                name: F.expr(f"double(all_{name} - coalesce({name}, 0))")
                for name in stat_columns
            }
        )
        .where("n > 0")
        .withColumn(
            "variance",
            F.expr(
                f"(greatest(sum_xx - sum_x * sum_x / n, 0) + {_PRIOR_VARIANCE}) / n"
            ),
        )
        .groupBy(*ROUTE_KEYS, "kind", "n")
        .agg(
            F.expr("sum(-(ln(variance) + pow(x - sum_x / n, 2) / variance) / 2) AS fit")
        )
    )
    is_bus = "kind = 'bus'"
    scores = (
        log_likelihoods.withColumn(
            "odds", F.expr("exp(fit - max(fit) OVER (PARTITION BY feed_id, route_id))")
        )
        .groupBy(ROUTE_KEYS)
        .agg(
            F.expr(f"coalesce(sum(odds) FILTER (WHERE {is_bus}), 0) AS bus"),
            F.expr(
                f"coalesce(sum(odds * n) FILTER (WHERE NOT {is_bus}) / sum(n) FILTER (WHERE NOT {is_bus}), 0) AS other"
            ),
        )
    )
    return routes.join(scores, ROUTE_KEYS, "left").selectExpr(
        *ROUTE_KEYS,
        f"{is_bus} AS known_bus",
        "coalesce(round(bus / (bus + other), 9), 0.5D) AS bus_score",
        "bus_score >= 0.5 AS predicted_bus",
    )


def predict_transit_time(
    valid_journeys: DataFrame, holdout_divisor: int = 5
) -> DataFrame:
    """Predict ``time_transport`` for the newest ``1 / holdout_divisor`` of valid journeys, training on the rest.

    Fits a log-log ridge regression on driving time, stop density and straight-line distance.
    """
    log_car_time = F.log1p(F.col("time_car") - travel.CAR_OVERHEAD_S)
    log_density = F.log1p(F.least(F.greatest("stops_density", F.lit(0.0)), F.lit(1e9)))
    log_distance = F.nanvl(
        F.log1p(geo.haversine_m("depart_lon", "depart_lat", "dest_lon", "dest_lat")),
        F.lit(0.0),
    )
    features = F.array(
        log_car_time,
        log_density,
        log_distance,
        log_car_time * log_car_time,
        log_density * log_density,
        log_car_time * log_density,
    )
    examples, metrics = measure(
        valid_journeys.select(
            "path", "written_at", "time_transport", features.alias("x")
        ),
        n=F.count("*"),
    )
    n_training = metrics["n"] - metrics["n"] // holdout_divisor
    if n_training == metrics["n"]:
        return examples.selectExpr("path", "time_transport", "0D AS predicted_s").limit(
            0
        )

    ranked = ordered.scan(
        examples.withColumn("all", F.lit(0)),
        ["all"],
        ["written_at", "path"],
        age=ordered.row_number(),
    )
    ranked = materialize(ranked).withColumns(
        {"features": array_to_vector("x"), "label": F.log1p("time_transport")}
    )
    model = LinearRegression(solver="normal", regParam=1e-3).fit(
        ranked.where(f"age <= {n_training}")
    )
    prediction_sql = f"round(least(greatest(expm1(prediction), 0), {_MAX_JOURNEY_S}), 1) AS predicted_s"
    return model.transform(ranked.where(f"age > {n_training}")).selectExpr(
        "path", "time_transport", prediction_sql
    )


def cluster_stop_service(
    stop_times: DataFrame, n_clusters: int = 6, min_calls: int = 10, seed: int = 0
) -> DataFrame:
    """Cluster stops with k-means on the fraction of their arrivals in each hour of the day."""
    hours = range(24)
    hourly_fractions_sql = ", ".join(
        f"sum(IF(hour = {hour}, count, 0)) / sum(count)" for hour in hours
    )
    stop_profiles = materialize(
        stop_times.groupBy(*STOP_KEYS, clock.hour_of_day("arrival_s").alias("hour"))
        .count()
        .groupBy(STOP_KEYS)
        .agg(
            F.sum("count").alias("n_calls"),
            F.expr(f"array({hourly_fractions_sql}) AS profile"),
        )
        .where(f"n_calls >= {min_calls}")
    )
    clustered_stops = materialize(_assign_clusters(stop_profiles, n_clusters, seed))
    hourly_means_sql = ", ".join(f"avg(profile[{hour}])" for hour in hours)
    # One row per cluster, so small enough to broadcast.
    centroids = clustered_stops.groupBy("group_no").agg(
        F.expr(f"array({hourly_means_sql}) AS centre")
    )
    sq_distance_sql = " + ".join(
        f"pow(profile[{hour}] - centre[{hour}], 2)" for hour in hours
    )
    return clustered_stops.join(F.broadcast(centroids), "group_no").selectExpr(
        *STOP_KEYS, "n_calls", "group_no", f"{sq_distance_sql} AS sq_distance"
    )


def _build_route_features(trips: DataFrame, trip_spacing: DataFrame) -> DataFrame:
    trips_with_route = trips.where("route_id IS NOT NULL")
    label_sql = f"""CASE WHEN min(route_type) = '{BUS_ROUTE_TYPE}' THEN 'bus'
                    WHEN min(route_type) = '{TRAM_TYPE}' THEN 'tram'
                    WHEN min(route_type) IS NOT NULL THEN 'other' END AS kind"""
    features_sql = "array(avg(log1p(mean_hop_m)), coalesce(avg(log1p(speed_kmh)), 0), ln(count(*)))"
    return (
        trips_with_route.select(*ROUTE_KEYS, "trip_id")
        .distinct()
        .join(hint_shuffle_hash(trip_spacing), TRIP_KEYS)
        .groupBy(ROUTE_KEYS)
        .agg(F.expr(f"CAST({features_sql} AS ARRAY<DECIMAL(7, 4)>) AS features"))
        .join(
            hint_shuffle_hash(
                trips_with_route.groupBy(ROUTE_KEYS).agg(F.expr(label_sql))
            ),
            ROUTE_KEYS,
        )
    )


def _assign_clusters(stops: DataFrame, n_clusters: int, seed: int) -> DataFrame:
    profiles, metrics = measure(stops.groupBy("profile").count(), n=F.count("*"))
    if metrics["n"] < 2:
        return stops.withColumn("group_no", F.lit(0))
    # Initial centroids are sampled by row position, so partitioning and order must depend only on the profiles.
    num_partitions = math.ceil(metrics["n"] / _PROFILES_PER_PARTITION)
    sorted_profiles = profiles.repartition(
        num_partitions, "profile"
    ).sortWithinPartitions("profile")
    k_means = KMeans(
        k=n_clusters, seed=seed, maxIter=30, weightCol="count", predictionCol="group_no"
    )
    model = k_means.fit(
        sorted_profiles.withColumn("features", array_to_vector("profile"))
    )
    return model.transform(
        stops.withColumn("features", array_to_vector("profile"))
    ).drop("features")
