"""Models trained on the timetable: service regression, zone clustering and route classification."""

import itertools
import math

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    avg,
    bool_and,
    broadcast,
    coalesce,
    col,
    count_if,
    covar_pop,
    exp,
    expr,
    lit,
    log,
    log1p,
    pmod,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from stopgauge.frames import union_all
from stopgauge.functions.parsing import parse_int
from stopgauge.operators.calls import MAX_SPEED_M_PER_S, OrderedCalls, measured_calls
from stopgauge.operators.proximity import placed_stops
from stopgauge.operators.service import WEEKLY_DEPARTURES_COLUMN
from stopgauge.operators.staging import ROUTE_CATEGORIES, classify_routes
from stopgauge.operators.zone_reports import HOURS_PER_DAY
from stopgauge.operators.zones import measure_zones
from stopgauge.session import map_concurrently
from stopgauge.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

TRAINING_ROWS_PER_TASK = 10_000
CONVERGENCE_THRESHOLD = 0.97
DEFAULT_CATEGORY = "bus"

_FALLBACK_LABEL = float(ROUTE_CATEGORIES.index(DEFAULT_CATEGORY))


def expected_zone_service(zone_service: DataFrame, zones: DataFrame) -> DataFrame:
    """Predict each inhabited zone's service from population and area, and add the actual-to-expected ratio.

    ``ln(1 + departures)`` is regressed on ``ln(population)`` and ``ln(area)`` by least squares. The fit
    needs only means and covariances, which are collected while the rows are materialized. Solving
    with a pseudo-inverse gives correct fitted values even if the two predictors are collinear.
    """
    areas = measure_zones(zones.select("buurtcode", "geometry")).groupBy("buurtcode")
    inhabited_zones = (
        zone_service.join(areas.agg(F.sum("area_m2").alias("area_m2")), "buurtcode")
        .filter("population > 0 AND area_m2 > 0")
        .select("buurtcode", "population", "area_m2", WEEKLY_DEPARTURES_COLUMN)
    )
    predictors = [log("population"), log("area_m2")]
    response = log1p(WEEKLY_DEPARTURES_COLUMN)
    variables = [*predictors, response]
    inhabited_zones, moments = materialize_with_metrics(
        inhabited_zones,
        "zones",
        means=array(*(zeroifnull(avg(v)) for v in variables)),
        covariances=array(
            *(zeroifnull(covar_pop(p, v)) for p in predictors for v in variables)
        ),
    )
    covariances = np.reshape(moments["covariances"], (len(predictors), len(variables)))
    slopes = (
        np.linalg.pinv(covariances[:, :-1], rcond=1e-12, hermitian=True)
        @ covariances[:, -1]
    )
    expected = lit(moments["means"][-1])
    for predictor, mean, slope in zip(predictors, moments["means"], slopes.tolist()):
        expected += slope * (predictor - mean)
    return inhabited_zones.withColumns(
        {
            "expected_log": expected,
            "service_ratio": (1 + col(WEEKLY_DEPARTURES_COLUMN)) / exp(expected),
        }
    )


def cluster_zone_profiles(
    hourly: DataFrame, num_clusters: int = 4, restarts: int = 4
) -> DataFrame:
    """Cluster zones by hourly departure profile, using the best of several k-means runs.

    Each zone gets the smallest code in its cluster as ``cluster_id``, and its ``distance`` to the
    centroid. Identical profiles are fitted as one weighted point, so they share a cluster. Row order
    and seeds are fixed to make the result deterministic.
    """
    hours = range(HOURS_PER_DAY)
    shares = ", ".join(f"sum(if(clock_hour = {hour}, share, 0D))" for hour in hours)
    zones = materialize(
        hourly.groupBy("buurtcode").agg(expr(f"array({shares}) AS profile")), "profiles"
    )
    points, point_count = materialize_with_count(
        zones.groupBy("profile").agg(
            F.count("*").alias("weight"), F.min("buurtcode").alias("code")
        ),
        "points",
    )
    if point_count <= num_clusters:
        clustered = points.withColumn("prediction", col("code"))
    else:
        points = points.withColumn("features", array_to_vector(col("profile")))
        model = _fit_best_k_means(
            _repartition_deterministically(points, "code", point_count),
            num_clusters,
            restarts,
        )
        clustered = model.transform(points)

    # There is one centroid per cluster, so they are safe to broadcast.
    centroids = clustered.groupBy("prediction").agg(
        F.min("code").alias("cluster_id"), _mean_profile().alias("centre")
    )
    squared_distance = " + ".join(
        f"pow(profile[{hour}] - centre[{hour}], 2)" for hour in hours
    )
    return (
        clustered.join(broadcast(centroids), "prediction")
        .selectExpr("profile", "cluster_id", f"sqrt({squared_distance}) AS distance")
        .join(zones, "profile")
        .select("buurtcode", "cluster_id", "distance")
    )


def _fit_best_k_means(points: DataFrame, k: int, restarts: int) -> KMeansModel:
    """Return the lowest-cost converged model.

    Until one converges, retry with new seeds, more iterations and a tighter tolerance.
    """

    def fit(seed: int) -> KMeansModel:
        scale = 4 ** (seed // restarts)
        return KMeans(
            k=k, seed=seed, weightCol="weight", maxIter=100 * scale, tol=1e-3 / scale
        ).fit(points)

    for first_seed in itertools.count(0, restarts):
        models = map_concurrently(
            points.sparkSession, fit, range(first_seed, first_seed + restarts)
        ).values()
        for model in sorted(
            models, key=lambda model: round(model.summary.trainingCost, 9)
        ):
            if _has_converged(model.transform(points), k):
                return model


def _has_converged(clustered: DataFrame, num_clusters: int) -> bool:
    """Return whether no cluster is empty and nearly every zone is assigned to its nearest centroid."""
    centroids = dict(clustered.groupBy("prediction").agg(_mean_profile()).collect())
    if len(centroids) < num_clusters:
        return False

    def squared_distance(centroid: list[float]) -> Column:
        squared_diffs = zip_with(
            "profile", lit(centroid), lambda a, b: (a - b) * (a - b)
        )
        return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)

    distances = array(
        *(squared_distance(centroids[cluster]) for cluster in range(num_clusters))
    )
    stable_fraction = expr(
        "sum(if(distances[prediction] = array_min(distances), weight, 0)) / sum(weight)"
    )
    return (
        clustered.withColumn("distances", distances).agg(stable_fraction).first()[0]
        >= CONVERGENCE_THRESHOLD
    )


def _mean_profile() -> Column:
    """Return an aggregate expression for the weighted mean profile."""
    means = ", ".join(
        f"sum(profile[{hour}] * weight) / sum(weight)" for hour in range(HOURS_PER_DAY)
    )
    return expr(f"array({means})")


def _repartition_deterministically(
    df: DataFrame, key: str, row_count: int
) -> DataFrame:
    """Repartition and sort by ``key``, because seeded sampling depends on partitioning and row order."""
    num_partitions = max(math.ceil(row_count / TRAINING_ROWS_PER_TASK), 1)
    return df.repartition(num_partitions, key).sortWithinPartitions(key)


def build_route_features(
    calls: OrderedCalls, trips: DataFrame, stops: DataFrame
) -> DataFrame:
    """Build ``features`` for each route with at least one leg, based on its trips and never its name.

    The features are typical speed, stop spacing, dwell time, the share of calls within stations
    and legs per trip. Legs with impossible times are excluded, and missing values are imputed as -1.
    """
    station_stops = stops.dropna(subset="parent_station_id").selectExpr(
        "stop_id", "1 AS in_station"
    )
    is_valid_leg = f"leg_m > 0 AND leg_m <= {MAX_SPEED_M_PER_S}D * leg_seconds"
    feature_exprs = {
        "speed": f"if({is_valid_leg}, ln(leg_m / leg_seconds), NULL)",
        "spacing": f"if({is_valid_leg}, ln(leg_m), NULL)",
        "dwell": "if(departure >= arrival, log1p(departure - arrival), NULL)",
        "station": "nvl(in_station, 0)",
    }
    trip_stats = (
        measured_calls(calls, placed_stops(stops))
        .join(station_stops.distinct(), "stop_id", "left")
        .selectExpr(
            "trip_id",
            "has_leg",
            *(f"{sql} AS {name}" for name, sql in feature_exprs.items()),
        )
        .groupBy("trip_id")
        .agg(
            count_if("has_leg").alias("legs"),
            *(F.sum(name).alias(f"{name}_sum") for name in feature_exprs),
            *(F.count(name).alias(f"{name}_count") for name in feature_exprs),
        )
        .filter(col("legs") > 0)
    )
    means = [
        f"try_divide(sum({name}_sum), sum({name}_count))" for name in feature_exprs
    ]
    # Round to remove floating-point differences caused by summation order.
    features = ", ".join(
        f"nvl(round({mean}, 6), -1D)" for mean in (*means, "avg(legs)")
    )
    return (
        trip_stats.join(trips.select("trip_id", "route_id").distinct(), "trip_id")
        .groupBy("route_id")
        .agg(expr(f"array({features}) AS features"))
    )


def known_categories(raw_routes: DataFrame) -> DataFrame:
    """Return each route's ``known_category``, null unless all its rows have a parseable type and agree."""
    routes = raw_routes.withColumn("is_typed", parse_int("route_type").isNotNull())
    is_consistent = bool_and("is_typed") & (
        F.min("route_category") == F.max("route_category")
    )
    return (
        classify_routes(routes.dropna(subset="route_id"), scope=["is_typed"])
        .groupBy("route_id")
        .agg(when(is_consistent, F.min("route_category")).alias("known_category"))
    )


def infer_route_category(
    route_features: DataFrame, route_labels: DataFrame, num_folds: int = 4
) -> DataFrame:
    """Return each route's ``known_category`` and its out-of-fold ``predicted_category``.

    Routes are split into folds, and each fold is predicted by a random forest trained on the others.
    A route's own label never leaks into its prediction, so a mismatch is evidence of a wrong label.
    """
    routes, route_count = materialize_with_count(
        route_features.join(route_labels, "route_id").withColumn(
            "fold", pmod(xxhash64("route_id"), num_folds)
        ),
        "routes",
    )
    label = array_position(lit(list(ROUTE_CATEGORIES)), col("known_category")) - 1.0
    routes = routes.withColumns(
        {"label": label, "features": array_to_vector(col("features"))}
    )

    def predict_fold(fold: int) -> DataFrame:
        held_out = routes.filter(col("fold") == fold)
        training = routes.filter((col("fold") != fold) & col("label").isNotNull())
        class_counts = training.groupBy("label").count().collect()
        if len(class_counts) < 2:
            return held_out.withColumn(
                "prediction",
                lit(class_counts[0].label if class_counts else _FALLBACK_LABEL),
            )
        # Balance the class weights, or buses would dominate the other categories.
        weight = coalesce(
            *(when(col("label") == label, 1 / count) for label, count in class_counts)
        )
        forest = RandomForestClassifier(
            numTrees=20, maxDepth=6, weightCol="weight", seed=fold
        )
        training = _repartition_deterministically(
            training.withColumn("weight", weight), "route_id", route_count
        )
        return forest.fit(training).transform(held_out)

    predicted_category = lit(list(ROUTE_CATEGORIES))[col("prediction").cast("int")]
    predictions = union_all(
        fold_predictions.select(
            "route_id", "known_category", predicted_category.alias("predicted_category")
        )
        for fold_predictions in map_concurrently(
            routes.sparkSession, predict_fold, range(num_folds)
        ).values()
    )
    return materialize(predictions, "predictions")


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Return the number of ``routes`` and the prediction ``accuracy`` per ``known_category``."""
    is_correct = (col("predicted_category") == col("known_category")).cast("double")
    return (
        predictions.dropna(subset="known_category")
        .groupBy("known_category")
        .agg(F.count("*").alias("routes"), avg(is_correct).alias("accuracy"))
    )
