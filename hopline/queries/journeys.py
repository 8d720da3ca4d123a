"""Queries on journeys stored by previous runs."""

from pyspark.sql import DataFrame, SparkSession

from hopline.jobs import journeys as journey_jobs
from hopline.operators import journeys, learning
from hopline.operators.zones import assign_zones
from hopline.plans.scratch import materialize
from hopline.queries import common
from hopline.sources.journey_documents import OD_COLUMNS, METRICS, with_od_coordinates
from hopline.sources.tables import Tables


def merge_journey_parts(spark: SparkSession, data: str) -> DataFrame:
    """Merge all readable journey files and return each one's origin, destination, metrics and step count."""
    parts_dir = common.restore_file_tree(
        Tables(spark, data).journey_files.selectExpr("path", "body AS content")
    )
    merged = journey_jobs.merge_journey_parts(
        spark, parts_dir, common.create_output_path(spark)
    )
    return with_od_coordinates(merged).selectExpr(
        "path", *OD_COLUMNS, *METRICS, "zone", "array_size(steps) AS n_steps"
    )


def tag_journey_zones(spark: SparkSession, data: str) -> DataFrame:
    """Tag each stored journey with its origin zone."""
    tables = Tables(spark, data)
    tagged = journey_jobs.tag_journey_zones(
        common.stored_journeys(tables),
        tables.study_zones,
        common.create_output_path(spark),
    )
    return tagged.select("path", "zone", "zone_ord", "n_zones", "changed")


def audit_journeys(spark: SparkSession, data: str) -> DataFrame:
    """Check each stored journey's steps and metrics for consistency."""
    return journeys.audit_journeys(common.stored_journeys(Tables(spark, data))).select(
        "path", "verdict", "drift_s"
    )


def best_stored_journeys(spark: SparkSession, data: str) -> DataFrame:
    """Return the best stored journey for each origin-destination pair."""
    return journeys.best_stored_journeys(common.stored_journeys(Tables(spark, data)))


def journey_mode_split(spark: SparkSession, data: str) -> DataFrame:
    """Split each valid journey's duration into in-vehicle and walking time."""
    return journeys.compute_mode_split(_load_valid_journeys(Tables(spark, data)))


def zone_accessibility_report(spark: SparkSession, data: str) -> DataFrame:
    """Compare transit with driving in each zone and relate the result to stop density."""
    tables = Tables(spark, data)
    return journeys.compute_zone_accessibility(
        _tag_with_zones(_load_valid_journeys(tables), tables)
    )


def zone_flow_matrix(spark: SparkSession, data: str) -> DataFrame:
    """Return mean transit and driving times for each pair of origin and destination zones."""
    tables = Tables(spark, data)
    return journeys.compute_zone_flows(_load_valid_journeys(tables), tables.study_zones)


def approx_ratio_quantiles(spark: SparkSession, data: str) -> DataFrame:
    """Return approximate quantiles of the transit-to-car ratio in each zone."""
    tables = Tables(spark, data)
    return journeys.compute_ratio_quantiles(
        _tag_with_zones(common.stored_journeys(tables), tables)
    )


def learn_transit_time(spark: SparkSession, data: str) -> DataFrame:
    """Predict the latest journeys' transit times without routing, using a model trained on older journeys."""
    return learning.predict_transit_time(_load_valid_journeys(Tables(spark, data)))


def _load_valid_journeys(tables: Tables) -> DataFrame:
    return journeys.sound_journeys(common.stored_journeys(tables))


def _tag_with_zones(stored_journeys: DataFrame, tables: Tables) -> DataFrame:
    return assign_zones(
        materialize(stored_journeys.select("depart", "destination", "zone", *METRICS)),
        tables.study_zones,
    )
