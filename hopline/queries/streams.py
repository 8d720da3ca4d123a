"""Streaming queries that process all available input and return the resulting output table."""

from pyspark.sql import DataFrame, SparkSession

from hopline.operators.routing.network import Network
from hopline.queries.common import create_output_path
from hopline.sources.tables import Tables
from hopline.streaming.feeds import CompleteFeedStream, LatestArchiveStream
from hopline.streaming.journeys import ZoneTotals
from hopline.streaming.requests import RequestDemand, RouteAnswers


def stream_journey_zones(spark: SparkSession, data: str) -> DataFrame:
    """Aggregate journey files into daily totals per zone."""
    tables = Tables(spark, data)
    return ZoneTotals(tables.study_zones, create_output_path(spark)).catch_up(
        tables.stream("journey_files")
    )


def stream_feed_archives(spark: SparkSession, data: str) -> DataFrame:
    """Return the latest valid archive for each URL."""
    return LatestArchiveStream(spark, create_output_path(spark)).catch_up(
        Tables(spark, data).stream("feed_downloads")
    )


def stream_complete_feeds(spark: SparkSession, data: str) -> DataFrame:
    """Return the feeds whose three required files have all arrived, with their completion times."""
    return CompleteFeedStream(spark, create_output_path(spark)).catch_up(
        Tables(spark, data).stream("feed_files")
    )


def stream_route_requests(spark: SparkSession, data: str) -> DataFrame:
    """Return one routing result per travel request."""
    tables = Tables(spark, data)
    return RouteAnswers(Network.scheduled(tables), create_output_path(spark)).catch_up(
        tables.stream("travel_requests")
    )


def stream_request_demand(spark: SparkSession, data: str) -> DataFrame:
    """Count distinct requests per place and hour."""
    return RequestDemand(spark, create_output_path(spark)).catch_up(
        Tables(spark, data).stream("travel_requests")
    )
