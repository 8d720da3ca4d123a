"""Streaming jobs for travel requests. Request ids are kept in Spark state, so resent requests are deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopline.functions import clock
from hopline.operators.requests import select_routable_requests, validate_requests
from hopline.operators.routing.network import Network
from hopline.operators.routing.planner import Planner
from hopline.plans.balance import hint_join_by_size
from hopline.plans.scratch import materialize
from hopline.sources.keyed_table import KeyedTable
from hopline.streaming.base import TableStream

_ANSWER_SCHEMA = "request_id BIGINT, requested_at TIMESTAMP, status STRING, arrival_s BIGINT, door_to_door_s BIGINT"


class RouteAnswers(TableStream):
    """Appends one row per request to ``answers`` with its route plan or the reason it cannot be routed."""

    def __init__(self, network: Network, output: str):
        super().__init__(network.nodes.sparkSession, output)
        self._network = network

    def prepare(self, df: DataFrame) -> DataFrame:
        return df.dropDuplicates(["request_id"])

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        validated_df = materialize(
            validate_requests(batch_df, self._network.node_index.places)
        )
        plans_df = Planner(
            self._network, select_routable_requests(validated_df)
        ).plans()
        answers_df = validated_df.join(
            hint_join_by_size(plans_df, validated_df), "request_id", "left"
        ).selectExpr(
            "request_id",
            "requested_at",
            "coalesce(status, verdict) AS status",
            "arrival_s",
            "door_to_door_s",
        )
        self.folder.write(self.batch_part("answers", batch_id), answers_df)

    def result(self) -> DataFrame:
        return self.read_batches("answers", _ANSWER_SCHEMA)


class RequestDemand(TableStream):
    """Upserts request counts per place and UTC hour into ``demand``."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = "place_id BIGINT, window_start TIMESTAMP, n_requests BIGINT"
        key_columns = ["place_id", "window_start"]
        self._table = KeyedTable(spark, self.folder.path("demand"), schema, key_columns)

    def prepare(self, df: DataFrame) -> DataFrame:
        requests_df = df.where("place_id IS NOT NULL").select(
            "request_id", "place_id", "requested_at"
        )
        hour = clock.truncate_to_utc_hour("requested_at").alias("window_start")
        return (
            requests_df.dropDuplicates(["request_id"])
            .groupBy("place_id", hour)
            .agg(F.count("*").alias("n_requests"))
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.upsert(batch_df)

    def result(self) -> DataFrame:
        return self._table.read()
