"""Streaming job for saved journey files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopline.functions import clock
from hopline.operators.zones import assign_zones
from hopline.plans.balance import repartition_if_narrow
from hopline.plans.unions import union
from hopline.sources import journey_documents
from hopline.sources.keyed_table import KeyedTable
from hopline.streaming.base import TableStream

_KEY = ["zone", "written_day"]
_TOTALS = ["n_journeys", "total_time_transport", "total_time_car"]


class ZoneTotals(TableStream):
    """Append zone-tagged journeys to ``journeys`` and unreadable files to ``quarantine``, and maintain running
    ``totals`` per zone and day.
    """

    def __init__(self, zones: DataFrame, output: str):
        super().__init__(zones.sparkSession, output)
        self._zones = zones
        schema = f"zone STRING, written_day DATE, {', '.join(f'{name} BIGINT' for name in _TOTALS)}, batch_id BIGINT"
        self._totals = KeyedTable(self.spark, self.folder.path("totals"), schema, _KEY)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed = journey_documents.parse_journey_files(
            repartition_if_narrow(batch_df, "path")
        )
        self.folder.write(
            self.batch_part("quarantine", batch_id),
            journey_documents.filter_unreadable_files(parsed),
        )
        journeys = assign_zones(
            journey_documents.filter_readable_journeys(parsed), self._zones
        )
        journeys = self.folder.write(self.batch_part("journeys", batch_id), journeys)
        written_day = clock.utc_date("written_at").alias("written_day")
        batch_totals = journeys.groupBy(
            F.expr("coalesce(zone, '') AS zone"), written_day
        ).agg(
            F.count("*").alias("n_journeys"),
            F.sum("time_transport").alias("total_time_transport"),
            F.sum("time_car").alias("total_time_car"),
            F.expr(f"{batch_id}L AS batch_id"),
        )
        self._totals.upsert(batch_totals, _merge_totals_idempotently)

    def result(self) -> DataFrame:
        return self._totals.read().drop("batch_id")


def _merge_totals_idempotently(stored: DataFrame, added: DataFrame) -> DataFrame:
    """Add a micro-batch's totals to the stored totals, skipping keys that already include that batch."""
    unapplied = added.join(stored, [*_KEY, "batch_id"], "left_anti")
    sums = (F.sum(name).alias(name) for name in _TOTALS)
    return (
        union(stored, unapplied)
        .groupBy(_KEY)
        .agg(*sums, F.max("batch_id").alias("batch_id"))
    )
