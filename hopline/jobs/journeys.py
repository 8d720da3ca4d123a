"""Jobs that merge and import saved journeys and tag them with zones."""

from pyspark.sql import DataFrame, SparkSession

from hopline.operators.zones import assign_zones
from hopline.plans.scratch import submit_in_background, scratch_scope
from hopline.sources import array_files, file_scans, journey_documents
from hopline.sources.outputs import OutputFolder


def merge_journey_parts(spark: SparkSession, parts_dir: str, output: str) -> DataFrame:
    """Merge the single-journey ``.json`` files directly under ``parts_dir`` into JSON Lines at ``output/journeys``.

    Unreadable files are written to ``output/quarantine``. A rerun overwrites both outputs.
    """
    folder = OutputFolder(spark, output)
    with scratch_scope(spark):
        raw_files = file_scans.read_texts(
            spark, parts_dir, recursive=False, ending=".json"
        ).toDF("path", "body")
        parsed = journey_documents.parse_bodies(raw_files)
        unreadable = journey_documents.filter_unreadable_files(parsed)
        quarantine_future = submit_in_background(
            spark, lambda: folder.write("quarantine", unreadable)
        )
        merged = folder.write(
            "journeys", journey_documents.filter_readable_journeys(parsed), "json"
        )
    quarantine_future.result()
    return merged


def import_merged_journeys(arrays_dir: str, zones: DataFrame, output: str) -> DataFrame:
    """Convert the ``.json`` files in ``arrays_dir``, each an array of journeys, to JSON Lines at ``output/journeys``.

    Each journey is keyed by ``file_name`` and ``journey_no``, and is tagged with its zone. Elements that are not
    objects are written to ``output/quarantine``. A file that is not a single complete array is quarantined with
    ``journey_no`` 0, and none of its elements are imported. A rerun overwrites both outputs.
    """
    spark = zones.sparkSession
    folder = OutputFolder(spark, output)
    with scratch_scope(spark):
        elements = array_files.read_array_elements(spark, arrays_dir).toDF(
            "file_name", "journey_no", "body"
        )
        parsed = journey_documents.parse_bodies(elements)
        folder.write("quarantine", journey_documents.filter_unreadable_files(parsed))
        return folder.write(
            "journeys",
            assign_zones(journey_documents.filter_readable_journeys(parsed), zones),
            "json",
        )


def tag_journey_zones(journeys: DataFrame, zones: DataFrame, output: str) -> DataFrame:
    """Load journeys into the table ``output/loaded``, and write them with their zones to ``output/tagged``.

    The loaded table is immutable, so a restart tags the same rows and reports the same changes. A restart with
    different journeys or zones is rejected.
    """
    folder = OutputFolder(journeys.sparkSession, output, inputs=[zones])
    loaded = folder.input_stage("loaded", journeys)
    return folder.stage("tagged", lambda: assign_zones(loaded, zones))
