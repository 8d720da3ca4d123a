"""Resumable job output folders made up of stages. An uncommitted stage is treated as missing."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hopline import storage
from hopline.plans.fingerprints import compute_fingerprints, observe_fingerprint
from hopline.plans.scratch import scratch_scope


def read_tables(
    spark: SparkSession, paths: Sequence[str], schema: str | StructType
) -> DataFrame:
    """Read zero or more Parquet directories that share a schema into one DataFrame."""
    if not paths:
        return spark.createDataFrame([], schema).limit(0)
    return (
        spark.read.schema(schema)
        .option("recursiveFileLookup", "true")
        .parquet(*map(storage.literal, paths))
    )


class OutputFolder:
    """The output folder of one job. Rerunning the job on it resumes from the first incomplete stage.

    On first use, ``_job.json`` records the job's parameters, the fingerprints of its ``inputs``, and any pre-existing
    entries, which are never overwritten. A rerun must use the same parameters and inputs, so that stages from
    different runs are not mixed. A job that overwrites all its results on every run passes no inputs.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        inputs: Sequence[DataFrame | str] = (),
        **parameters,
    ):
        if inputs:
            parameters["inputs"] = compute_fingerprints(spark, inputs)
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        manifest_path = self.path("_job.json")
        existing_names = storage.list_child_names(spark, self.folder)
        manifest_json = (
            storage.read_text(spark, manifest_path)
            if "_job.json" in existing_names
            else ""
        )
        if not manifest_json:
            manifest_json = json.dumps(
                {"parameters": parameters, "found": existing_names}
            )
            storage.write_text(spark, manifest_path, manifest_json)
        manifest = json.loads(manifest_json)
        if manifest["parameters"] != parameters:
            raise ValueError(
                f"{folder} was started with {manifest['parameters']}, not {parameters}; use a new folder."
            )
        self._foreign = manifest["found"]

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def target(self, name: str) -> str:
        """Return the write path for ``name``, raising if it falls under an entry that predates the job."""
        if name.partition("/")[0] in self._foreign:
            raise FileExistsError(
                f"{self.path(name)} was not written by this job; use a new folder."
            )
        return self.path(name)

    def write(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite a table and return a DataFrame that reads it back. JSON output omits null fields."""
        path = self.target(name)
        writer = (
            df.write.mode("overwrite").format(file_format).partitionBy(*partition_by)
        )
        writer.options(partitionOverwriteMode="static", ignoreNullFields="true").save(
            path
        )
        written_df = (
            self.spark.read.schema(df.schema)
            .format(file_format)
            .load(storage.literal(path))
        )
        return written_df.select(df.columns) if partition_by else written_df

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(storage.literal(self.path(name)))

    def is_finished(self, name: str) -> bool:
        return storage.is_committed(self.spark, self.path(name))

    def finished_parts(self, name: str) -> list[str]:
        """Return the sorted names of the committed tables directly under the folder ``name``."""
        return [
            part
            for part in storage.list_child_names(self.spark, self.path(name))
            if self.is_finished(f"{name}/{part}")
        ]

    def read_parts(self, name: str, schema: str) -> DataFrame:
        """Read all committed Parquet tables under the folder ``name``."""
        return read_tables(
            self.spark,
            [self.path(f"{name}/{part}") for part in self.finished_parts(name)],
            schema,
        )

    def stage(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Return a Parquet table, building it only if no previous run committed it."""
        if self.is_finished(name):
            return self.read(name)
        with scratch_scope(self.spark):
            return self.write(name, build())

    def input_stage(self, name: str, df: DataFrame) -> DataFrame:
        """Persist an input as a stage. Its fingerprint is computed during the write, and reruns must match it."""
        fingerprint_path = f"{self.path(name)}/_FINGERPRINT"
        stored_fingerprint = (
            storage.read_text(self.spark, fingerprint_path)
            if storage.exists(self.spark, fingerprint_path)
            else ""
        )
        if not stored_fingerprint:
            observed_df, get_fingerprint = observe_fingerprint(df)
            written_df = self.write(name, observed_df)
            storage.write_text(self.spark, fingerprint_path, get_fingerprint())
            return written_df
        if [stored_fingerprint] != compute_fingerprints(self.spark, [df]):
            raise ValueError(
                f"{self.path(name)} was made from other rows; use a new folder."
            )
        return read_tables(self.spark, [self.path(name)], df.schema)

    def json_stage(self, name: str, build: Callable[[], DataFrame]) -> str:
        """Like ``stage``, but write JSON Lines and return the path."""
        if not self.is_finished(name):
            with scratch_scope(self.spark):
                self.write(name, build(), "json")
        return self.path(name)

    def run_once(self, name: str, action: Callable[[str], object]) -> str:
        """Populate the folder ``name`` with an idempotent action unless a previous run completed it. Return the path."""
        marker_path = self.path(f"_finished_{name}")
        if not storage.exists(self.spark, marker_path):
            with scratch_scope(self.spark):
                action(self.target(name))
            storage.write_text(self.spark, marker_path, "")
        return self.path(name)
