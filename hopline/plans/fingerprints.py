"""Table fingerprints that are independent of row order and partitioning, with a negligible chance of collision.

A fingerprint is the row count and the sum of the row hashes. It is collected as an observed metric, without a shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from hopline import storage
from hopline.plans.unions import union


def observe_fingerprint(df: DataFrame) -> tuple[DataFrame, Callable[[], str]]:
    """Return ``df`` with an observation attached, and a function that returns its fingerprint once it is written."""
    observation = Observation()
    return (
        df.observe(observation, _aggregate_hashes(_row_hash(df)).alias("rows")),
        lambda: observation.get["rows"],
    )


def compute_fingerprints(
    spark: SparkSession, sources: Sequence[DataFrame | str]
) -> list[str]:
    """Compute the fingerprint of each source in a single job.

    A table path is fingerprinted by the names, sizes and modification times of its files, so no data is read.
    """
    dfs = (
        source if isinstance(source, DataFrame) else _read_file_metadata(spark, source)
        for source in sources
    )
    hashes = [
        df.select(_row_hash(df).alias(f"source_{index}"))
        for index, df in enumerate(dfs)
    ]
    combined = union(*hashes, allow_missing=True)
    observation = Observation()
    aggregates = (
        _aggregate_hashes(F.col(name)).alias(name) for name in combined.columns
    )
    combined.observe(observation, *aggregates).write.format("noop").mode(
        "append"
    ).save()
    return [observation.get[name] for name in combined.columns]


def _read_file_metadata(spark: SparkSession, path: str) -> DataFrame:
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"There is no table {path}")
    return spark.read.load(
        storage.literal(path), "binaryFile", recursiveFileLookup=True
    ).drop("content")


def _row_hash(df: DataFrame) -> Column:
    """Hash each row with a null flag per column, since Spark's hash skips nulls and would lose their position."""
    hash_inputs = []
    for field in df.schema:
        value = F.col(f"`{field.name.replace('`', '``')}`")
        is_nested = isinstance(field.dataType, ArrayType | MapType | StructType)
        hash_inputs += [
            value.isNull(),
            F.to_json(value, {"timeZone": "UTC"}) if is_nested else value,
        ]
    return F.xxhash64(*hash_inputs)


def _aggregate_hashes(hashes: Column) -> Column:
    return F.concat_ws(":", F.count(hashes), F.sum(hashes.cast("decimal(38, 0)")))
