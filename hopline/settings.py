"""Size limits, read from the Spark session configuration.

Limits never affect results. Each one only selects between two exact execution strategies, except
``MAX_PASSES``, which raises an error when a search does not converge.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ConfigLimit:
    """A positive integer limit that can be overridden with ``--conf key=value``."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be positive, not {value}")
        return value


# Max rows per group that a single window task may sort. Larger groups are range-partitioned.
WINDOW_ROWS = ConfigLimit("spark.hopline.maxWindowRows", 1_000_000)

# Max rows per group to sort in memory when collecting an array. Larger groups are sorted in ranges.
COLLECTED_ROWS = ConfigLimit("spark.hopline.maxCollectedRows", 100_000)

# Max search-area grid cells to broadcast. Above this, a shuffle join is used.
BROADCAST_CELLS = ConfigLimit("spark.hopline.maxBroadcastCells", 200_000)

# Max (corridor, nearby stop) pairs to test individually. Above this, stops are counted on a multi-resolution grid.
CORRIDOR_TESTS = ConfigLimit("spark.hopline.maxCorridorTests", 1_000_000_000)

# Max files to read from a directory tree for which Spark's text source may list the tree, which it does via the driver.
LISTED_FILES = ConfigLimit("spark.hopline.maxListedFiles", 5_000)

# Max size of a file that a task reads whole in trees above LISTED_FILES. Only larger files go to the text source.
WHOLE_FILE_BYTES = ConfigLimit("spark.hopline.maxWholeFileBytes", 4 << 20)

# Max places to get one directory each, since the driver commits and lists them all. Above this, they share sorted files.
PLACE_FOLDERS = ConfigLimit("spark.hopline.maxPlaceFolders", 1_000)

# Max bytes of file names and headers to broadcast when joining to the files' lines. Above this, the optimizer decides.
BROADCAST_BYTES = ConfigLimit("spark.hopline.maxBroadcastBytes", 64 << 20)

# Max in-memory bytes of dangling foreign keys to broadcast. Above this, a shuffle join is used.
BROADCAST_KEY_BYTES = ConfigLimit("spark.hopline.maxBroadcastKeyBytes", 64 << 20)

# Max rows in a materialized table for the optimizer to consider a broadcast join. Above this, a shuffle join is used.
BROADCAST_ROWS = ConfigLimit("spark.hopline.maxBroadcastRows", 100_000)

# Max versions of a keyed table to merge on read. The next upsert triggers compaction.
TABLE_VERSIONS = ConfigLimit("spark.hopline.maxTableVersions", 32)

# Max rows per join key in a many-to-many join. Hot keys above this are salted.
JOIN_KEY_ROWS = ConfigLimit("spark.hopline.maxJoinKeyRows", 5_000)

# Max nodes and edges of one graph that a task may hold. Larger graphs are tiled or contracted.
GRAPH_SIZE = ConfigLimit("spark.hopline.maxTaskGraphSize", 250_000)

# Edges per tile of a large graph, and max nodes per place for snapping points in a single step.
# Smaller tiles make short searches cheaper and long searches more expensive.
TILE_SIZE = ConfigLimit("spark.hopline.tileSize", 25_000)

# Max searches per batch. A place with more searches is split across multiple batches.
BATCH_SEARCHES = ConfigLimit("spark.hopline.maxBatchSearches", 256)

# Max stop nodes, and max rows (departures and scope members), per batch of journey searches. Larger batches
# fall back to join-based routing.
BATCH_NODES = ConfigLimit("spark.hopline.maxBatchNodes", 4_000)
BATCH_ROWS = ConfigLimit("spark.hopline.maxBatchRows", 2_000_000)

# Max iterations of an iterative join, after which it fails instead of returning a partial result.
MAX_PASSES = ConfigLimit("spark.hopline.maxPasses", 10_000)
