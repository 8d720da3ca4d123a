"""Store token ids in raw binary shards, with a minimal perfect hash index for constant-time lookup by key.

A store is a directory with the following files. All numbers in them are little-endian.

``shards/<n>.ids``
    Raw token ids, 16-bit if the vocabulary fits and 32-bit otherwise. Documents are sorted by ``doc_id`` across the
    shards, so a trainer can memory-map the files and read them as one stream.
``index/<n>.mph``
    One hash partition of the index: the key count as uint64, the ``perfect_hash`` pilots, and one ``RECORD_DTYPE``
    record per slot. Each record stores a 64-bit fingerprint instead of its key, which is used to reject unknown keys.
``keys``
    A Parquet table of all ``(doc_id, copy)`` keys. Only needed for full scans.
``store.json``
    The ``StoreLayout``. It is written last as a commit marker, so a directory without it is not a valid store.

``copy`` is a zero-based index over the rows that share a ``doc_id``, ordered by text hash, so duplicate rows are all
stored. Null ids sort first. A null or empty text is stored as just the end id, and an empty table produces an empty
store.
"""

import hashlib
import json
import math
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hopline import storage
from hopline.llm import perfect_hash
from hopline.llm.encoders import (
    Encoder,
    id_type,
    pack_binary_array,
    unpack_binary_array,
)
from hopline.plans import ordered
from hopline.plans.packed import offsets
from hopline.plans.scratch import materialize, measure, scratch_scope
from hopline.sources.file_tree import BLOCK_BYTES, Tree, force_evaluation

# A document's location. ``offset`` is its token offset within the shard, and ``start`` within the whole store.
_LOCATION_FIELDS = [
    ("shard", "<i4"),
    ("offset", "<i8"),
    ("start", "<i8"),
    ("n_tokens", "<i8"),
]
RECORD_DTYPE = np.dtype([("fingerprint", "<u8"), *_LOCATION_FIELDS])

# The SHA-256 digest of a key, split into four independent hashes.
_DIGEST_DTYPE = np.dtype(
    [
        ("part", ">u4"),
        ("unused", ">u4"),
        ("bucket", "<u8"),
        ("slot", "<u8"),
        ("fingerprint", "<u8"),
    ]
)
_COUNT_DTYPE = np.dtype("<u8")

# Target number of tokens per read task. Tokens are assigned to tasks in contiguous stripes.
_TOKENS_PER_READ_TASK = 128 << 20
_STRIPE_BITS = 18

_KEY_SCHEMA = "doc_id BIGINT, copy BIGINT"
_LOCATION_SCHEMA = (
    f"{_KEY_SCHEMA}, shard INT, offset BIGINT, start BIGINT, n_tokens BIGINT"
)


@dataclass(frozen=True)
class StoreLayout:
    id_type: str
    end_id: int
    n_documents: int
    n_tokens: int
    n_index_parts: int


@dataclass(frozen=True)
class TokenStore:
    """Reader for a committed store at a fully qualified path. ``get`` works in any process, without Spark."""

    folder: str
    layout: StoreLayout

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "TokenStore":
        layout = StoreLayout(
            **json.loads(storage.read_text(spark, f"{folder}/store.json"))
        )
        return cls(storage.qualify_path(spark, folder), layout)

    def get(self, doc_id: int | None, copy: int = 0) -> np.ndarray | None:
        """Return a document's token ids, or None if not found. Takes four small reads: count, pilot, record and ids."""
        key = f"{copy}" if doc_id is None else f"{doc_id}:{copy}"
        digest = np.frombuffer(hashlib.sha256(key.encode()).digest(), _DIGEST_DTYPE)
        with Tree(self.folder).open(
            _index_path(digest["part"][0] % self.layout.n_index_parts)
        ) as file:
            n_keys = int(_read_array(file, 0, _COUNT_DTYPE)[0])
            if not n_keys:
                return None
            (bucket,) = perfect_hash.compute_buckets(digest["bucket"], n_keys)
            pilot = _read_array(file, _pilot_offset(bucket), perfect_hash.PILOT_DTYPE)
            (slot,) = perfect_hash.compute_slots(digest["slot"], pilot, n_keys)
            (record,) = _read_array(file, _record_offset(slot, n_keys), RECORD_DTYPE)
        if record["fingerprint"] != digest["fingerprint"][0]:
            return None
        with Tree(self.folder).open(_shard_path(record["shard"])) as file:
            return self._ids(file, record["offset"], record["n_tokens"])

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the ``(doc_id, copy)`` key of every stored document."""
        return spark.read.schema(_KEY_SCHEMA).parquet(
            storage.literal(f"{self.folder}/keys")
        )

    def locate(self, keys: DataFrame) -> DataFrame:
        """Look up the location of each distinct ``(doc_id, copy)``. ``copy`` defaults to 0; unknown keys are dropped."""
        copy = F.col("copy") if "copy" in keys.columns else F.lit(0)
        lookup_keys = keys.select(
            F.col("doc_id").cast("long"), copy.cast("long").alias("copy")
        ).where("copy >= 0")
        digests = _with_digest(lookup_keys.distinct(), self.layout.n_index_parts)
        return (
            digests.repartition("part")
            .sortWithinPartitions("part")
            .mapInArrow(self._look_up, _LOCATION_SCHEMA)
        )

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Return the output of ``locate`` with an ``ids`` column of little-endian uint32 token ids."""
        locations = self.locate(keys)
        # Location rows are tiny compared to the tokens they point to, so derive the task count from the store size.
        n_tasks = _task_count(
            keys.sparkSession, self.layout.n_tokens, _TOKENS_PER_READ_TASK
        )
        partitioned = locations.repartition(
            n_tasks, "shard", F.shiftright("offset", _STRIPE_BITS)
        )
        return partitioned.sortWithinPartitions("shard", "offset").mapInArrow(
            self._load, f"{_LOCATION_SCHEMA}, ids BINARY"
        )

    def scan(self, spark: SparkSession) -> DataFrame:
        """Fetch every document in the store."""
        return self.fetch(self.keys(spark))

    def _look_up(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for partition_id, key_batches in _group_sorted_batches(batches, "part"):
            with Tree(self.folder).open(_index_path(partition_id)) as file:
                n_keys = int(_read_array(file, 0, _COUNT_DTYPE)[0])
                pilots = _read_array(
                    file,
                    _pilot_offset(0),
                    perfect_hash.PILOT_DTYPE,
                    perfect_hash.bucket_count(n_keys),
                )
                records = _read_array(
                    file, _record_offset(0, n_keys), RECORD_DTYPE, n_keys
                )
            for batch in key_batches if n_keys else ():
                digests, _ = unpack_binary_array(batch["digest"], _DIGEST_DTYPE)
                candidates = records[_lookup_slots(digests, pilots, n_keys)]
                locations = {
                    name: np.ascontiguousarray(candidates[name])
                    for name, _ in _LOCATION_FIELDS
                }
                results = pa.record_batch(
                    {"doc_id": batch["doc_id"], "copy": batch["copy"], **locations}
                )
                yield results.filter(
                    candidates["fingerprint"] == digests["fingerprint"]
                )

    def _load(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, location_batches in _group_sorted_batches(batches, "shard"):
            with Tree(self.folder).open(_shard_path(shard)) as file:
                for batch in location_batches:
                    block_ids = np.cumsum(batch["n_tokens"]) // (BLOCK_BYTES // 4)
                    for _, block in _split(batch, block_ids):
                        lengths = block["n_tokens"].to_numpy()
                        ids = [
                            self._ids(file, *location)
                            for location in zip(block["offset"].to_numpy(), lengths)
                        ]
                        yield block.append_column(
                            "ids",
                            pack_binary_array(
                                np.concatenate(ids, dtype="<u4"), offsets(lengths)
                            ),
                        )

    def _ids(self, file, offset: int, n_tokens: int) -> np.ndarray:
        dtype = np.dtype(self.layout.id_type)
        return _read_array(file, offset * dtype.itemsize, dtype, n_tokens)


def write_token_store(
    docs: DataFrame,
    encoder: Encoder,
    end_id: int,
    folder: str,
    shard_text_bytes: int = 256 << 20,
    keys_per_partition: int = 250_000,
) -> TokenStore:
    """Tokenize each row's full text, append ``end_id``, and write a store to ``folder``, which must not exist.

    Texts are shuffled once, range-partitioned by ``doc_id`` into partitions of about ``shard_text_bytes``, and each
    partition is streamed into a shard by one task. Each index task handles about ``keys_per_partition`` keys,
    regardless of id skew. File writes are atomic, and task retries are idempotent.
    """
    spark = docs.sparkSession
    if storage.exists(spark, folder):
        raise FileExistsError(f"{folder} exists already; use a new folder.")
    root = storage.make_folder(spark, folder)
    dtype = id_type(max(encoder.n_ids, end_id + 1))
    texts = docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit(""))
    ).toDF("doc_id", "text")
    n_rows, n_bytes = texts.selectExpr(
        "count(*)", "coalesce(sum(octet_length(text) + 8L), 0)"
    ).first()
    n_partitions = max(1, math.ceil(n_rows / keys_per_partition))

    with scratch_scope(spark):
        shard_locations = _write_shards(
            texts,
            _task_count(spark, n_bytes, shard_text_bytes),
            encoder,
            end_id,
            dtype,
            root,
        )
        shard_locations, metrics = measure(
            shard_locations,
            n_rows=F.count("*"),
            n_tokens=F.expr("coalesce(sum(n_tokens), 0)"),
        )
        if metrics["n_rows"] != n_rows:
            raise RuntimeError(
                f"The input changed while it was read: {metrics['n_rows']} of {n_rows} rows were written."
            )
        locations = materialize(_compute_locations(shard_locations))
        _write_index(locations, n_partitions, root)
        locations.select("doc_id", "copy").write.parquet(f"{root}/keys")
    layout = StoreLayout(dtype.str, end_id, n_rows, metrics["n_tokens"], n_partitions)
    storage.write_text(spark, f"{root}/store.json", json.dumps(asdict(layout)))
    return TokenStore(root, layout)


def _write_shards(
    texts: DataFrame,
    n_shards: int,
    encoder: Encoder,
    end_id: int,
    dtype: np.dtype,
    root: str,
) -> DataFrame:
    """Return ``(doc_id, shard, offset, n_tokens)`` per row. Evaluating the result writes the shards as a side effect."""

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        doc_ids = [pa.array([], pa.int64())]
        lengths = [np.zeros(0, np.int64)]

        def iter_shard_bytes() -> Iterator[bytes]:
            for batch in batches:
                # Force a copy, since a view would also keep the batch's texts in memory.
                doc_ids.append(pa.concat_arrays([batch["doc_id"], doc_ids[0]]))
                for ids in encoder.encode(batch["text"]):
                    lengths.append(np.diff(ids.offsets) + 1)
                    yield np.insert(
                        ids.values.to_numpy().astype(dtype), ids.offsets[1:], end_id
                    ).tobytes()

        Tree(root).put(_shard_path(shard), iter_shard_bytes())
        n_tokens = np.concatenate(lengths)
        columns = [
            pa.concat_arrays(doc_ids),
            np.full(len(n_tokens), shard, np.int32),
            offsets(n_tokens)[:-1],
            n_tokens,
        ]
        yield pa.record_batch(columns, names=["doc_id", "shard", "offset", "n_tokens"])

    # The row id lets a partition boundary fall between duplicate rows, whose relative order does not matter.
    sort_keys = ["doc_id", "text_hash", "row"]
    keyed = texts.withColumns(
        {"text_hash": F.xxhash64("text"), "row": F.monotonically_increasing_id()}
    )
    sorted_texts = (
        keyed.repartitionByRange(n_shards, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(texts.columns)
    )
    return sorted_texts.mapInArrow(
        write_shard, "doc_id BIGINT, shard INT, offset BIGINT, n_tokens BIGINT"
    )


def _compute_locations(shard_locations: DataFrame) -> DataFrame:
    """Add ``copy`` and ``start``. The unpartitioned window only sees one row per shard, i.e. one per write task."""
    shard_sizes = shard_locations.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    shard_starts = shard_sizes.select(
        "shard",
        (F.sum("size").over(Window.orderBy("shard")) - F.col("size")).alias("before"),
    )
    keyed = shard_locations.withColumn("id", F.struct("doc_id"))
    numbered = ordered.scan(
        keyed, ["id"], ["shard", "offset"], number=ordered.row_number()
    )
    return numbered.join(shard_starts, "shard").selectExpr(
        "doc_id",
        "number - 1 AS copy",
        "shard",
        "offset",
        "before + offset AS start",
        "n_tokens",
    )


def _write_index(locations: DataFrame, n_partitions: int, root: str) -> None:
    def write_partition(partition: pa.Table, keys: pa.Table) -> pa.Table:
        digests, _ = unpack_binary_array(keys["digest"].combine_chunks(), _DIGEST_DTYPE)
        pilots = perfect_hash.find_pilots(digests["bucket"], digests["slot"])
        records = np.zeros(len(keys), RECORD_DTYPE)
        slots = _lookup_slots(digests, pilots, len(keys))
        records["fingerprint"][slots] = digests["fingerprint"]
        for name, _ in _LOCATION_FIELDS:
            records[name][slots] = keys[name].to_numpy()
        sections = (np.array(len(keys), _COUNT_DTYPE), pilots, records)
        Tree(root).put(
            _index_path(partition["part"][0].as_py()),
            (array.tobytes() for array in sections),
        )
        return partition

    # Cogroup with all partition ids so that empty partitions also get an index file.
    partitions = locations.sparkSession.range(n_partitions).toDF("part")
    force_evaluation(
        partitions.groupBy("part")
        .cogroup(_with_digest(locations, n_partitions).groupBy("part"))
        .applyInArrow(write_partition, "part BIGINT")
    )


def _with_digest(keys: DataFrame, n_partitions: int) -> DataFrame:
    digest = F.sha2(F.concat_ws(":", "doc_id", "copy"), 256)
    partition_id = F.conv(F.left(digest, F.lit(8)), 16, 10).cast("long") % n_partitions
    return keys.withColumns({"digest": F.unhex(digest), "part": partition_id})


def _lookup_slots(digests: np.ndarray, pilots: np.ndarray, n_keys: int) -> np.ndarray:
    return perfect_hash.compute_slots(
        digests["slot"],
        pilots[perfect_hash.compute_buckets(digests["bucket"], n_keys)],
        n_keys,
    )


def _task_count(spark: SparkSession, size: int, size_per_task: int) -> int:
    return max(spark.sparkContext.defaultParallelism, math.ceil(size / size_per_task))


def _shard_path(shard: int) -> str:
    return f"shards/{shard:07d}.ids"


def _index_path(partition_id: int) -> str:
    return f"index/{partition_id:07d}.mph"


def _pilot_offset(bucket: int) -> int:
    return _COUNT_DTYPE.itemsize + bucket * perfect_hash.PILOT_DTYPE.itemsize


def _record_offset(slot: int, n_keys: int) -> int:
    return (
        _pilot_offset(perfect_hash.bucket_count(n_keys)) + slot * RECORD_DTYPE.itemsize
    )


def _read_array(file, byte_offset: int, dtype: np.dtype, count: int = 1) -> np.ndarray:
    """Read ``count`` values starting at ``byte_offset``. Raises if the file is too short."""
    file.seek(int(byte_offset))
    return np.frombuffer(file.read(int(count) * dtype.itemsize), dtype, int(count))


def _split(
    batch: pa.RecordBatch, sorted_keys: np.ndarray
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield ``(key, batch slice)`` for each run of equal values in ``sorted_keys``."""
    for key, start, length in zip(
        *np.unique(sorted_keys, return_index=True, return_counts=True)
    ):
        yield int(key), batch.slice(start, length)


def _group_sorted_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group rows by ``column`` into ``(key, batches)`` pairs. The input must be sorted by that column."""
    slices = (
        keyed_slice
        for batch in batches
        for keyed_slice in _split(batch, batch[column].to_numpy())
    )
    return (
        (key, map(itemgetter(1), group))
        for key, group in groupby(slices, itemgetter(0))
    )
