"""Write directory trees with data-driven file names from the executors, since Spark's writers cannot name files.

Each file has a logical ``path`` and a physical ``stored_path``, which are usually equal. A path that file systems
cannot store is written under its hash in ``RELOCATED_DIR``, with a sidecar file from which listings restore the path.
"""

import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from copy import copy
from io import BufferedReader
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopline import storage
from hopline.functions import paths
from hopline.plans.balance import repartition_by_keys, hint_shuffle_hash

BLOCK_BYTES = 8 << 20
RELOCATED_DIR = "_relocated"

# Length limits that are safe on common file systems, for one path component and for a path relative to the root.
_MAX_NAME_BYTES = 255
_MAX_PATH_BYTES = 3000

# Map Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class Tree:
    """An executor-side handle to a directory, opened from its fully qualified path."""

    def __init__(self, root: str):
        scheme, authority, path = re.fullmatch(
            r"([^:]+):(?://([^/]*))?(.*)", root, re.DOTALL
        ).groups()
        if scheme == "file":
            self._files = fs.LocalFileSystem()
            self._root = path
        else:
            uri = (
                f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority or ''}{quote(path)}"
            )
            self._files, self._root = fs.FileSystem.from_uri(uri)

    def children(self, folder: str) -> list[fs.FileInfo]:
        return self._files.get_file_info(
            fs.FileSelector(f"{self._root}/{folder}".rstrip("/"))
        )

    def holds(self, stored_path: str) -> bool:
        return self._files.get_file_info(f"{self._root}/{stored_path}").is_file

    def open(self, stored_path: str) -> BufferedReader:
        return BufferedReader(
            self._files.open_input_file(f"{self._root}/{stored_path}")
        )

    def read(self, stored_path: str) -> Iterator[bytes]:
        with self.open(stored_path) as file:
            yield from iter_chunks(file)

    def create(self, name: str, chunks: Iterable[bytes]) -> None:
        """Write a new file directly under the root. The write is not atomic, so only ``adopt`` should consume it."""
        self._files.create_dir(self._root)
        with self._files.open_output_stream(
            f"{self._root}/{name}", compression=None
        ) as stream:
            for chunk in chunks:
                stream.write(chunk)

    def adopt(self, staging: "Tree", name: str, path: str, stored_path: str) -> None:
        """Move a completed file into this tree from a staging directory on the same file system."""
        if stored_path != path:
            self.put(f"{stored_path}.path", [path.encode()])
        self._files.create_dir(f"{self._root}/{stored_path}".rpartition("/")[0])
        self._files.move(f"{staging._root}/{name}", f"{self._root}/{stored_path}")

    def put(
        self, path: str, chunks: Iterable[bytes], stored_path: str | None = None
    ) -> None:
        """Write a file to a sibling staging directory, then move it in so the tree never contains a partial file."""
        staging, name = copy(self), uuid.uuid4().hex
        staging._root += ".partial"
        staging.create(name, chunks)
        self.adopt(staging, name, path, stored_path or path)


def _resolve_stored_path(path_col: str, has_conflict: Column) -> Column:
    is_valid = (
        (F.col(path_col) == paths.confine(path_col))
        & F.octet_length(path_col).between(1, _MAX_PATH_BYTES)
        & F.forall(
            F.split(path_col, "/"), lambda name: F.octet_length(name) <= _MAX_NAME_BYTES
        )
        # Hadoop would treat a file named .x.crc as the checksum of x.
        & ~F.col(path_col).rlike(rf"\x00|\A{RELOCATED_DIR}(/|\z)|(\A|/)\.[^/]*\.crc\z")
    )
    digest = F.sha2(path_col, 256)
    relocated_path = F.concat_ws(
        "/", F.lit(RELOCATED_DIR), F.substring(digest, 1, 2), digest
    )
    return F.when(is_valid & ~has_conflict, F.col(path_col)).otherwise(relocated_path)


def with_stored_path(files: DataFrame, path_col: str = "path") -> DataFrame:
    """Add ``stored_path``, relocating paths that escape the root, are too long, or collide with a directory."""
    folders = files.select(
        F.explode(paths.folders_above(path_col)).alias(path_col),
        F.lit(True).alias("_taken"),
    )
    flagged = files.join(hint_shuffle_hash(folders.distinct()), path_col, "left")
    return flagged.select(
        *files.columns,
        _resolve_stored_path(path_col, F.isnotnull("_taken")).alias("stored_path"),
    )


def write_files(files: DataFrame, root: str) -> None:
    """Write each ``(path, content)`` row as a file under ``root``, text as UTF-8. No path may also be a directory."""
    resolved = files.select(
        "path",
        F.col("content").cast("binary"),
        _resolve_stored_path("path", F.lit(False)).alias("stored"),
    )
    for_each_file(
        resolved,
        lambda tree, path, content, stored_path: tree.put(path, [content], stored_path),
        root,
    )


def copy_files(path_mapping: DataFrame, source: str, target: str) -> None:
    """Copy each ``stored_path`` under ``source`` to its ``new_path`` under ``target``."""

    def copy_file(
        source_tree: Tree,
        target_tree: Tree,
        source_path: str,
        path: str,
        stored_path: str,
    ) -> None:
        target_tree.put(path, source_tree.read(source_path), stored_path)

    resolved = with_stored_path(
        path_mapping.selectExpr("stored_path AS origin", "new_path AS path")
    )
    for_each_file(repartition_by_keys(resolved, "path"), copy_file, source, target)


def for_each_file(files: DataFrame, action: Callable[..., None], *roots: str) -> None:
    """Call ``action`` per row on the executors, passing a ``Tree`` per root, then the row's values. It may be retried."""
    roots = [storage.make_folder(files.sparkSession, root) for root in roots]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        trees = list(map(Tree, roots))
        for row in (row for batch in batches for row in zip(*batch.columns)):
            action(*trees, *(value.as_py() for value in row))
        return iter(())

    force_evaluation(files.mapInArrow(process_partition, "done BOOLEAN"))


def iter_chunks(file, chunk_bytes: int = BLOCK_BYTES) -> Iterator[bytes]:
    """Yield the contents of an open binary file in chunks."""
    while chunk := file.read(chunk_bytes):
        yield chunk


def force_evaluation(df: DataFrame) -> None:
    """Evaluate ``df`` for its file-writing side effects. A retried task rewrites the same files."""
    df.write.format("noop").mode("append").save()
