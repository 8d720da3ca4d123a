"""Reference implementations that process feeds and archives file by file using the standard library."""

import csv
import hashlib
import io
import re
import zipfile
from pathlib import Path

from tests.support.dataset import Dataset

COLUMNS = {
    "stops": ["stop_id", "stop_name", "stop_lon", "stop_lat"],
    "trips": ["trip_id", "route_id", "direction_id", "route_type"],
    "stop_times": [
        "trip_id",
        "arrival_time",
        "departure_time",
        "stop_id",
        "stop_sequence",
    ],
}


def normalise_path(path: str) -> str:
    return "/".join(part for part in path.split("/") if part not in ("", ".", ".."))


def compute_fingerprint(content: bytes) -> dict:
    return {"n_bytes": len(content), "sha256": hashlib.sha256(content).hexdigest()}


def unzip(content: bytes | None) -> dict[str, bytes] | None:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        files = {
            normalise_path(entry.filename): archive.read(entry)
            for entry in archive.infolist()
            if not entry.is_dir()
        }
    except zipfile.BadZipFile:
        return None
    return {name: content for name, content in files.items() if name}


def get_latest_successful_download(dataset: Dataset, url: str) -> dict | None:
    successful_downloads = [
        row
        for row in dataset.rows("feed_downloads")
        if row["url"] == url and row["status"] == 200
    ]
    return max(
        successful_downloads,
        key=lambda row: (row["fetched_at"], row["download_id"]),
        default=None,
    )


def expected_harvest(
    dataset: Dataset, links: list[dict], resources: list[dict]
) -> dict[str, tuple[int, bytes]]:
    """Map each path in the harvested file tree to its expected download id and content."""
    dataset_urls = {link["dataset_url"] for link in links}
    tree = {}
    for resource in sorted(
        resources, key=lambda resource: (resource["page_url"], resource["pos"])
    ):
        download = get_latest_successful_download(dataset, resource["download_url"])
        if download and resource["page_url"] in dataset_urls:
            for member, content in (unzip(download["content"]) or {}).items():
                tree[
                    normalise_path(
                        f"{resource['dataset']}/{resource['resource']}/{member}"
                    )
                ] = (download["download_id"], content)
    return tree


def get_feed_texts(dataset: Dataset) -> dict[str, str]:
    return {row["path"]: row["content"] for row in dataset.rows("feed_files")}


def read_file_tree(root: Path) -> dict[str, bytes]:
    """Read all files under ``root``. Relocated files are keyed by the original path in their ``.path`` sidecar."""
    files = {
        str(file.relative_to(root)): file.read_bytes()
        for file in root.rglob("*")
        if file.is_file()
    }
    for sidecar_path in [
        path for path in files if re.fullmatch(r"_relocated/.*\.path", path)
    ]:
        files[files.pop(sidecar_path).decode()] = files.pop(
            sidecar_path.removesuffix(".path")
        )
    return files


def filter_storable_files(files: dict[str, str | bytes]) -> dict[str, str | bytes]:
    """Return the files whose path components all fit the filesystem's 255-byte name limit."""
    return {
        path: content
        for path, content in files.items()
        if max(map(len, path.encode().split(b"/"))) <= 255
    }


def write_file_tree(root: Path, files: dict[str, str | bytes]) -> str:
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root)


def group_texts_by_feed(texts: dict[str, str]) -> dict[str, dict[str, str]]:
    """Group file contents by feed directory, then by table name."""
    feed_dirs = {
        path.rpartition("/")[0]
        for path in texts
        if re.search(r"/stop_times\.(txt|csv)\Z", path)
    }
    return {
        feed_dir: {
            table: texts[path]
            for table in COLUMNS
            for path in (f"{feed_dir}/{table}.csv", f"{feed_dir}/{table}.txt")
            if path in texts
        }
        for feed_dir in feed_dirs
    }


def split_csv(text: str) -> tuple[list[str], list[list[str]]]:
    lines = [
        line.removesuffix("\r") for line in text.removeprefix("\ufeff").split("\n")
    ]
    header, *records = [next(csv.reader([line])) for line in lines if line] or [[]]
    return [name.strip(" ") for name in header], records


def parse_feed_tables(texts: dict[str, str]) -> dict[str, list[dict]]:
    tables = {table: [] for table in COLUMNS}
    for feed_id, files in group_texts_by_feed(texts).items():
        for table, text in files.items() if len(files) == len(COLUMNS) else ():
            header, records = split_csv(text)
            for record in records:
                values = dict(reversed(list(zip(header, record))))
                tables[table].append(
                    {
                        "feed_id": feed_id,
                        **{name: values.get(name) or None for name in COLUMNS[table]},
                    }
                )
    return tables


def build_feed_dataset(base: Dataset, data_dir: Path, texts: dict[str, str]) -> Dataset:
    """Return a copy of ``base`` with its stops, trips and stop times replaced by the complete feeds in ``texts``."""
    tables = parse_feed_tables(texts)
    for row in tables["stop_times"]:
        row["stop_sequence"] = (
            int(row["stop_sequence"])
            if re.fullmatch("[0-9]{1,9}", row["stop_sequence"] or "")
            else None
        )
    return base.replacing(data_dir, **tables)
