"""Incremental, byte-exact directory mirroring that writes only new or changed files.

Executors compare and copy byte ranges through Arrow file systems, so a large file is split across
tasks. One pass per file then concatenates its ranges and computes the checksum, which cannot be
parallelized. Every target directory has a manifest of its files, with their sizes and checksums.
Target files are never deleted: a file removed from the source is only dropped from the manifest.
"""

from __future__ import annotations

import hashlib
import uuid
from codecs import BOM_UTF8
from collections.abc import Iterable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import asdict, dataclass, replace

import pyarrow as pa
from pyarrow.fs import FileInfo
from pyspark.sql import SparkSession
from pyspark.sql.functions import expr

from vaultloom.session import ship_package
from vaultloom.sources.files import (
    StoredFile,
    arrow_path,
    list_data_files,
    read_json,
    write_json_atomic,
)

_MANIFEST = "_manifest.json"
_CHUNK_BYTES = 8 << 20

# Approximate number of bytes to copy per task, including a fixed open cost for each file.
RANGE_BYTES_CONF = "spark.vaultloom.copyRangeBytes"
_DEFAULT_RANGE_BYTES = 256 << 20
_OPEN_COST_BYTES = 4 << 20

# `state` is the source file's modification time, captured after reading the range.
_COPIED_RANGE_SCHEMA = (
    "target string, offset long, length long, path string, state string"
)


@dataclass(frozen=True)
class ManifestEntry:
    """Metadata for a mirrored file. `marked` is true if the file starts with a byte order mark.

    `action` is the last run's outcome: 'new', 'replaced' or 'unchanged'. `seen` records the size
    and modification time of source and target at that run; neither is reread while these match.
    """

    byte_count: int
    sha256: str
    marked: bool
    action: str = "new"
    seen: str = ""


def read_manifest(
    spark: SparkSession, target_dir: str
) -> dict[str, ManifestEntry] | None:
    """Return a directory's manifest entries by file name, or None if it has no manifest."""
    entries = read_json(spark, f"{target_dir}/{_MANIFEST}")
    return (
        None
        if entries is None
        else {name: ManifestEntry(**entry) for name, entry in entries.items()}
    )


def mirror(
    spark: SparkSession, sources: Mapping[str, str]
) -> dict[str, dict[str, ManifestEntry]]:
    """Sync each source's files to its target directory and return the updated manifests.

    `sources` maps each fully qualified target directory to a source directory or file. Files keep
    their names and are written atomically.
    """
    source_files = {
        target_dir: list_data_files(spark, source)
        for target_dir, source in sources.items()
    }
    old_manifests = {
        target_dir: read_manifest(spark, target_dir) or {} for target_dir in sources
    }
    files_to_copy = {}
    for target_dir, files in source_files.items():
        target_files = list_data_files(spark, target_dir)
        old_manifest = old_manifests[target_dir]
        for name, file in files.items():
            if name not in old_manifest or old_manifest[name].seen != _file_signature(
                file, target_files.get(name)
            ):
                files_to_copy[f"{target_dir}/{name}"] = file
    copied_entries = _copy_all(spark, files_to_copy) if files_to_copy else {}

    manifests = {target_dir: {} for target_dir in sources}
    for target_dir, manifest in manifests.items():
        target_files = list_data_files(spark, target_dir)
        for name, file in source_files[target_dir].items():
            old_entry = old_manifests[target_dir].get(name)
            entry = copied_entries.get(f"{target_dir}/{name}", old_entry)
            action = (
                "new"
                if not old_entry
                else "unchanged" if old_entry.sha256 == entry.sha256 else "replaced"
            )
            manifest[name] = replace(
                entry, action=action, seen=_file_signature(file, target_files[name])
            )
        entries = {name: asdict(entry) for name, entry in manifest.items()}
        write_json_atomic(spark, f"{target_dir}/{_MANIFEST}", entries)
    return manifests


def _file_signature(source_file: StoredFile, target_file: StoredFile | None) -> str:
    return " ".join(
        f"{file.size}@{file.modified}" for file in (source_file, target_file) if file
    )


def _copy_all(
    spark: SparkSession, files_to_copy: Mapping[str, StoredFile]
) -> dict[str, ManifestEntry]:
    """Copy each source file to its target and return a manifest entry per target path."""
    ship_package(spark)
    range_bytes = int(spark.conf.get(RANGE_BYTES_CONF, str(_DEFAULT_RANGE_BYTES)))
    ranges = [
        {
            "target": target,
            "source": path,
            "size": size,
            "offset": offset,
            "length": length,
        }
        for target, (path, size, _) in files_to_copy.items()
        for offset, length in _split_byte_range(0, size, range_bytes) or [(0, 0)]
    ]
    num_tasks = (
        1
        + sum(file.size + _OPEN_COST_BYTES for file in files_to_copy.values())
        // range_bytes
    )

    with _temp_folders(
        {target.rpartition("/")[0] for target in files_to_copy}
    ) as temp_dir_name:

        def copy_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                pieces = [
                    _copy_range(temp_dir_name, **row) for row in batch.to_pylist()
                ]
                yield pa.RecordBatch.from_pylist(pieces)

        def assemble_files(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                file_stats = [
                    _assemble_ranges(temp_dir_name, **row) for row in batch.to_pylist()
                ]
                yield pa.RecordBatch.from_pylist(file_stats)

        stats_df = (
            spark.createDataFrame(pa.Table.from_pylist(ranges))
            .repartitionByRange(min(num_tasks, len(ranges)), "target", "offset")
            .mapInArrow(copy_ranges, _COPIED_RANGE_SCHEMA)
            .repartition(min(num_tasks, len(files_to_copy)), "target")
            .groupBy("target")
            .agg(
                expr(
                    "sort_array(collect_list(struct(offset, length, path, state))) AS pieces"
                )
            )
            .mapInArrow(
                assemble_files,
                "target string, byte_count long, sha256 string, marked boolean",
            )
        )
        return {target: ManifestEntry(*stats) for target, *stats in stats_df.collect()}


@contextmanager
def _temp_folders(folders: Iterable[str]) -> Iterator[str]:
    """Create a hidden temp directory in each of `folders`, yield its name and clean up on exit."""
    temp_dir_name = f".{uuid.uuid4().hex}.parts"
    with ExitStack() as cleanup_stack:
        for folder in folders:
            fs, temp_dir = arrow_path(f"{folder}/{temp_dir_name}")
            fs.create_dir(temp_dir)
            cleanup_stack.callback(fs.delete_dir, temp_dir)
        yield temp_dir_name


def _copy_range(
    temp_dir_name: str, target: str, source: str, size: int, offset: int, length: int
) -> dict:
    """Copy a byte range to a temp file. The returned `path` is empty if `target` already matches."""
    is_unchanged = _get_file_info(target).size == size and all(
        old == new
        for old, new in zip(
            _read_chunks(target, offset, length), _read_chunks(source, offset, length)
        )
    )
    path = "" if is_unchanged else _temp_file_path(temp_dir_name, target)
    if path:
        with _open_output_stream(path) as output:
            for chunk in _read_chunks(source, offset, length):
                output.write(chunk)
    source_info = _get_file_info(source)
    if source_info.size != size:
        raise OSError(f"{source} changed while it was copied")
    mtime = str(source_info.mtime_ns)
    return {
        "target": target,
        "offset": offset,
        "length": length,
        "path": path,
        "state": mtime,
    }


def _assemble_ranges(temp_dir_name: str, target: str, pieces: list[dict]) -> dict:
    """Concatenate copied and unchanged ranges into `target`, computing stats in the same pass."""
    if len({piece["state"] for piece in pieces}) > 1:
        raise OSError(f"the source of {target} changed while it was copied")

    def iter_chunks() -> Iterator[bytes]:
        for piece in pieces:
            path_and_offset = (
                (piece["path"], 0) if piece["path"] else (target, piece["offset"])
            )
            yield from _read_chunks(*path_and_offset, piece["length"])

    if not any(piece["path"] for piece in pieces):
        return {"target": target, **_compute_file_stats(iter_chunks())}
    temp_path = _temp_file_path(temp_dir_name, target)
    with _open_output_stream(temp_path) as output:
        stats = _compute_file_stats(iter_chunks(), output)
    fs, fs_path = arrow_path(target)
    fs.move(arrow_path(temp_path)[1], fs_path)
    return {"target": target, **stats}


def _compute_file_stats(
    chunks: Iterable[bytes], output: pa.NativeFile | None = None
) -> dict:
    digest, size, header = hashlib.sha256(), 0, b""
    for chunk in chunks:
        if output is not None:
            output.write(chunk)
        digest.update(chunk)
        size = size + len(chunk)
        header = header + chunk[: len(BOM_UTF8) - len(header)]
    return {
        "byte_count": size,
        "sha256": digest.hexdigest(),
        "marked": header == BOM_UTF8,
    }


def _split_byte_range(offset: int, length: int, step: int) -> list[tuple[int, int]]:
    """Split a byte range into consecutive (offset, length) ranges of at most `step` bytes."""
    end = offset + length
    return [(start, min(step, end - start)) for start in range(offset, end, step)]


def _read_chunks(path: str, offset: int, length: int) -> Iterator[bytes]:
    fs, fs_path = arrow_path(path)
    with fs.open_input_file(fs_path) as file:
        for start, num_bytes in _split_byte_range(offset, length, _CHUNK_BYTES):
            if len(chunk := file.read_at(num_bytes, start)) < num_bytes:
                raise OSError(f"{path} changed while it was copied")
            yield chunk


def _get_file_info(path: str) -> FileInfo:
    fs, fs_path = arrow_path(path)
    return fs.get_file_info(fs_path)


def _temp_file_path(temp_dir_name: str, target: str) -> str:
    return f"{target.rpartition('/')[0]}/{temp_dir_name}/.{uuid.uuid4().hex}.part"


def _open_output_stream(path: str) -> pa.NativeFile:
    fs, fs_path = arrow_path(path)
    return fs.open_output_stream(fs_path, compression=None)
