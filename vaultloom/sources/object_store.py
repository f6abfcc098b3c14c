"""Read and write named text objects in an object store, and fetch them into a landing directory.

A store is a URI that both Hadoop and Arrow can open, such as `s3a://bucket/exports`; credentials
come from the cluster. An object is the directory `delivery=<number>/object_key=<name>` and may span
many files. A file at the root of the store is treated as an object in delivery 0.
"""

from __future__ import annotations

import logging
from codecs import BOM_UTF8
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from vaultloom.session import ship_package
from vaultloom.sources.files import (
    arrow_path,
    children,
    list_data_files,
    read_first_bytes,
    qualify_path,
)
from vaultloom.sources.mirror import ManifestEntry, mirror, read_manifest

log = logging.getLogger(__name__)

ObjectId = tuple[int, str]

LINE_SCHEMA = "line string, delivery int, object_key string"
DEFAULT_DELIVERY = 0

_DELIVERY_PREFIX = "delivery="
_OBJECT_KEY_PREFIX = "object_key="


@dataclass(frozen=True)
class FetchReport:
    """The result of a fetch: the landed `files` per (delivery, name), and the `missing` objects."""

    files: dict[ObjectId, dict[str, ManifestEntry]]
    missing: list[ObjectId]

    @property
    def fetched(self) -> list[ObjectId]:
        return sorted(self.files)


def object_folder(base_dir: str, delivery: int, name: str) -> str:
    """Return an object's path within a store or landing directory."""
    return f"{base_dir}/{_DELIVERY_PREFIX}{delivery}/{_OBJECT_KEY_PREFIX}{name}"


def write_objects(lines_df: DataFrame, base_dir: str) -> None:
    """Write (delivery, object_key, line) rows as text objects in a new directory."""
    output_df = lines_df.select("delivery", "object_key", "line")
    output_df.write.partitionBy("delivery", "object_key").text(base_dir)


def list_objects(spark: SparkSession, base_dir: str) -> dict[ObjectId, str]:
    """Return the path of every object in a store or landing directory."""
    objects = {}
    for name, path in children(spark, base_dir).items():
        if name.startswith(_DELIVERY_PREFIX):
            delivery = int(name.removeprefix(_DELIVERY_PREFIX))
            for entry, object_path in children(spark, path).items():
                if entry.startswith(_OBJECT_KEY_PREFIX):
                    objects[
                        delivery, unquote(entry.removeprefix(_OBJECT_KEY_PREFIX))
                    ] = object_path
        elif not name.startswith((".", "_")):
            objects[DEFAULT_DELIVERY, name] = path
    return objects


def list_deliveries(spark: SparkSession, base_dir: str, name: str) -> list[int]:
    """Return the deliveries that contain the named object, in ascending order."""
    return sorted(
        delivery for delivery, key in list_objects(spark, base_dir) if key == name
    )


def read_objects(
    spark: SparkSession,
    base_dir: str,
    names: Collection[str],
    delivery: int | None = None,
) -> DataFrame:
    """Read the lines of the named objects exactly as stored, from one delivery or all.

    For a fetched object, only the files listed in its manifest are read.
    """
    lines_df = spark.range(0).selectExpr(
        "'' AS line", "0 AS delivery", "'' AS object_key"
    )
    partitioned_paths = {}
    for (_, name), path in _filter_objects(
        list_objects(spark, base_dir), names, delivery
    ).items():
        parts = _list_parts(spark, path)
        if path.endswith(f"/{name}"):
            partition_values = lit(DEFAULT_DELIVERY), lit(name)
            for unpartitioned_df in _read_parts(
                spark.read.schema("line string"), parts
            ):
                lines_df = lines_df.union(
                    unpartitioned_df.select("line", *partition_values)
                )
        else:
            partitioned_paths.update(parts)
    for part_df in _read_parts(
        spark.read.schema(LINE_SCHEMA).option("basePath", base_dir), partitioned_paths
    ):
        lines_df = lines_df.union(part_df)
    return lines_df


def stream_object(
    spark: SparkSession, base_dir: str, name: str, max_bytes: int | None = None
) -> DataFrame:
    """Stream the lines of the named object, ingesting each file once as it lands."""
    reader = spark.readStream.schema("line string").option(
        "recursiveFileLookup", "true"
    )
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    delivery_expr = f"regexp_extract(_metadata.file_path, '/{_DELIVERY_PREFIX}(-?[0-9]+)/{_OBJECT_KEY_PREFIX}')"
    lines_df = reader.text(f"{base_dir}/{_DELIVERY_PREFIX}*/{_OBJECT_KEY_PREFIX}{name}")
    return _with_boms(lines_df, f"CAST({delivery_expr} AS INT) AS delivery")


def fetch_objects(
    spark: SparkSession,
    store_uri: str,
    names: Collection[str],
    landing_dir: str,
    delivery: int | None = None,
) -> FetchReport:
    """Mirror the named objects to `landing_dir` byte for byte, from one delivery or all.

    Files keep their names, and unchanged files are not rewritten, so a stream does not reprocess
    them. Objects missing from a delivery are logged and reported; the remaining objects are still
    fetched.
    """
    all_objects = list_objects(spark, store_uri)
    matched = _filter_objects(all_objects, names, delivery)
    deliveries = (
        {delivery_id for delivery_id, _ in all_objects}
        if delivery is None
        else {delivery}
    )
    missing = sorted(
        {(delivery_id, name) for delivery_id in deliveries for name in names}
        - matched.keys()
    )
    for delivery_id, name in missing:
        log.warning("delivery %d has no object %s", delivery_id, name)

    landing_dir = qualify_path(spark, landing_dir)
    manifests = mirror(
        spark, {object_folder(landing_dir, *key): matched[key] for key in matched}
    )
    log.info("fetched %d objects into %s", len(matched), landing_dir)
    return FetchReport(
        {key: manifests[object_folder(landing_dir, *key)] for key in matched}, missing
    )


def measure_objects(lines_df: DataFrame) -> DataFrame:
    """Count lines and UTF-8 bytes per object, excluding line terminators."""
    return lines_df.groupBy("delivery", "object_key").agg(
        expr("count(*) AS line_count"), expr("sum(octet_length(line)) AS byte_count")
    )


def _filter_objects(
    objects: Mapping[ObjectId, str], names: Collection[str], delivery: int | None
) -> dict[ObjectId, str]:
    return {
        (delivery_id, name): path
        for (delivery_id, name), path in objects.items()
        if name in names and delivery in (None, delivery_id)
    }


def _list_parts(spark: SparkSession, path: str) -> dict[str, bool]:
    """Map each of an object's input paths to whether it starts with a byte order mark (BOM)."""
    files = list_data_files(spark, path)
    manifest = read_manifest(spark, path)
    if manifest is None:
        headers = {
            file.path: read_first_bytes(spark, file.path, len(BOM_UTF8))
            for file in files.values()
        }
        parts = {file_path: header == BOM_UTF8 for file_path, header in headers.items()}
    else:
        parts = {f"{path}/{name}": entry.marked for name, entry in manifest.items()}
    # Listing one directory is faster in Spark than looking up each of its files.
    return (
        {path: False}
        if 0 < len(parts) == len(files) and not any(parts.values())
        else parts
    )


def _read_parts(reader, parts: Mapping[str, bool]) -> Iterator[DataFrame]:
    if paths_without_bom := [path for path, has_bom in parts.items() if not has_bom]:
        yield reader.text(paths_without_bom)
    if paths_with_bom := [path for path, has_bom in parts.items() if has_bom]:
        lines_df = reader.text(paths_with_bom)
        yield _with_boms(lines_df, *lines_df.columns[1:])


def _with_boms(scan_df: DataFrame, *extra_exprs: str) -> DataFrame:
    """Restore the byte order mark that Hadoop's reader strips from a file's first line."""
    ship_package(scan_df.sparkSession)
    first_split_path = (
        "IF(_metadata.file_block_start = 0, _metadata.file_path, NULL) AS opened"
    )
    lines_df = scan_df.selectExpr(
        "binary(line) AS line", *extra_exprs, first_split_path
    )
    restored_df = lines_df.mapInArrow(_restore_boms, lines_df.drop("opened").schema)
    return restored_df.withColumn("line", col("line").cast("string"))


def _restore_boms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen_uris = {None}
    for batch in batches:
        lines = batch["line"]
        for uri in set(batch["opened"].unique().to_pylist()) - seen_uris:
            seen_uris.add(uri)
            fs, fs_path = arrow_path(unquote(uri))
            with fs.open_input_stream(fs_path, compression=None) as file:
                if file.read(len(BOM_UTF8)) != BOM_UTF8:
                    continue
            first_index = pc.index(batch["opened"], uri).as_py()
            line_with_bom = pa.array(
                [BOM_UTF8 + lines[first_index].as_py()], lines.type
            )
            lines = pa.concat_arrays(
                [lines[:first_index], line_with_bom, lines[first_index + 1 :]]
            )
        yield batch.drop_columns("opened").set_column(0, "line", lines)
