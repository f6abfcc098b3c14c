"""Spark session defaults."""

from __future__ import annotations

import threading
import zipfile
from collections.abc import Mapping
from pathlib import Path

from pyspark import SparkFiles
from pyspark.sql import SparkSession

_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_PACKAGE = Path(__file__).parent
_SHIP_PACKAGE_LOCK = threading.Lock()


def build_session(
    app_name: str = "vaultloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session for the jobs. Master and sizing are left to `spark-submit` or `settings`."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        # Loads repeat the same few hundred stages, so cache their generated code to compile it once.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
        # Store streaming state on disk so that it can exceed executor memory.
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_STATE_STORE,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where tasks share the driver's process and disk."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalescing."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def limit_listing_parallelism(spark: SparkSession) -> None:
    """Cap partition discovery parallelism at the shuffle partition count, unless already set.

    Spark defaults to one task per directory, which costs more than reading a day-partitioned table.
    """
    if spark.conf.get(_LISTING_PARALLELISM_CONF, None) is None:
        spark.conf.set(_LISTING_PARALLELISM_CONF, str(shuffle_partitions(spark)))


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once, so tasks can import it without installing it.

    If the package is already an archive, it was distributed with `--py-files` and is skipped.
    """
    archive_path = Path(
        SparkFiles.getRootDirectory(), "outgoing", f"{_PACKAGE.name}-modules.zip"
    )
    with _SHIP_PACKAGE_LOCK:
        if archive_path.exists() or not _PACKAGE.is_dir():
            return
        archive_path.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(archive_path, "w", strict_timestamps=False) as zip_file:
            for module_path in _PACKAGE.rglob("*.py"):
                zip_file.write(module_path, module_path.relative_to(_PACKAGE.parent))
        spark.sparkContext.addPyFile(str(archive_path))
