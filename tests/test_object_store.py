"""Tests for fetching text objects from the object store."""

from __future__ import annotations

import gzip
import hashlib
import random

from tests.golden import deliver
from tests.support import bag
from vaultloom.network.schema import GROUP_LOG
from vaultloom.sources.mirror import mirror
from vaultloom.sources.object_store import (
    list_deliveries,
    fetch_objects,
    measure_objects,
    read_objects,
)
from vaultloom.vault.staging import Staging


def test_fetches_only_requested_objects_and_reports_missing(spark, tmp_path, caplog):
    store = tmp_path / "store"
    landing = str(tmp_path / "landing")
    deliver(store, 1, 'x,"y"\n\n é \n', "a.csv")
    deliver(store, 1, 'x,"y"', "a.csv", part=1)
    deliver(store, 1, "stray\n", "a.csv.tmp")
    deliver(store, 2, "z\n", "b.csv")

    report = fetch_objects(spark, str(store), ["a.csv", "b.csv"], landing)
    landed_df = read_objects(spark, landing, ["a.csv", "b.csv", "a.csv.tmp"])

    assert report.fetched == [(1, "a.csv"), (2, "b.csv")]
    assert report.missing == [(1, "b.csv"), (2, "a.csv")]
    assert "delivery 2 has no object a.csv" in caplog.text
    assert bag(landed_df, ["line"]) == bag(
        [('x,"y"',), ('x,"y"',), ("",), (" é ",), ("z",)]
    )
    assert bag(measure_objects(landed_df)) == bag(
        [(1, "a.csv", 4, 14), (2, "b.csv", 1, 1)]
    )


def test_fetch_overwrites_previous_copy_even_if_source_is_empty(spark, tmp_path):
    store = tmp_path / "store"
    landing = str(tmp_path / "landing")
    for texts in (["old\n", "old\n", "kept\n"], ["new\n", ""]):
        for delivery, text in enumerate(texts, start=1):
            deliver(store, delivery, text, "a.csv")
        fetch_objects(spark, str(store), ["a.csv"], landing)

    assert bag(read_objects(spark, landing, ["a.csv"]), ["line"]) == bag(
        [("new",), ("kept",)]
    )
    assert list_deliveries(spark, landing, "a.csv") == [1, 2, 3]


def test_unpartitioned_plain_and_gzip_files_default_to_delivery_zero(spark, tmp_path):
    store = tmp_path / "store"
    landing = str(tmp_path / "landing")
    store.mkdir()
    (store / "a.csv").write_bytes(b"one\r\ntwo\r\n")
    (store / "b.csv.gz").write_bytes(gzip.compress(b"three\n"))
    object_keys = ["a.csv", "b.csv.gz"]

    fetch_objects(spark, str(store), object_keys, landing)

    assert bag(read_objects(spark, landing, object_keys)) == bag(
        [("one", 0, "a.csv"), ("two", 0, "a.csv"), ("three", 0, "b.csv.gz")]
    )


def test_fetch_preserves_bytes_and_rewrites_only_changed_files(spark, tmp_path):
    store, landing = (
        tmp_path / name / "delivery=1/object_key=a.csv" for name in ("in", "out")
    )
    store.mkdir(parents=True)

    def fetch_and_verify(**files: bytes) -> dict[str, str]:
        for name, content in files.items():
            (store / name).write_bytes(content)
        report = fetch_objects(
            spark, str(tmp_path / "in"), ["a.csv"], str(tmp_path / "out")
        )
        for name, entry in report.files[1, "a.csv"].items():
            content = (store / name).read_bytes()
            assert (landing / name).read_bytes() == content
            assert entry.byte_count == len(content)
            assert entry.sha256 == hashlib.sha256(content).hexdigest()
        return {name: entry.action for name, entry in report.files[1, "a.csv"].items()}

    # Synthetic content with a BOM, mixed line endings and an invalid UTF-8 byte.
    malformed = b"\xef\xbb\xbfa\r\nb\rc\xff"
    assert fetch_and_verify(x=malformed, y=b"old", z=b"") == dict.fromkeys("xyz", "new")
    original_mtime = (landing / "x").stat().st_mtime_ns
    (landing / "z").write_bytes(b"damaged after landing")

    assert fetch_and_verify(x=malformed, y=b"new") == {
        "x": "unchanged",
        "y": "replaced",
        "z": "unchanged",
    }
    assert (landing / "x").stat().st_mtime_ns == original_mtime


def test_mirror_compares_and_copies_single_file_in_parallel(spark, tmp_path):
    session = spark.newSession()
    sc = spark.sparkContext
    session.conf.set("spark.vaultloom.copyRangeBytes", "1000")
    source = tmp_path / "a.csv"
    landing = tmp_path / "landing"

    def mirror_and_verify(content: bytes) -> str:
        source.write_bytes(content)
        entry = mirror(session, {f"file:{landing}": str(source)})[f"file:{landing}"][
            "a.csv"
        ]
        assert (landing / "a.csv").read_bytes() == content
        assert entry.sha256 == hashlib.sha256(content).hexdigest()
        assert (entry.byte_count, entry.marked) == (len(content), True)
        assert {path.name for path in landing.iterdir()} == {"a.csv", "_manifest.json"}
        return entry.action

    # Synthetic content: a BOM plus random bytes, later edited across a byte-range boundary.
    content = b"\xef\xbb\xbf" + random.Random(1).randbytes(3500)
    tracker = sc.statusTracker()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    assert mirror_and_verify(content) == "new"
    original_mtime = (landing / "a.csv").stat().st_mtime_ns
    assert mirror_and_verify(content) == "unchanged"
    assert (landing / "a.csv").stat().st_mtime_ns == original_mtime
    assert mirror_and_verify(content[:1998] + b"edit" + content[2002:]) == "replaced"
    assert mirror_and_verify(content[:2000]) == "replaced"

    jobs = [
        tracker.getJobInfo(job_id)
        for job_id in set(tracker.getJobIdsForGroup()) - previous_job_ids
    ]
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert any(stage.numTasks == 4 for stage in stages if stage)


def test_file_removed_from_store_is_no_longer_read(spark, tmp_path):
    landing = str(tmp_path / "landing")
    for part, text in enumerate(["old\n", "new\n"]):
        store = deliver(tmp_path / f"store {part}", 1, text, "a.csv", part)
        fetch_objects(spark, store, ["a.csv"], landing)

    assert bag(read_objects(spark, landing, ["a.csv"]), ["line"]) == bag([("new",)])


def test_first_line_with_bom_is_rejected_unchanged(spark, namespace, tmp_path):
    valid_line = "1,2,,add,"
    landing = str(tmp_path / "landed here")
    bom_line = "\ufeff" + valid_line
    for part, text in enumerate(
        [f"{bom_line}\n{valid_line}\n", bom_line, f"{valid_line}\n{bom_line}"]
    ):
        store = deliver(tmp_path / "store", 1, text, part=part)
    fetch_objects(spark, store, ["group_log.csv"], landing)
    staging = Staging(namespace, GROUP_LOG)

    for directory in (store, landing):
        counts = staging.replace(read_objects(spark, directory, ["group_log.csv"]))

        assert (
            counts["group_log"]
            == spark.table(f"{namespace.name}.group_log").count()
            == 2
        )
        assert bag(staging.rejects.read()) == {(1, bom_line, "bad_type"): 3}
