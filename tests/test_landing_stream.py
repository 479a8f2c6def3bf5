"""Tests that the landing stream skips directory listings and micro-batches when no new files arrive."""

from __future__ import annotations

import os

from ledgermill.sources import landing_stream
from ledgermill.sources.landing_stream import FolderWatcher, stream_landing
from tests.samples import write_files


def test_relists_only_folders_with_changed_mtime(tmp_path, monkeypatch):
    listed_paths = []
    original_children = landing_stream.children
    monkeypatch.setattr(
        landing_stream,
        "children",
        lambda path: listed_paths.append(path) or original_children(path),
    )
    write_files(tmp_path, {"2023/01/a.zip": b"", "2024/08/b.zip": b""})
    watcher = FolderWatcher(f"file:{tmp_path}")
    august_dir = tmp_path / "2024/08"
    os.utime(august_dir, (1e9, 1e9))
    first_offset = watcher.latestOffset()

    # Simulate a file arriving in the same mtime tick as the previous listing, leaving the folder's mtime unchanged.
    write_files(august_dir, {"c.zip": b""})
    os.utime(august_dir, (1e9, 1e9))
    monkeypatch.setattr(landing_stream, "_SETTLED_AFTER", 0)
    second_offset = watcher.latestOffset()
    assert [
        partition.value for partition in watcher.partitions(first_offset, second_offset)
    ] == [(f"file:{august_dir}",)]

    listed_paths.clear()
    assert watcher.latestOffset() == second_offset and listed_paths == []
    write_files(august_dir, {"d.zip": b""})
    assert watcher.latestOffset() != second_offset and listed_paths == [
        f"file:{august_dir}"
    ]


def test_idle_trigger_starts_no_batch_and_late_arriving_file_is_processed(
    spark, tmp_path
):
    batches = []

    def record_batch(batch_df, _):
        batches.append(
            sorted(row.file_path.rpartition("/")[2] for row in batch_df.collect())
        )

    write_files(tmp_path / "landing", {"2023/a.zip": b"", "2024/_b.zip": b""})
    writer = stream_landing(spark, f"{tmp_path}/landing").writeStream.foreachBatch(
        record_batch
    )
    query = writer.trigger(processingTime="50 milliseconds").start(
        checkpointLocation=f"{tmp_path}/progress"
    )
    try:
        for _ in range(5):
            query.processAllAvailable()
        write_files(tmp_path, {"old.zip": b""})
        os.utime(tmp_path / "old.zip", (1e9, 1e9))
        os.link(tmp_path / "old.zip", tmp_path / "landing/2023/old.zip")
        for _ in range(5):
            query.processAllAvailable()
    finally:
        query.stop()
    assert batches == [["_b.zip", "a.zip"], ["old.zip"]]
    assert [
        progress.numInputRows
        for progress in query.recentProgress
        if progress.numInputRows
    ] == [2, 2]
