"""Tests for table replacement, bulk CSV export, the SQL table, the batch table and the shared directory."""

from __future__ import annotations

import itertools
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from ledgermill.sinks.batch_table import BatchTable
from ledgermill.sinks.bulk_csv import read_bulk_csv, write_bulk_csv
from ledgermill.sinks.parquet import replace_table
from ledgermill.workspace import get_shared_dir
from tests.comparing import assert_rows


def test_failed_write_preserves_existing_table(spark, tmp_path):
    path = f"{tmp_path}/table"
    replace_table(spark.range(1), path)
    with pytest.raises((PySparkException, Py4JJavaError), match="on purpose"):
        replace_table(
            spark.range(3).selectExpr(
                "if(id = 2, raise_error('on purpose'), id) AS id"
            ),
            path,
        )
    assert_rows(spark.read.parquet(path), [(0,)])

    assert_rows(replace_table(spark.range(5, 7), path), [(5,), (6,)])
    (backup_path,) = tmp_path.glob("table.before-*")
    assert_rows(spark.read.parquet(str(backup_path)), [(0,)])


def test_bulk_csv_writes_expected_bytes(spark, tmp_path):
    rows = [
        ("007", 'a\\b "é"', 1e7),
        ("", None, -0.00001),
        ("x", "y", None),
        ("x", "z", 1.5e22),
    ]
    df = spark.createDataFrame(rows, "code string, name string, amount double")
    write_bulk_csv(df.limit(1), f"{tmp_path}/export")
    write_bulk_csv(df, f"{tmp_path}/export", null_text="\\N")
    csv_bytes = b"".join(
        part.read_bytes() for part in sorted((tmp_path / "export").glob("part-*"))
    )
    assert csv_bytes.decode().split("\n") == [
        r'"007","a\\b \"é\"",10000000',
        r'"",\N,-0.00001',
        r'"x","y",\N',
        '"x","z",15000000000000000000000',
        "",
    ]


def test_bulk_csv_round_trips_edge_case_values(spark, tmp_path):
    alphabet = ('"', "\\", ",", "\n", "\r", " ", "N", "#", "é")
    texts = [
        None,
        *(
            "".join(chars)
            for length in range(5)
            for chars in itertools.product(alphabet, repeat=length)
        ),
    ]
    numbers = (
        None,
        0.0,
        1 / 3,
        -2e-17,
        5e-324,
        1.7976931348623157e308,
        123456789012345680.0,
        0.1 + 0.2,
        2.0**53,
    )
    rows = [
        (text, number, text) for text, number in zip(texts, itertools.cycle(numbers))
    ]
    df = spark.createDataFrame(rows, "first string, amount double, last string")
    write_bulk_csv(df, f"{tmp_path}/export")
    actual_rows = read_bulk_csv(spark, f"{tmp_path}/export", df.schema).collect()
    assert len(actual_rows) == len(rows)
    assert set(map(tuple, actual_rows)) == set(rows)


def test_batch_table_reads_latest_committed_batch_per_key(spark, tmp_path):
    def make_df(*pairs):
        return spark.createDataFrame(list(pairs), "key string, value int")

    table = BatchTable(spark, str(tmp_path), ["key"], buckets=1, compact_above=2)
    assert table.next_batch() == 0
    table.store_changes(make_df(("a", 1), ("a", 2), ("b", 3)), 0)
    table.store_changes(make_df(("a", 4)), 1)
    # Simulate the partial output of an interrupted batch.
    (tmp_path / "rows-000000000003-stopped").mkdir()
    (tmp_path / "rows-000000000003-stopped/part-0.parquet").write_bytes(b"PAR1")
    assert table.next_batch() == 2
    assert_rows(table.read(), [("a", 4), ("b", 3)])

    table.store_changes(make_df(("c", 5)), 2)
    assert len({path.split("/")[-3] for path in table.read().inputFiles()}) == 1
    table.store_changes(make_df(("b", 6)), 3)
    assert_rows(table.read(), [("a", 4), ("b", 6), ("c", 5)])
    assert_rows(table.read(covering=make_df(("b", 0)).select("key")), [("b", 6)])

    paths_before = set(tmp_path.rglob("*"))
    reopened = BatchTable(spark, str(tmp_path), ["key"])
    reopened.retire()
    assert set(tmp_path.rglob("*")) == paths_before
    table.retire()
    assert table.superseded() == [f"{tmp_path}/rows-000000000003-stopped"]
    assert len(list(tmp_path.glob("rows-*"))) == 3
    assert_rows(reopened.read(), [("a", 4), ("b", 6), ("c", 5)])


def test_shared_dir_must_be_configured_on_cluster():
    def make_session(master="yarn", **conf):
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: None,
            setCheckpointDir=checkpoint_dirs.append,
        )
        return SimpleNamespace(sparkContext=context, conf=conf)

    checkpoint_dirs = []
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_session())
    assert (
        get_shared_dir(make_session(**{"spark.checkpoint.dir": "hdfs:///shared/"}))
        == "hdfs:///shared"
    )
    local_dir = get_shared_dir(make_session("local[2]"))
    assert checkpoint_dirs == ["hdfs:///shared/", local_dir]
