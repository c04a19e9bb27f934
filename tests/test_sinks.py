"""Writers and stores read back: CSV, workbooks, snapshots and the finding history."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scanfold.operators import numbering
from scanfold.sinks import history, snapshots, workbooks

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("scanner", T.StringType()),
        T.StructField("source_row", T.LongType()),
        T.StructField("text", T.StringType()),
    ]
)

# Cell texts made up for the test that trip up exports: separators, quotes, line breaks,
# formula-like starts.
AWKWARD = ["a,b", 'say "hi"', "two\nlines", "=1+1", "+x", "-5", "@sum", "'quoted", "", None, "plain", "中文"]


def scratch() -> str:
    return tempfile.mkdtemp(prefix="scanfold-sink-")


def test_snapshot_rerun_replaces_only_its_run(spark):
    store = os.path.join(scratch(), "snapshots")
    first = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "k int, v string")
    second = spark.createDataFrame([(3, "c")], "k int, v string")
    run1, run2 = datetime(2026, 7, 1), datetime(2026, 7, 2)
    snapshots.write_snapshot(first, store, run1)
    snapshots.write_snapshot(second, store, run2)
    snapshots.write_snapshot(second, store, run1)
    got = sorted((str(r.run_ts), r.k, r.v) for r in snapshots.read_snapshots(spark, store).collect())
    assert got == [("2026-07-01 00:00:00", 3, "c"), ("2026-07-02 00:00:00", 3, "c")]
    snapshots.write_snapshot(first, store, run1)
    got = sorted((str(r.run_ts), r.k) for r in snapshots.read_snapshots(spark, store).collect())
    assert got == [("2026-07-01 00:00:00", 1), ("2026-07-01 00:00:00", 1), ("2026-07-01 00:00:00", 2),
                   ("2026-07-02 00:00:00", 3)]
    # A rerun without rows empties its own snapshot only.
    snapshots.write_snapshot(first.limit(0), store, run1)
    assert [r.k for r in snapshots.read_snapshots(spark, store).collect()] == [3]
    assert snapshots.read_snapshot(spark, store, run1).count() == 0


# Findings made up for the test: source_file, source_row, ip, port, protocol, vuln_name, scan_time.
HISTORY_ROWS = [
    ("f1", 1, "10.0.0.1", 80, "TCP", "A", datetime(2026, 1, 1)),
    ("f1", 1, "10.0.0.1", 80, "TCP", "A", datetime(2026, 1, 1)),
    ("f1", 2, None, None, None, None, None),
    ("f2", 1, "10.0.0.1", 80, "TCP", "A", datetime(2026, 2, 1)),
    ("f2", 2, None, None, None, None, datetime(2026, 2, 1)),
    ("f3", 1, "10.0.0.2", 22, "TCP", "B", None),
]
HISTORY_DDL = (
    "source_file string, source_row bigint, ip string, port int, protocol string, vuln_name string, "
    "scan_time timestamp_ntz"
)


def _history_after(spark, batches):
    store = os.path.join(scratch(), "history")
    for files in batches:
        rows = [r for r in HISTORY_ROWS if r[0] in files]
        history.merge_findings(spark, store, spark.createDataFrame(rows, HISTORY_DDL))
    return sorted((tuple(r) for r in history.read_history(spark, store).collect()), key=repr)


def test_history_ignores_order_and_repeated_merges(spark):
    expected = [
        (None, None, None, None, datetime(2026, 2, 1), datetime(2026, 2, 1), 2),
        ("10.0.0.1", 80, "TCP", "A", datetime(2026, 1, 1), datetime(2026, 2, 1), 2),
        ("10.0.0.2", 22, "TCP", "B", None, None, 1),
    ]
    expected = sorted(expected, key=repr)
    assert _history_after(spark, [{"f1"}, {"f2"}, {"f3"}]) == expected
    assert _history_after(spark, [{"f3", "f2"}, {"f1", "f2"}, {"f1"}]) == expected
    assert _history_after(spark, [{"f1"}, {"f2"}, {"f3"}, {"f1", "f3"}]) == expected


def test_history_ignores_a_merge_that_stopped_halfway(spark):
    store = os.path.join(scratch(), "history")
    f1 = spark.createDataFrame([r for r in HISTORY_ROWS if r[0] == "f1"], HISTORY_DDL)
    f2 = spark.createDataFrame([r for r in HISTORY_ROWS if r[0] == "f2"], HISTORY_DDL)
    history.merge_findings(spark, store, f1)
    before = sorted((tuple(r) for r in history.read_history(spark, store).collect()), key=repr)
    # A merge of f2 that wrote its findings but stopped before it listed the file.
    f2.groupBy("source_file", "ip", "port", "protocol", "vuln_name").agg(
        F.min("scan_time").alias("first_seen"), F.max("scan_time").alias("last_seen"), F.count("*").alias("n_records")
    ).write.parquet(os.path.join(store, "findings", "merge=stopped"))
    assert sorted((tuple(r) for r in history.read_history(spark, store).collect()), key=repr) == before
    assert history.merge_findings(spark, store, f2)
    after = {(r.ip, r.vuln_name): r.n_records for r in history.read_history(spark, store).collect()}
    assert after[("10.0.0.1", "A")] == 2


def test_runs_are_not_gathered_to_find_their_latest_snapshot(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    snapshots.write_snapshot(rows, str(tmp_path), datetime(2026, 7, 1))
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        plan = snapshots.read_snapshots(spark, str(tmp_path))._jdf.queryExecution().toString()
    finally:
        spark.conf.set(limit, before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_workbook_rows_reach_the_file_before_it_ends(tmp_path):
    with open(tmp_path / "book.xlsx", "wb") as file:
        book = workbooks.Workbook(file, ["n"])
        for n in range(200_000):
            book.add((n,))
        written = file.tell()
        book.close()
        assert 0.8 * file.tell() < written


def test_numbered_texts_are_stored_compactly(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(numbering, "new_work_dir", lambda *_: str(tmp_path))
    rows = spark.createDataFrame([(2, "b"), (1, "a")], "k int, v string")
    got = numbering.number_rows(rows, [(F.col("k"), "asc")])
    assert sorted(tuple(r) for r in got.collect()) == [(1, "a", 1), (2, "b", 2)]
    assert list((tmp_path / "rows").glob("*.zstd.parquet"))
